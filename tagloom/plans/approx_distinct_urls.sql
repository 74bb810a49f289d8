-- Exact distinct photo URLs per class over every status-200 response.
WITH hits AS (SELECT query, unnest(images, recursive := true) FROM search_results WHERE status = 200),
classes AS (SELECT DISTINCT request AS query, project, tag_names[1] AS tag_name FROM request_labels WHERE source = 'search')
SELECT project, tag_name, count(DISTINCT content_url) AS n_urls_est
FROM hits JOIN classes USING (query) WHERE image_type = 'photo' AND content_url IS NOT NULL GROUP BY ALL
