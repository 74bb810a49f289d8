-- Photo hits and distinct URLs per class and request hour, late responses ignored.
WITH u AS (SELECT DISTINCT ON (response_id) * FROM search_results
           WHERE status = 200 AND ingested_at <= requested_at + INTERVAL 24 HOUR),
h AS (SELECT query, requested_at, unnest(images, recursive := true) FROM u),
c AS (SELECT DISTINCT request AS query, project, tag_names[1] AS tag_name FROM request_labels WHERE source = 'search')
SELECT project, tag_name, date_trunc('hour', requested_at) AS hour, count(*) AS n_hits, count(DISTINCT content_url) AS n_urls
FROM h JOIN c USING (query) WHERE image_type = 'photo' GROUP BY ALL
