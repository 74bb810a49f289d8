-- URLs returned under two classes of one project, per tag pair.
WITH latest AS (
    SELECT query, images FROM (
        SELECT *, row_number() OVER (PARTITION BY query, "offset" ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM search_results WHERE status = 200) WHERE rn = 1
), hits AS (SELECT query, unnest(images, recursive := true) FROM latest),
classes AS (SELECT DISTINCT request AS query, project, tag_names[1] AS tag_name FROM request_labels WHERE source = 'search'),
u AS (SELECT DISTINCT c.project, c.tag_name, h.content_url FROM hits h JOIN classes c USING (query)
      WHERE h.image_type = 'photo' AND h.content_url IS NOT NULL)
SELECT a.project, a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS n_urls
FROM u a JOIN u b ON a.project = b.project AND a.content_url = b.content_url AND a.tag_name < b.tag_name
GROUP BY ALL
