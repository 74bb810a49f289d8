-- At most 200 photo hits per class by (rank, query) from the latest status-200 page per (query, offset).
WITH latest AS (
    SELECT query, "offset", response_id, images FROM (
        SELECT *, row_number() OVER (PARTITION BY query, "offset" ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM search_results WHERE status = 200 AND "offset" < 1000) WHERE rn = 1
), hits AS (
    SELECT query, "offset", response_id, h.position AS position, h.content_url AS content_url,
           h.image_type AS image_type, "offset" + h.position AS rank
    FROM (SELECT query, "offset", response_id, unnest(images) AS h FROM latest)
), classes AS (
    SELECT request AS query, project, tag_names[1] AS tag_name, max(class_ord) AS class_ord
    FROM request_labels WHERE source = 'search' GROUP BY ALL
), capped AS (
    SELECT * FROM (
        SELECT h.*, c.project, c.tag_name, c.class_ord,
               row_number() OVER (PARTITION BY c.project, c.tag_name ORDER BY h.rank, h.query, h.content_url) AS row_no
        FROM hits h JOIN classes c USING (query) WHERE h.image_type = 'photo') WHERE row_no <= 200
)
SELECT project, tag_name, query, rank, content_url AS url FROM capped
