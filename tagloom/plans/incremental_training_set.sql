-- Labelled training URLs: capped, non-null, collapsed per (project, URL), rewritten, tag-resolved.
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
), first_tags AS (
    SELECT project, tag_name, arg_min(tag_id, (created_at, tag_id)) AS tag_id FROM vision_tags GROUP BY ALL
), collapsed AS (
    SELECT project, content_url, arg_max((tag_name, class_ord, rank), (class_ord, rank, tag_name)) AS b
    FROM capped WHERE content_url IS NOT NULL GROUP BY ALL
), examples AS (
    SELECT c.project, c.content_url AS source_url, replace(c.content_url, 'shop.example.com', 'assets.example.com') AS url,
           c.b[1] AS tag_name, t.tag_id, CAST(c.b[2] AS INTEGER) AS class_ord, CAST(c.b[3] AS BIGINT) AS rank
    FROM collapsed c JOIN first_tags t ON t.project = c.project AND t.tag_name = c.b[1]
)
SELECT * FROM examples
