-- Hits of status-200 responses joined to every search rule requesting their query.
WITH u AS (SELECT DISTINCT ON (response_id) * FROM search_results WHERE status = 200),
h AS (SELECT response_id, query, unnest(images) AS h FROM u)
SELECT response_id, h.position AS position, rule_id, project, tag_names[1] AS tag_name, class_ord, h.content_url AS url
FROM h JOIN request_labels r ON r.request = h.query AND r.source = 'search'
