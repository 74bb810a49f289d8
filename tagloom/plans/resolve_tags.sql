-- Each rule tag name with its first-created tag id, or missing.
WITH names AS (SELECT rule_id, project, CAST(i - 1 AS INTEGER) AS ordinal, tag_names[i] AS tag_name
               FROM request_labels, range(1, len(tag_names) + 1) AS r(i)),
first_tags AS (SELECT project, tag_name, arg_min(tag_id, (created_at, tag_id)) AS tag_id FROM vision_tags GROUP BY ALL)
SELECT rule_id, ordinal, n.project, n.tag_name, t.tag_id, t.tag_id IS NULL AS missing
FROM names n LEFT JOIN first_tags t ON t.project = n.project AND t.tag_name = n.tag_name
