-- Each search rule with offsets 0, 10, ..., 990.
SELECT rule_id, project, request AS query, tag_names[1] AS tag_name, CAST(i * 10 AS BIGINT) AS "offset"
FROM request_labels, range(0, 100) AS r(i) WHERE source = 'search'
