-- Tag names held more than once per project, ids by creation.
SELECT project, tag_name, count(*) AS n, list(tag_id ORDER BY created_at, tag_id) AS tag_ids,
       arg_min(tag_id, (created_at, tag_id)) AS kept_id
FROM vision_tags GROUP BY ALL HAVING count(*) > 1
