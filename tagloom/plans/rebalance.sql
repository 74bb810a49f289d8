-- All hits of all responses, copies once.
WITH u AS (SELECT DISTINCT ON (response_id) * FROM search_results)
SELECT response_id, CAST(i - 1 AS INTEGER) AS idx, images[i].content_url AS content_url
FROM u, range(1, len(images) + 1) AS r(i) WHERE images IS NOT NULL
