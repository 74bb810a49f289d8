-- One row per hit of every response, copies once.
WITH u AS (SELECT DISTINCT ON (response_id) * FROM search_results)
SELECT response_id, CAST(i - 1 AS INTEGER) AS idx, query, "offset", images[i].position AS position, images[i].content_url AS url
FROM u, range(1, len(images) + 1) AS r(i) WHERE images IS NOT NULL
