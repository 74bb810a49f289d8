-- Per query: responses, successes, depth and usable hits of the latest pages.
WITH u AS (SELECT DISTINCT ON (response_id) * FROM search_results),
per_query AS (
    SELECT query, count(*) AS n_responses, count(*) FILTER (WHERE status = 200) AS n_ok,
           count(DISTINCT "offset") FILTER (WHERE status = 200) AS n_pages,
           min(requested_at) AS first_requested, max(requested_at) AS last_requested
    FROM u GROUP BY query),
latest AS (
    SELECT query, "offset", images FROM (
        SELECT *, row_number() OVER (PARTITION BY query, "offset" ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM search_results WHERE status = 200) WHERE rn = 1),
hits AS (SELECT query, "offset", unnest(images, recursive := true) FROM latest),
per_hits AS (
    SELECT query, count(*) AS n_hits, count(*) FILTER (WHERE image_type = 'photo') AS n_photo,
           count(*) FILTER (WHERE content_url IS NULL) AS n_null_url, count(DISTINCT content_url) AS n_distinct_urls,
           max("offset" + position) AS max_rank
    FROM hits GROUP BY query)
SELECT p.query, n_responses, n_ok, n_pages, coalesce(n_hits, 0) AS n_hits, coalesce(n_photo, 0) AS n_photo,
       coalesce(n_null_url, 0) AS n_null_url, coalesce(n_distinct_urls, 0) AS n_distinct_urls, max_rank,
       EXISTS (SELECT 1 FROM request_labels r WHERE r.source = 'search' AND r.request = p.query) AS labelled,
       first_requested, last_requested
FROM per_query p LEFT JOIN per_hits h USING (query)
