-- Each requested page answered from the catalog of stored photo URLs (URL order, all query terms in the title).
WITH hits AS (SELECT unnest(images, recursive := true) FROM search_results),
catalog AS (
    SELECT content_url AS url, regexp_extract_all(lower(coalesce(min(name), '')), '\p{L}+') AS terms
    FROM hits WHERE image_type = 'photo' AND content_url IS NOT NULL GROUP BY content_url),
requests AS (
    SELECT rule_id, request AS query, CAST(i * 10 AS BIGINT) AS "offset"
    FROM request_labels, range(0, 100) AS r(i) WHERE source = 'search'),
queries AS (
    SELECT DISTINCT query,
           regexp_extract_all(lower(regexp_replace(query, '(^|\s)site:\S*', ' ', 'g')), '\p{L}+') AS qterms
    FROM requests),
matches AS (
    SELECT q.query, c.url, row_number() OVER (PARTITION BY q.query ORDER BY c.url) - 1 AS rank
    FROM queries q JOIN catalog c ON list_has_all(c.terms, q.qterms)),
pages AS (
    SELECT query, CAST(rank // 10 * 10 AS BIGINT) AS "offset", list({'rank': CAST(rank AS BIGINT), 'url': url} ORDER BY rank) AS hits
    FROM matches WHERE rank < 1000 GROUP BY ALL)
SELECT r.rule_id, r.query, r."offset", coalesce(p.hits, []) AS hits
FROM requests r LEFT JOIN pages p USING (query, "offset")
