-- Responses per ingest day, late ones (more than 24 hours after the request) and the longest delay.
WITH u AS (SELECT DISTINCT ON (response_id) response_id, requested_at, ingested_at FROM search_results)
SELECT CAST(ingested_at AS DATE) AS ingest_day, count(*) AS n_responses,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(requested_at) > 24 * 3600e6) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(requested_at)) / 3.6e9) AS max_delay_hours
FROM u GROUP BY 1
