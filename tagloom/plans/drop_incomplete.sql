-- Hits with no null field.
WITH u AS (SELECT DISTINCT ON (response_id) * FROM search_results),
h AS (SELECT response_id, unnest(images, recursive := true) FROM u)
SELECT response_id, position, content_url, host_page_url, name, encoding_format, width, height, image_type FROM h
WHERE position IS NOT NULL AND content_url IS NOT NULL AND host_page_url IS NOT NULL AND name IS NOT NULL
  AND encoding_format IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL AND image_type IS NOT NULL
