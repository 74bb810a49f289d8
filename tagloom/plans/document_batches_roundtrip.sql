-- Current documents with text, language trimmed and lower-cased.
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM text_docs ORDER BY doc_id, submitted_at DESC)
SELECT doc_id, lower(trim(language)) AS language, text FROM docs WHERE text IS NOT NULL
