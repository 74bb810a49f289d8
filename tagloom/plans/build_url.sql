-- Listing URLs (base + one slash + path) and intent URLs (endpoint + form-encoded text).
SELECT 'rule' AS source, rule_id AS id,
       regexp_replace('https://www.store.example.com/', '/+$', '') || '/' || regexp_replace(request, '^/+', '') AS url
FROM request_labels WHERE source = 'listing'
UNION ALL
SELECT 'utterance' AS source, utterance_id AS id,
       'https://intent.example.com/apps/home?q=' ||
       replace(replace(replace(url_encode(text), '%20', '+'), '~', '%7E'), '%2A', '*') AS url
FROM utterances WHERE text IS NOT NULL
