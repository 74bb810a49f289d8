-- Key phrases of usable responses, one row per document and phrase.
WITH r AS (SELECT response_id, from_json(body, '{"documents": [{"id": "VARCHAR", "keyPhrases": ["VARCHAR"]}]}') AS b
           FROM service_responses WHERE service = 'keyPhrases' AND status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
d AS (SELECT response_id, CAST(i - 1 AS INTEGER) AS item, b.documents[i] AS d FROM r, range(1, len(b.documents) + 1) AS t(i))
SELECT response_id, item, CAST(j - 1 AS INTEGER) AS phrase_idx, d.id AS doc_id, d.keyPhrases[j] AS phrase
FROM d, range(1, len(d.keyPhrases) + 1) AS t(j)
