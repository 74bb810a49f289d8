-- Usable service bodies (status 200, one JSON object) flattened to typed rows per shape.
WITH ok AS (
    SELECT * FROM service_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
kp AS (SELECT response_id, service, from_json(body, '{"documents": [{"id": "VARCHAR", "keyPhrases": ["VARCHAR"]}],
                                                       "errors": [{"id": "VARCHAR", "message": "VARCHAR"}]}') AS b
       FROM ok WHERE service = 'keyPhrases'),
se AS (SELECT response_id, service, from_json(body, '{"documents": [{"id": "VARCHAR", "score": "DOUBLE"}],
                                                       "errors": [{"id": "VARCHAR", "message": "VARCHAR"}]}') AS b
       FROM ok WHERE service = 'sentiment'),
it AS (SELECT response_id, service, from_json(body, '{"topScoringIntent": {"intent": "VARCHAR", "score": "DOUBLE"}}') AS b
       FROM ok WHERE service = 'intent')
SELECT response_id, service, 'document' AS kind, CAST(i - 1 AS INTEGER) AS item, b.documents[i].id AS doc_id,
       CAST(len(b.documents[i].keyPhrases) AS INTEGER) AS n_phrases, CAST(NULL AS DOUBLE) AS score,
       CAST(NULL AS VARCHAR) AS intent, CAST(NULL AS VARCHAR) AS message
FROM kp, range(1, len(b.documents) + 1) AS r(i)
UNION ALL
SELECT response_id, service, 'error', CAST(i - 1 AS INTEGER), b.errors[i].id, NULL, NULL, NULL, b.errors[i].message
FROM kp, range(1, len(b.errors) + 1) AS r(i)
UNION ALL
SELECT response_id, service, 'document', CAST(i - 1 AS INTEGER), b.documents[i].id, NULL, b.documents[i].score, NULL, NULL
FROM se, range(1, len(b.documents) + 1) AS r(i)
UNION ALL
SELECT response_id, service, 'error', CAST(i - 1 AS INTEGER), b.errors[i].id, NULL, NULL, NULL, b.errors[i].message
FROM se, range(1, len(b.errors) + 1) AS r(i)
UNION ALL
SELECT response_id, service, 'intent', 0, NULL, NULL, b.topScoringIntent.score, b.topScoringIntent.intent, NULL
FROM it
