-- Stored sentiment scores labelled at 0.5.
WITH r AS (SELECT response_id, from_json(body, '{"documents": [{"id": "VARCHAR", "score": "DOUBLE"}]}') AS b
           FROM service_responses WHERE service = 'sentiment' AND status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')
SELECT response_id, CAST(i - 1 AS INTEGER) AS item, b.documents[i].id AS doc_id, b.documents[i].score AS score,
       CASE WHEN b.documents[i].score IS NULL OR isnan(b.documents[i].score) THEN NULL
            WHEN b.documents[i].score >= 0.5 THEN 'positive' ELSE 'negative' END AS sentiment
FROM r, range(1, len(b.documents) + 1) AS t(i)
