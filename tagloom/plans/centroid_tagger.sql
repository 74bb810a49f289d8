-- Held-out labelled embeddings tagged by the nearest training centroid (cosine) of their version.
WITH ex AS (
    SELECT score_id, photo_id, model_version, label, CAST(embedding AS DOUBLE[]) AS emb FROM image_scores
    WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
dims AS (SELECT model_version, label, i, avg(emb[i]) AS v FROM ex, range(1, 65) AS r(i) WHERE photo_id % 5 != 0 GROUP BY ALL),
cents AS (SELECT model_version, label, list(v ORDER BY i) AS c FROM dims GROUP BY ALL),
sims AS (
    SELECT t.score_id, t.model_version, t.label, c.label AS cand,
           list_dot_product(t.emb, c.c) / (sqrt(list_dot_product(t.emb, t.emb)) * sqrt(list_dot_product(c.c, c.c))) AS sim
    FROM ex t JOIN cents c USING (model_version) WHERE t.photo_id % 5 = 0)
SELECT score_id, model_version, label, cand AS predicted, sim AS similarity, cand = label AS correct FROM (
    SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY sim DESC, cand) AS r FROM sims) WHERE r = 1
