-- Softmax (scale 20) over cosine similarities to the training centroids, for unlabelled and held-out embeddings.
WITH ex AS (
    SELECT score_id, photo_id, model_version, label, CAST(embedding AS DOUBLE[]) AS emb FROM image_scores
    WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
dims AS (SELECT model_version, label, i, avg(emb[i]) AS v FROM ex, range(1, 65) AS r(i) WHERE photo_id % 5 != 0 GROUP BY ALL),
cents AS (SELECT model_version, label, list(v ORDER BY i) AS c FROM dims GROUP BY ALL),
rows_ AS (
    SELECT score_id, model_version, CAST(embedding AS DOUBLE[]) AS emb FROM image_scores
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND (label IS NULL OR photo_id % 5 = 0)),
sims AS (
    SELECT t.score_id, c.label AS tag,
           list_dot_product(t.emb, c.c) / (sqrt(list_dot_product(t.emb, t.emb)) * sqrt(list_dot_product(c.c, c.c))) AS sim
    FROM rows_ t JOIN cents c USING (model_version)),
e AS (SELECT score_id, tag, exp((sim - max(sim) OVER (PARTITION BY score_id)) * 20) AS e FROM sims)
SELECT score_id, tag, e / sum(e) OVER (PARTITION BY score_id) AS probability FROM e
