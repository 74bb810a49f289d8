-- Exact top-5 cosine neighbours per (version, photo) among the latest valid embeddings.
WITH v AS (
    SELECT model_version, photo_id, CAST(arg_max(embedding, (scored_at, score_id)) AS DOUBLE[]) AS emb FROM image_scores
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
    GROUP BY ALL),
p AS (
    SELECT a.model_version, a.photo_id, b.photo_id AS neighbor_photo_id,
           list_dot_product(a.emb, b.emb) / (sqrt(list_dot_product(a.emb, a.emb)) * sqrt(list_dot_product(b.emb, b.emb))) AS similarity
    FROM v a JOIN v b ON a.model_version = b.model_version AND a.photo_id != b.photo_id)
SELECT model_version, photo_id, CAST(rank AS INTEGER) AS rank, neighbor_photo_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, photo_id ORDER BY similarity DESC, neighbor_photo_id) AS rank FROM p)
WHERE rank <= 5
