-- The five most similar labelled photos of every unlabelled photo, within each model version.
WITH v AS (
    SELECT model_version, photo_id, arg_max(struct_pack(e := CAST(embedding AS DOUBLE[]), l := label), (scored_at, score_id)) AS s
    FROM image_scores
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND list_bool_or(list_transform(embedding, lambda x: x != 0))
    GROUP BY ALL),
p AS (
    SELECT a.model_version, a.photo_id, b.photo_id AS match_photo_id, b.s.l AS match_label,
           list_dot_product(a.s.e, b.s.e) / (sqrt(list_dot_product(a.s.e, a.s.e)) * sqrt(list_dot_product(b.s.e, b.s.e))) AS similarity
    FROM v a JOIN v b ON a.model_version = b.model_version AND a.s.l IS NULL AND b.s.l IS NOT NULL)
SELECT model_version, photo_id, CAST(rank AS INTEGER) AS rank, match_photo_id, match_label, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, photo_id ORDER BY similarity DESC, match_photo_id) AS rank FROM p)
WHERE rank <= 5
