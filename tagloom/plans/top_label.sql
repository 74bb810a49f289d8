-- Index (lowest on ties) and value of the largest probability.
SELECT score_id,
       CASE WHEN (probs IS NOT NULL AND len(probs) > 0 AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))) THEN CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) END AS label_idx,
       CASE WHEN (probs IS NOT NULL AND len(probs) > 0 AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))) THEN CAST(list_max(probs) AS DOUBLE) END AS top_probability
FROM image_scores
