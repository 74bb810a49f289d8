-- Top probability as percent text with two decimals.
SELECT score_id, CASE WHEN (probs IS NOT NULL AND len(probs) > 0 AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))) THEN printf('%.2f', CAST(list_max(probs) AS DOUBLE) * 100) || '%' END AS percent
FROM image_scores
