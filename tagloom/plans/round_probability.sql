-- Every probability rounded to 8 decimals, ties to even.
SELECT score_id, CAST(i - 1 AS INTEGER) AS label_idx,
       CASE WHEN isnan(probs[i]) THEN 'NaN'::DOUBLE ELSE round_even(CAST(probs[i] AS DOUBLE), 8) END AS rounded
FROM image_scores, range(1, len(probs) + 1) AS r(i) WHERE probs IS NOT NULL
