-- Each probability with the label at its index, rounded to 8 decimals half to even.
WITH labels AS (
    SELECT model_version, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels)
SELECT score_id, CAST(i - 1 AS INTEGER) AS label_idx, labels[i] AS label,
       CASE WHEN isnan(probs[i]) THEN 'NaN'::DOUBLE ELSE round_even(CAST(probs[i] AS DOUBLE), 8) END AS probability
FROM image_scores JOIN labels USING (model_version), range(1, len(probs) + 1) AS r(i)
WHERE probs IS NOT NULL
