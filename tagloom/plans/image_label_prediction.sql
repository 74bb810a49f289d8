-- Named top label with rounded probability and percent text.
WITH labels AS (
    SELECT model_version, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels),
j AS (SELECT s.*, l.labels, ((probs IS NOT NULL AND len(probs) > 0 AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))) AND l.labels IS NOT NULL AND len(probs) = len(l.labels)) AS ok
      FROM image_scores s LEFT JOIN labels l USING (model_version)),
p AS (SELECT *, CASE WHEN ok THEN list_position(probs, list_max(probs)) END AS pos,
             CASE WHEN ok THEN round_even(CAST(list_max(probs) AS DOUBLE), 8) END AS probability FROM j)
SELECT score_id, photo_id, model_version, CAST(pos - 1 AS INTEGER) AS label_idx, labels[pos] AS label, probability,
       printf('%.2f', probability * 100) || '%' AS percent
FROM p
