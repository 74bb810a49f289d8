-- Confusion counts of stored predictions against human labels.
WITH labels AS (
    SELECT model_version, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels)
SELECT model_version, label, labels[list_position(probs, list_max(probs))] AS predicted, count(*) AS n
FROM image_scores JOIN labels USING (model_version)
WHERE label IS NOT NULL AND (probs IS NOT NULL AND len(probs) > 0 AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))) AND len(probs) = len(labels)
GROUP BY ALL
