-- The registry with each version's agreement with people's labels; the best is its project's default.
WITH labels AS (
    SELECT *, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels),
rated AS (
    SELECT model_version, count(*) AS n_rated, count(*) FILTER (WHERE labels[list_position(probs, list_max(probs))] = label) AS n_correct
    FROM image_scores JOIN labels USING (model_version)
    WHERE label IS NOT NULL AND probs IS NOT NULL AND len(probs) > 0 AND len(probs) = len(labels)
      AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))
    GROUP BY ALL),
v AS (
    SELECT project, model_version, trained_at, coalesce(n_rated, 0) AS n_rated, coalesce(n_correct, 0) AS n_correct,
           CASE WHEN n_rated > 0 THEN n_correct / n_rated END AS agreement
    FROM labels LEFT JOIN rated USING (model_version))
SELECT project, model_version, n_rated, n_correct, agreement,
       row_number() OVER (PARTITION BY project ORDER BY agreement DESC NULLS LAST, trained_at DESC, model_version DESC) = 1 AS is_default
FROM v
