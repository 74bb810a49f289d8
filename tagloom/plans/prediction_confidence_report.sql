-- Per version and predicted label: rows, mean top probability, rows below one half.
WITH labels AS (
    SELECT model_version, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels),
j AS (SELECT s.model_version, s.probs, l.labels, ((probs IS NOT NULL AND len(probs) > 0 AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))) AND l.labels IS NOT NULL AND len(probs) = len(l.labels)) AS ok
      FROM image_scores s LEFT JOIN labels l USING (model_version))
SELECT model_version, CASE WHEN ok THEN labels[list_position(probs, list_max(probs))] END AS label, count(*) AS n,
       CASE WHEN bool_and(ok) THEN avg(CAST(list_max(probs) AS DOUBLE)) END AS mean_top,
       CASE WHEN bool_and(ok) THEN count(*) FILTER (WHERE list_max(probs) < 0.5) END AS n_below_half
FROM j GROUP BY model_version, ok, 2
