-- Per project, photos without any confirmed label by the margin between the two best labels of its default model.
WITH labels AS (
    SELECT *, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels),
chosen AS (
    SELECT * FROM labels QUALIFY row_number() OVER (
        PARTITION BY project ORDER BY is_default DESC, trained_at DESC, model_version DESC) = 1),
latest AS (
    SELECT project, photo_id, arg_max(probs, (scored_at, score_id)) AS probs, any_value(labels) AS labels
    FROM image_scores JOIN chosen USING (model_version)
    WHERE probs IS NOT NULL AND len(probs) = len(labels) AND len(probs) > 1
      AND NOT list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x)))
    GROUP BY ALL),
places AS (
    SELECT project, photo_id, labels[i] AS name, CAST(probs[i] AS DOUBLE) AS p,
           row_number() OVER (PARTITION BY project, photo_id ORDER BY probs[i] DESC, i) AS place
    FROM latest, range(1, len(probs) + 1) AS r(i)),
pairs AS (
    SELECT a.project, a.photo_id, a.name AS first_label, b.name AS second_label, a.p - b.p AS margin
    FROM places a JOIN places b ON a.project = b.project AND a.photo_id = b.photo_id AND a.place = 1 AND b.place = 2
    WHERE NOT EXISTS (SELECT 1 FROM image_scores s JOIN model_labels m USING (model_version)
                      WHERE s.label IS NOT NULL AND m.project = a.project AND s.photo_id = a.photo_id))
SELECT project, photo_id, row_number() OVER (PARTITION BY project ORDER BY margin, photo_id) AS rank,
       first_label, second_label, margin FROM pairs
