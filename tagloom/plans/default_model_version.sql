-- Per project: the default (else latest) version and its label count.
WITH labels AS (
    SELECT model_version, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels)
SELECT project, model_version, CAST(len(labels) AS INTEGER) AS n_labels FROM (
    SELECT m.project, m.model_version, l.labels,
           row_number() OVER (PARTITION BY project ORDER BY is_default DESC, trained_at DESC, model_version DESC) AS r
    FROM model_labels m JOIN labels l USING (model_version)) WHERE r = 1
