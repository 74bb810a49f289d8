-- Label files as indexed lines: drop one final line feed, split, strip.
WITH labels AS (
    SELECT model_version, list_transform(CASE WHEN label_file = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(label_file, '\n$', ''), chr(10)) END,
           lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS labels
    FROM model_labels)
SELECT model_version, CAST(i - 1 AS INTEGER) AS label_idx, labels[i] AS label
FROM labels, range(1, len(labels) + 1) AS r(i)
