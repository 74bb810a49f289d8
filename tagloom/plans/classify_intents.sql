-- Naive Bayes (add-one) intent of every command with text, trained on the labelled commands.
WITH u AS (SELECT *, regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+') AS ws FROM utterances),
train AS (SELECT * FROM u WHERE intent IS NOT NULL AND text IS NOT NULL),
classes AS (SELECT intent, count(*) AS n_c, sum(len(ws)) AS words_c FROM train GROUP BY intent),
tot AS (SELECT count(*) AS n FROM train),
tw AS (SELECT intent, unnest(ws) AS w FROM train),
vocab AS (SELECT DISTINCT w FROM tw),
nv AS (SELECT count(*) AS nv FROM vocab),
wc AS (SELECT w, intent, count(*) AS cnt FROM tw GROUP BY ALL),
rows_ AS (SELECT utterance_id AS id, text FROM utterances WHERE text IS NOT NULL),
qw AS (SELECT id, unnest(regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+')) AS w FROM rows_),
qk AS (SELECT qw.* FROM qw JOIN vocab USING (w)),
scores AS (
    SELECT x.id, c.intent,
           ln(c.n_c / tot.n) + coalesce(sum(CASE WHEN qk.w IS NOT NULL THEN ln((coalesce(wc.cnt, 0) + 1) / (c.words_c + nv.nv)) END), 0) AS s
    FROM rows_ x CROSS JOIN classes c CROSS JOIN tot CROSS JOIN nv
    LEFT JOIN qk ON qk.id = x.id
    LEFT JOIN wc ON wc.w = qk.w AND wc.intent = c.intent
    GROUP BY x.id, c.intent, c.n_c, c.words_c, tot.n, nv.nv),
best AS (SELECT id, intent, s AS log_score FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY s DESC, intent) AS r FROM scores) WHERE r = 1)
SELECT id AS utterance_id, intent, log_score FROM best
