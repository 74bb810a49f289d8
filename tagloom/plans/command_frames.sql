-- Unlabelled commands as frames: naive Bayes intent plus the first device and room matched (device and room terms only).
WITH RECURSIVE u AS (SELECT utterance_id AS id, regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+') AS ws FROM utterances
      WHERE text IS NOT NULL AND intent IS NULL),
g AS (SELECT DISTINCT term, kind, regexp_extract_all(lower(term), '\p{L}+') AS tw FROM lexicon WHERE kind IN ('device', 'room')),
cand AS (SELECT u.id, p.pos, g.term, g.kind, len(g.tw) AS n
         FROM u, range(0, len(u.ws)) AS p(pos), g
         WHERE len(g.tw) > 0 AND u.ws[p.pos + 1 : p.pos + len(g.tw)] = g.tw),
longest AS (SELECT id, pos, max(n) AS n FROM cand GROUP BY ALL),
walk(id, pos, total) AS (
    SELECT id, 0, len(ws) FROM u
    UNION ALL
    SELECT w.id, w.pos + coalesce(l.n, 1), w.total FROM walk w LEFT JOIN longest l ON l.id = w.id AND l.pos = w.pos
    WHERE w.pos < w.total),
ents AS (
    SELECT c.id AS utterance_id, CAST(c.pos AS INTEGER) AS position, c.kind AS entity_type, min(c.term) AS value
    FROM walk w JOIN longest l ON l.id = w.id AND l.pos = w.pos JOIN cand c ON c.id = l.id AND c.pos = l.pos AND c.n = l.n
    GROUP BY ALL),
nbu AS (SELECT *, regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+') AS ws FROM utterances),
train AS (SELECT * FROM nbu WHERE intent IS NOT NULL AND text IS NOT NULL),
classes AS (SELECT intent, count(*) AS n_c, sum(len(ws)) AS words_c FROM train GROUP BY intent),
tot AS (SELECT count(*) AS n FROM train),
tw AS (SELECT intent, unnest(ws) AS w FROM train),
vocab AS (SELECT DISTINCT w FROM tw),
nv AS (SELECT count(*) AS nv FROM vocab),
wc AS (SELECT w, intent, count(*) AS cnt FROM tw GROUP BY ALL),
rows_ AS (SELECT utterance_id AS id, text FROM utterances WHERE text IS NOT NULL AND intent IS NULL),
qw AS (SELECT id, unnest(regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+')) AS w FROM rows_),
qk AS (SELECT qw.* FROM qw JOIN vocab USING (w)),
scores AS (
    SELECT x.id, c.intent,
           ln(c.n_c / tot.n) + coalesce(sum(CASE WHEN qk.w IS NOT NULL THEN ln((coalesce(wc.cnt, 0) + 1) / (c.words_c + nv.nv)) END), 0) AS s
    FROM rows_ x CROSS JOIN classes c CROSS JOIN tot CROSS JOIN nv
    LEFT JOIN qk ON qk.id = x.id
    LEFT JOIN wc ON wc.w = qk.w AND wc.intent = c.intent
    GROUP BY x.id, c.intent, c.n_c, c.words_c, tot.n, nv.nv),
best AS (SELECT id, intent FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY s DESC, intent) AS r FROM scores) WHERE r = 1),
firsts AS (SELECT utterance_id, arg_min(value, position) FILTER (WHERE entity_type = 'device') AS device,
                  arg_min(value, position) FILTER (WHERE entity_type = 'room') AS room FROM ents GROUP BY 1)
SELECT b.id AS utterance_id, b.intent, f.device, f.room FROM best b LEFT JOIN firsts f ON f.utterance_id = b.id
