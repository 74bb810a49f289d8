-- Greedy left-to-right, longest-first gazetteer matches (device, operation, room) in every command.
WITH RECURSIVE u AS (SELECT utterance_id AS id, regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+') AS ws FROM utterances
      WHERE text IS NOT NULL ),
g AS (SELECT DISTINCT term, kind, regexp_extract_all(lower(term), '\p{L}+') AS tw FROM lexicon WHERE kind IN ('device', 'operation', 'room')),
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
    GROUP BY ALL)
SELECT * FROM ents
