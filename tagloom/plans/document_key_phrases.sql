-- Top five RAKE phrases of the current version of every document.
WITH docs AS (SELECT *, doc_id AS key FROM (SELECT DISTINCT ON (doc_id) * FROM text_docs ORDER BY doc_id, submitted_at DESC)),
stops AS (SELECT language AS lang, list(term) AS stops FROM lexicon WHERE kind = 'stop' GROUP BY 1),
toks AS (
    SELECT key, stops, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS pos
    FROM (SELECT key, stops, regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+|[^\p{L}\s\p{Z}\x{85}]+') AS t
          FROM docs LEFT JOIN stops ON stops.lang = lower(trim(docs.language)) WHERE text IS NOT NULL)),
flagged AS (
    SELECT key, pos, tok, NOT regexp_matches(tok, '^\p{L}') OR coalesce(list_contains(stops, tok), false) AS brk FROM toks),
cands AS (
    SELECT key, pos, tok, brk, sum(CAST(brk AS INTEGER)) OVER (PARTITION BY key ORDER BY pos) AS cand FROM flagged),
ws AS (SELECT key, pos, tok, cand, count(*) OVER (PARTITION BY key, cand) AS cand_len FROM cands WHERE NOT brk),
scored AS (SELECT *, sum(cand_len) OVER (PARTITION BY key, tok) / count(*) OVER (PARTITION BY key, tok) AS word_score FROM ws),
phrases AS (SELECT key, cand, string_agg(tok, ' ' ORDER BY pos) AS phrase, sum(word_score) AS score FROM scored GROUP BY key, cand),
distinct_phrases AS (SELECT key, phrase, max(score) AS score FROM phrases GROUP BY key, phrase),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY round(score, 9) DESC, phrase) AS rank FROM distinct_phrases)
SELECT key AS doc_id, CAST(rank AS INTEGER) AS rank, phrase, score FROM ranked WHERE rank <= 5
