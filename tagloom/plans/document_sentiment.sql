-- Lexicon sentiment of the current version of every document.
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM text_docs ORDER BY doc_id, submitted_at DESC), polar AS (SELECT language AS lang, list(term) FILTER (WHERE kind = 'positive') AS pos_terms,
                  list(term) FILTER (WHERE kind = 'negative') AS neg_terms FROM lexicon GROUP BY 1), scored AS (
    SELECT d.*, CASE WHEN text IS NOT NULL THEN len(list_filter(ws, lambda w: list_contains(coalesce(pos_terms, []), w))) END AS pos,
           CASE WHEN text IS NOT NULL THEN len(list_filter(ws, lambda w: list_contains(coalesce(neg_terms, []), w))) END AS neg
    FROM (SELECT *, lower(trim(language)) AS lang, regexp_extract_all(lower(nfc_normalize(text)), '\p{L}+') AS ws FROM docs) d LEFT JOIN polar USING (lang)),
final AS (SELECT *, (pos + 1) / (pos + neg + 2) AS score,
                 CASE WHEN pos IS NULL THEN NULL WHEN (pos + 1) / (pos + neg + 2) >= 0.5 THEN 'positive' ELSE 'negative' END AS sentiment
          FROM scored)
SELECT doc_id, lang AS language, score, sentiment FROM final
