"""Document operators: current versions, lexicon sentiment, RAKE key phrases, request payloads.

Key phrases follow RAKE (Rose et al., 2010): candidates are maximal runs of non-stop words
separated only by white space; a word scores degree/frequency over the candidates, and a
phrase the sum of its word scores. The job runs relationally: tokens are exploded with their
position, candidate ids are a running count of breaks, and every later step (candidate sizes,
word degrees, phrase scores, top-k) is keyed by the document first, so after the one shuffle
by document Spark reuses that partitioning for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import clean_language, normalized, words

# A token is a run of Unicode letters, or a run of characters that are neither letters nor
# (Unicode) white space; the latter break key-phrase candidates.
# Hash groups within which documents are numbered.
NUMBERED_GROUPS = 1024
TOKEN = r"(?U)(\p{L}+|[^\p{L}\s]+)"


def current_documents(docs: DataFrame) -> DataFrame:
    """Per doc_id the latest version by submitted_at (equal versions are identical copies)."""
    latest = F.max_by(F.struct("language", "text", "submitted_at"), F.col("submitted_at"))
    return docs.groupBy("doc_id").agg(latest.alias("d")).select("doc_id", "d.language", "d.text", "d.submitted_at")


def document_versions(docs: DataFrame) -> DataFrame:
    """Each distinct (doc_id, submitted_at) version once."""
    return docs.dropDuplicates(["doc_id", "submitted_at"])


def terms_by_language(lexicon: DataFrame, kind: str, alias: str) -> DataFrame:
    """One row per language with the list of its lexicon terms of ``kind``."""
    return (lexicon.where(F.col("kind") == kind).groupBy(F.col("language").alias("lang"))
            .agg(F.collect_set("term").alias(alias)))


def _count_in(ws: Column, terms: Column) -> Column:
    return F.size(F.filter(ws, lambda w: F.coalesce(F.array_contains(terms, w), F.lit(False))))


def lexicon_sentiment(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``lang``, ``pos``, ``neg``, ``score`` = (pos+1)/(pos+neg+2) and ``sentiment``.

    Words are matched against the positive and negative terms of the document's language
    (trimmed, lower-cased); the per-language term lists are tiny and joined once per language.
    Null text gives null counts, score and label; empty text scores 0.5.
    """
    from tagloom.functions.columns import sentiment_label
    pos = terms_by_language(lexicon, "positive", "pos_terms")
    neg = terms_by_language(lexicon, "negative", "neg_terms")
    d = docs.withColumn("lang", clean_language(F.col("language"))).withColumn("ws", words(normalized(F.col("text"))))
    d = d.join(pos, "lang", "left").join(neg, "lang", "left")
    empty = F.array().cast("array<string>")
    d = (d.withColumn("pos", _count_in(F.col("ws"), F.coalesce("pos_terms", empty)))
         .withColumn("neg", _count_in(F.col("ws"), F.coalesce("neg_terms", empty))))
    d = d.withColumn("pos", F.when(F.col("text").isNotNull(), F.col("pos")).cast("int")) \
         .withColumn("neg", F.when(F.col("text").isNotNull(), F.col("neg")).cast("int"))
    score = (F.col("pos") + 1) / (F.col("pos") + F.col("neg") + 2)
    return (d.withColumn("score", score.cast("double"))
            .withColumn("sentiment", sentiment_label(F.col("score")))
            .drop("ws", "pos_terms", "neg_terms"))


def key_phrases(docs: DataFrame, lexicon: DataFrame, key: list[str], k: int = 5) -> DataFrame:
    """Top ``k`` RAKE phrases per document: ``key`` columns, rank (1..k), phrase, score.

    ``docs`` needs ``key``, ``language`` and ``text``. Stop words are the lexicon's ``stop``
    terms of the document's language (trimmed, lower-cased); other languages have none.
    Null or empty text gives no rows. Ranking is by score (rounded to 9 decimals, so float
    summation order cannot reorder equal scores) descending, then phrase ascending.
    """
    stops = terms_by_language(lexicon, "stop", "stops")
    d = (docs.where(F.col("text").isNotNull())
         .select(*key, clean_language(F.col("language")).alias("lang"), normalized(F.col("text")).alias("t"))
         .join(stops, "lang", "left"))
    toks = d.select(*key, "stops", F.posexplode(F.regexp_extract_all("t", F.lit(TOKEN), 1)).alias("pos", "tok"))
    is_break = (~F.col("tok").rlike(r"^\p{L}")) | F.coalesce(F.array_contains("stops", F.col("tok")), F.lit(False))
    by_doc = Window.partitionBy(*key).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toks = toks.select(*key, "pos", "tok", F.sum(is_break.cast("int")).over(by_doc).alias("cand"),
                       is_break.alias("brk"))
    ws = toks.where(~F.col("brk"))
    ws = ws.withColumn("cand_len", F.count("*").over(Window.partitionBy(*key, "cand")))
    by_word = Window.partitionBy(*key, "tok")
    ws = ws.withColumn("word_score", F.sum("cand_len").over(by_word) / F.count("*").over(by_word))
    phrases = (ws.groupBy(*key, "cand")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))),
                                             lambda s: s["tok"]), " ").alias("phrase"),
                    F.sum("word_score").alias("score")))
    distinct = phrases.groupBy(*key, "phrase").agg(F.max("score").alias("score"))
    w = Window.partitionBy(*key).orderBy(F.round("score", 9).desc(), F.col("phrase").asc())
    ranked = distinct.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*key, F.col("rank").cast("int").alias("rank"), "phrase", "score")


def pack_documents(docs: DataFrame, docs_per_payload: int) -> DataFrame:
    """Group documents into JSON payloads ``{"documents": [{"language", "id", "text"}, ...]}`` of
    ``docs_per_payload`` documents each; only the last payload may hold fewer.

    Documents are numbered without gaps, in the order of their ids within hash groups, so the same
    table always gives the same payloads. Each group is numbered by a task of its own, after the
    documents of the groups before it have been counted.
    """
    rows = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERED_GROUPS)).alias("group"),
                       F.struct(F.col("doc_id").alias("id"), "language", "text").alias("d"))
    counts = rows.groupBy("group").agg(F.count("*").alias("n"))
    before = counts.select("group", (F.sum("n").over(Window.orderBy("group")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("group").orderBy("d")) - 1
    grouped = (rows.withColumn("number", number).join(before, "group")
               .groupBy(F.floor((F.col("before") + F.col("number")) / docs_per_payload).alias("batch"))
               .agg(F.array_sort(F.collect_list("d")).alias("ds")))
    elements = F.transform("ds", lambda d: F.struct(d["language"].alias("language"), d["id"].alias("id"),
                                                     d["text"].alias("text")))
    payload = F.to_json(F.struct(elements.alias("documents")), {"ignoreNullFields": "false"})
    return grouped.select("batch", F.size("ds").cast("int").alias("n_docs"), payload.alias("payload"))


PAYLOAD_SCHEMA = "documents array<struct<language: string, id: string, text: string>>"


def unpack_payloads(payloads: DataFrame) -> DataFrame:
    """Documents parsed back out of ``pack_documents`` payloads."""
    parsed = payloads.select(F.from_json("payload", PAYLOAD_SCHEMA).alias("p"))
    return parsed.select(F.inline("p.documents")).select(F.col("id").alias("doc_id"), "language", "text")
