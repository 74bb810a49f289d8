"""Jobs over submitted documents and stored text-service responses."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.text import clean_language
from tagloom.operators import responses as R
from tagloom.operators import reviews as RV
from tagloom.operators import text as TX
from tagloom.plans.common import output_dir, sub, tables, write_table
from tagloom.sources.keyed import read_keyed, upsert_keyed

K = 5
DOCS_PER_PAYLOAD = 2


def key_phrases(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Top key phrases of every document version with their scores."""
    docs, lexicon = tables(spark, root, "text_docs", "lexicon")
    versions = TX.document_versions(docs)
    return TX.key_phrases(versions, lexicon, ["doc_id", "submitted_at"], k)


def document_key_phrases(spark: SparkSession, root: str, out: str | None = None, k: int = K) -> DataFrame:
    """Key phrases of the current version of every document, stored keyed by doc_id.

    A document's phrases are replaced as a whole when a newer version arrives, also by none.
    """
    docs, lexicon = tables(spark, root, "text_docs", "lexicon")
    current = TX.current_documents(docs)
    phrases = TX.key_phrases(current, lexicon, ["doc_id"], k).groupBy("doc_id").agg(
        F.collect_list(F.struct("rank", "phrase", "score")).alias("phrases"))
    path = sub(output_dir(spark, "document_key_phrases", out), "phrases")
    upsert_keyed(current.select("doc_id", "submitted_at").join(phrases, "doc_id", "left"), path, "doc_id", "submitted_at")
    return read_keyed(spark, path).select("doc_id", F.inline("phrases"))


def key_phrase_frequency(spark: SparkSession, root: str, k: int = K, top: int = 20) -> DataFrame:
    """Per language, the phrases most current documents have among their top ``k``."""
    docs, lexicon = tables(spark, root, "text_docs", "lexicon")
    current = TX.current_documents(docs)
    phrases = TX.key_phrases(current, lexicon, ["doc_id"], k)
    langs = current.select("doc_id", clean_language(F.col("language")).alias("language"))
    counts = (phrases.join(langs, "doc_id").groupBy("language", "phrase")
              .agg(F.count_distinct("doc_id").alias("n_docs")))
    w = Window.partitionBy("language").orderBy(F.col("n_docs").desc(), F.col("phrase").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "phrase", "n_docs")


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every document version."""
    docs, lexicon = tables(spark, root, "text_docs", "lexicon")
    scored = TX.lexicon_sentiment(TX.document_versions(docs), lexicon)
    return scored.select("doc_id", "submitted_at", "pos", "neg", "score", "sentiment")


def document_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sentiment of the current version of every document, upserted into a table by doc_id."""
    docs, lexicon = tables(spark, root, "text_docs", "lexicon")
    scored = TX.lexicon_sentiment(TX.current_documents(docs), lexicon)
    rows = scored.select("doc_id", F.col("lang").alias("language"), "submitted_at", "score", "sentiment")
    out = output_dir(spark, "document_sentiment", out)
    upsert_keyed(rows, sub(out, "sentiment"), "doc_id", "submitted_at")
    return read_keyed(spark, sub(out, "sentiment")).select("doc_id", "language", "score", "sentiment")


def sentiment_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language, lexicon sentiment of the current documents with text."""
    docs, lexicon = tables(spark, root, "text_docs", "lexicon")
    current = TX.current_documents(docs).where(F.col("text").isNotNull())
    scored = TX.lexicon_sentiment(current, lexicon)
    return scored.groupBy(F.col("lang").alias("language")).agg(
        F.count("*").alias("n_docs"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative"),
        F.avg("score").alias("mean_score"))


def _current_with_text(spark: SparkSession, root: str) -> DataFrame:
    (docs,) = tables(spark, root, "text_docs")
    current = TX.current_documents(docs).where(F.col("text").isNotNull())
    return current.select("doc_id", clean_language(F.col("language")).alias("language"), "text")


def pack_documents(spark: SparkSession, root: str, docs_per_payload: int = DOCS_PER_PAYLOAD) -> DataFrame:
    """Current documents grouped into JSON request payloads, each document in one payload."""
    return TX.pack_documents(_current_with_text(spark, root), docs_per_payload)


def document_batches_roundtrip(spark: SparkSession, root: str, docs_per_payload: int = DOCS_PER_PAYLOAD) -> DataFrame:
    """Documents packed into payloads and parsed back; equals the packed input."""
    return TX.unpack_payloads(TX.pack_documents(_current_with_text(spark, root), docs_per_payload))


def unpack_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored key-phrase responses flattened to one row per document and phrase."""
    (responses,) = tables(spark, root, "service_responses")
    return R.key_phrase_rows(responses)


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    """Stored sentiment scores labelled positive or negative."""
    (responses,) = tables(spark, root, "service_responses")
    return R.sentiment_rows(responses)


def service_response_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse stored service bodies into one typed table per shape; quarantine the rest."""
    (responses,) = tables(spark, root, "service_responses")
    out = sub(output_dir(spark, "service_response_ingest", out), "landed")
    write_table(R.ingest(responses), out, partition_by=["shape"])
    return spark.read.parquet(out).where(F.col("shape") != "quarantine").select(*R.FLAT)


def sentiment_response_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Service sentiment labels against local lexicon labels of the same documents."""
    responses, docs, lexicon = tables(spark, root, "service_responses", "text_docs", "lexicon")
    service = R.sentiment_rows(responses).where(F.col("score").isNotNull() & ~F.isnan("score"))
    current = TX.current_documents(docs).where(F.col("text").isNotNull())
    local = TX.lexicon_sentiment(current, lexicon).select("doc_id", F.col("sentiment").alias("local_label"))
    return (service.join(local, "doc_id", "inner")
            .groupBy(F.col("sentiment").alias("service_label"), "local_label").agg(F.count("*").alias("n")))


def review_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn sentiment from star-rated reviews, save the model, and score every review with text.
    Rated reviews whose id is divisible by five are held out of the training."""
    (reviews,) = tables(spark, root, "reviews")
    path = sub(output_dir(spark, "review_sentiment", out), "model")
    RV.train_sentiment(RV.rated(reviews).where(F.col("review_id") % 5 != 0)).write().overwrite().save(path)
    scored = RV.score_sentiment(PipelineModel.load(path), reviews.select("review_id", "language", "text"))
    return scored.select("review_id", "score", "sentiment")
