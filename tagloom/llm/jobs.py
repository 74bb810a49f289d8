"""Corpus jobs: each applies one operator to a whole input table and returns a result per row.

Every function takes (spark, root) and reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagloom.llm import (decontamination, embedding_dedup, fill_in_middle, html_text, line_dedup, packing, personal_data,
                         secret_scan, sharding, simhash, source_divergence, toxicity, url_reputation)

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file() -> str:
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 40 shards whose row counts differ by at most one, and number the
    rows of each shard; ``size`` is what a record of the text takes with a 16-byte header."""
    text = F.coalesce("text", F.lit(""))
    sizes = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(sizes, "doc_id", shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints over three-word shingles lie within two bits."""
    groups = simhash.near_duplicate_groups(read(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Cut all documents into power-of-two token sequences of at most 1024 and give each one's
    place and checksum."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_file(), longest=1024, end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines of 40 characters or more that five documents or more share, and give each
    document's line counts and the digest of what stays."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page address: by the longest fitting rule, else by its host's reputation."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return url_reputation.judge_urls(pages, URL_RULES).drop("url")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find emails, IP addresses, payment cards and phone numbers in all documents, with the
    digest of the fixed patterns' spans and the list of all spans."""
    found = personal_data.find_personal_data(read(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kind(spans: Column | str, kind: str) -> Column:
        return F.filter(spans, lambda s: s.kind == kind)

    both = F.concat("base", "learned")
    ordered = F.concat(*[F.array_sort(of_kind(both, kind)) for kind in personal_data.KINDS])
    return found.select("doc_id", *[F.size(of_kind("base", kind)).cast("long").alias(f"n_{kind}")
                                    for kind in personal_data.KINDS],
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(ordered).alias("spans"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their ids' checksum, whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn toxicity from the labelled documents outside the held-out fifth and score all documents."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, root, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find passages of 13 words that documents share with benchmark items, and mark documents of
    which they make up a twentieth or more."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Render all pages to the text that a reader sees."""
    return html_text.extract_text(read(spark, root, "pages").select("page_id", "html"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and name each connected group."""
    return embedding_dedup.near_duplicate_vectors(read(spark, root, "embeddings"), min_cosine=0.95)


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rank, for every source of a language, all other sources by how differently they write, and the
    50 terms that it uses more than its language does."""
    return source_divergence.source_divergence(read(spark, root, "documents"), min_docs=30, smoothing=5, top_terms=50)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find assigned passwords and tokens, access key ids, hexadecimal keys and what looks like them in
    all documents, with the digest of the fixed patterns' spans and the list of all spans."""
    found = secret_scan.find_secrets(read(spark, root, "documents").select("doc_id", "text"))
    order = {kind: i for i, kind in enumerate((*secret_scan.KINDS, "tagged"))}

    def listed(spans: Column) -> Column:
        rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, rank[s.kind], s.kind.alias("kind"), s.end.alias("end"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.transform("base", lambda s: s.kind)
    return found.select("doc_id", *[(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
                                    for kind in secret_scan.KINDS],
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "tagged")).alias("spans"))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Reorder all documents for infilling, half of them suffix first, and give the digests of the
    results and of the texts restored from them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    made = fill_in_middle.fill_in_middle(docs, seed=7, percent=100, spm_percent=50)
    restored = fill_in_middle.restore_text(F.col("text"), F.col("form"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
