"""From raw documents to packed training sequences.

Each stage takes (spark, documents so far, folder of the input tables) and returns the documents
that it keeps, with their columns unchanged; the last returns token sequences. Stages are written
and read back one by one, so a run that fails repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagloom.llm import decontamination, jobs, line_dedup, packing, simhash
from tagloom.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, finds likely toxic."""
    model = jobs.toxicity_model(docs, jobs.read(spark, root, "labels"))
    return docs.filter(model.column("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that five or more documents share from all but one of them."""
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("row")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others), min_chars=40, min_docs=5)
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"row.{c}") for c in docs.columns}
    if "n_chars" in columns:
        shorter = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, shorter).otherwise(columns["n_chars"])
    return kept.select(*[column.alias(c) for c, column in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group whose SimHash fingerprints lie within two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into token sequences whose lengths are powers of two up to 1024."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), longest=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = jobs.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
