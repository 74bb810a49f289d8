"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (rather than inferring) keeps every job's types fixed and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

IMAGE_STRUCT = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

HIT_STRUCT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("content_url", T.StringType()),
    T.StructField("host_page_url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("encoding_format", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("image_type", T.StringType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "search_results": _schema(
        ("response_id", T.LongType()), ("query", T.StringType()), ("offset", T.LongType()),
        ("requested_at", TS), ("ingested_at", TS), ("status", T.IntegerType()),
        ("images", T.ArrayType(HIT_STRUCT))),
    "request_labels": _schema(
        ("rule_id", T.LongType()), ("project", T.StringType()), ("source", T.StringType()),
        ("request", T.StringType()), ("tag_names", T.ArrayType(T.StringType())),
        ("class_ord", T.IntegerType()), ("added_at", TS)),
    "vision_tags": _schema(
        ("tag_id", T.StringType()), ("project", T.StringType()), ("tag_name", T.StringType()),
        ("created_at", TS)),
    "listing_pages": _schema(
        ("page_id", T.LongType()), ("url", T.StringType()), ("path", T.StringType()),
        ("page_no", T.IntegerType()), ("fetched_at", TS), ("status", T.IntegerType()),
        ("content_type", T.StringType()), ("html", T.StringType())),
    "photos": _schema(
        ("photo_id", T.LongType()), ("url", T.StringType()), ("fetched_at", TS),
        ("orientation", T.IntegerType()), ("image", IMAGE_STRUCT)),
    "image_scores": _schema(
        ("score_id", T.LongType()), ("photo_id", T.LongType()), ("model_version", T.StringType()),
        ("scored_at", TS), ("embedding", T.ArrayType(T.FloatType())),
        ("probs", T.ArrayType(T.FloatType())), ("label", T.StringType())),
    "model_labels": _schema(
        ("model_version", T.StringType()), ("project", T.StringType()), ("trained_at", TS),
        ("is_default", T.BooleanType()), ("label_file", T.StringType())),
    "text_docs": _schema(
        ("doc_id", T.StringType()), ("language", T.StringType()), ("text", T.StringType()),
        ("submitted_at", TS)),
    "service_responses": _schema(
        ("response_id", T.LongType()), ("service", T.StringType()), ("request_key", T.StringType()),
        ("received_at", TS), ("status", T.IntegerType()), ("body", T.StringType())),
    "utterances": _schema(
        ("utterance_id", T.LongType()), ("channel", T.StringType()), ("text", T.StringType()),
        ("intent", T.StringType()), ("said_at", TS)),
    "audio_clips": _schema(
        ("clip_id", T.LongType()), ("path", T.StringType()), ("device", T.StringType()),
        ("recorded_at", TS), ("content", T.BinaryType())),
    "recognizer_phrases": _schema(("pitch_hz", T.LongType()), ("phrase", T.StringType())),
    "lexicon": _schema(
        ("term", T.StringType()), ("kind", T.StringType()), ("language", T.StringType())),
    "image_files": _schema(
        ("file_id", T.LongType()), ("url", T.StringType()), ("fetched_at", TS), ("status", T.IntegerType()),
        ("content_type", T.StringType()), ("content", T.BinaryType())),
    "exported_models": _schema(
        ("model_version", T.StringType()), ("output", T.IntegerType()), ("quarter", T.IntegerType()),
        ("channel", T.IntegerType()), ("weight", T.DoubleType())),
    "reviews": _schema(
        ("review_id", T.LongType()), ("language", T.StringType()), ("text", T.StringType()),
        ("stars", T.IntegerType()), ("posted_at", TS)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def narrowed(schema: T.StructType, hit_fields: list[str]) -> T.StructType:
    """``schema`` with only ``hit_fields`` declared for the hits in ``images``."""
    hits = T.ArrayType(T.StructType([f for f in HIT_STRUCT if f.name in hit_fields]))
    return T.StructType([T.StructField(f.name, hits) if f.name == "images" else f for f in schema])


def read_table(spark: SparkSession, root: str, name: str, hit_fields: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema. Of the hits in search responses
    only ``hit_fields`` are read, where given: Spark does not prune fields inside a list that is
    transformed or aggregated whole."""
    schema = SCHEMAS[name]
    if hit_fields is not None and name == "search_results":
        schema = narrowed(schema, hit_fields)
    return spark.read.schema(schema).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: files named ``<name>.parquet*`` landing in ``root``, or files of
    any name landing in folders so named."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(root, name)}*")


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """A label file (one label per line, line position = class index) as (label_idx, label).

    The file is read whole; one final line feed is dropped, lines are stripped of white space
    (carriage returns included) and blank lines keep their index.
    """
    from pyspark.sql import functions as F

    from tagloom.functions.columns import label_lines
    text = spark.read.text(path, wholetext=True)
    return (text.select(F.posexplode(label_lines(F.col("value"))).alias("label_idx", "label"))
            .select(F.col("label_idx").cast("int").alias("label_idx"), "label"))
