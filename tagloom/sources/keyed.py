"""Tables keyed by an id, in which newer versions of a row replace older ones.

Rows lie in buckets of their key's hash, and every bucket has two slots. An upsert merges only the
buckets that it touches, writes them to the slots not in use, and then commits which slots hold
the table. So a run that breaks off at any point changes nothing, its leftovers are overwritten by the
next upsert of the same buckets, and a bucket never keeps more than one old version. Once buckets
have grown to several times their intended size, an upsert deals all rows into more of them, in a new
folder.

One writer at a time; a reader must be done before the second upsert after it began.
"""

from __future__ import annotations

import json
import math
import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.session import path_exists

KEPT_COMMITS = 8


def last_commit(spark: SparkSession, path: str) -> Row | None:
    """The newest (version, folder, schema, bucket_rows, slots): the rows' folder and schema, how many
    a bucket held when last written, and per bucket a character, 0 or 1, or a dash for an empty bucket."""
    commits = os.path.join(path, "commits")
    return spark.read.parquet(commits).orderBy(F.desc("version")).first() if path_exists(spark, commits) else None


def commit(spark: SparkSession, path: str, version: int, **state: str | float) -> None:
    row = spark.range(1).select(F.lit(version).alias("version"), *[F.lit(v).alias(k) for k, v in state.items()],
                                F.lit(version % KEPT_COMMITS).alias("place"))
    (row.coalesce(1).write.mode("overwrite").partitionBy("place").option("partitionOverwriteMode", "dynamic")
     .parquet(os.path.join(path, "commits")))


def slot_in(slots: str) -> Column:
    """The character of column ``bucket``."""
    return F.substring(F.lit(slots), F.col("bucket") + 1, F.lit(1))


def stored_rows(spark: SparkSession, path: str, last: Row) -> DataFrame:
    """The table's rows with their ``bucket`` and ``slot``. Files of other slots are not opened."""
    schema = StructType.fromJson(json.loads(last.schema))
    rows = spark.read.schema(schema).parquet(os.path.join(path, "rows", last.folder))
    return rows.where(F.col("slot").cast("string") == slot_in(last.slots))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``."""
    last = last_commit(spark, path)
    if last is None:
        raise ValueError(f"no rows were ever stored in {path}")
    return stored_rows(spark, path, last).drop("bucket", "slot")


def upsert_keyed(new: DataFrame, path: str, key: str, order: str, bucket_rows: int = 1_000_000) -> None:
    """Store every row of ``new`` whose key is unknown or whose ``order`` is greater than that of
    the stored row; older and equal versions change nothing. A bucket is meant to hold ``bucket_rows``."""
    spark, columns = new.sparkSession, new.columns
    last = last_commit(spark, path)
    growth = 0 if last is None else math.ceil(math.log2(max(1, last.bucket_rows / bucket_rows)))
    in_place = last is not None and growth < 2
    folder, slots = (last.folder, last.slots) if in_place else (uuid.uuid4().hex, "-" * (2 ** growth * len(last.slots) if last else 1))
    bucket = F.pmod(F.xxhash64(key), F.lit(len(slots))).cast("int").alias("bucket")
    before = None if last is None else stored_rows(spark, path, last)
    if in_place:
        arriving = os.path.join(path, "arriving")
        new.write.mode("overwrite").parquet(arriving)
        new = spark.read.schema(new.schema).parquet(arriving)
        touched = {r.bucket for r in new.select(bucket).distinct().collect()}
        if not touched:
            return
        before = before.where(slot_in("".join("1" if b in touched else "0" for b in range(len(slots)))) == "1")

    rows = new.withColumn("stored", F.lit(0))
    if before is not None:
        rows = rows.unionByName(before.select(*columns, F.lit(1).alias("stored")))
    latest = F.max_by(F.struct(*columns), F.struct(order, "stored"))
    merged = (rows.groupBy(F.col(key).alias("key")).agg(latest.alias("row")).select("row.*").select("*", bucket)
              .withColumn("slot", F.when(slot_in(slots) == "0", 1).otherwise(0)))
    # One file per small bucket; large buckets are split at run time.
    (merged.hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket", "slot").option("partitionOverwriteMode", "dynamic")
     .parquet(os.path.join(path, "rows", folder)))

    written = spark.read.schema(merged.schema).parquet(os.path.join(path, "rows", folder))
    if in_place:
        slots = "".join(("1" if s == "0" else "0") if b in touched else s for b, s in enumerate(slots))
        written = written.where(F.col("bucket").isin(*touched) & (F.col("slot").cast("string") == slot_in(slots)))
    sizes = {r.bucket: r["count"] for r in written.groupBy("bucket").count().collect()}
    if not in_place:
        slots = "".join("0" if b in sizes else "-" for b in range(len(slots)))
    commit(spark, path, last.version + 1 if last else 0, folder=folder, schema=merged.schema.json(), slots=slots,
           bucket_rows=sum(sizes.values()) / max(1, len(sizes)))
