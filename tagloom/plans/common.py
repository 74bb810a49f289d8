"""Helpers shared by the jobs: reading inputs and writing result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagloom.session import job_dir, ship_package
from tagloom.sources.tables import read_table


def tables(spark: SparkSession, root: str, *names: str, hit_fields: list[str] | None = None) -> list[DataFrame]:
    """Input tables by name; also makes this package importable by the executors' Python.
    ``hit_fields`` limits what is read of the hits in search responses."""
    ship_package(spark)
    return [read_table(spark, root, n, hit_fields) for n in names]


def spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """``df`` dealt over ``tasks``, if a number is given: for tables that lie in fewer row groups than
    the cluster has cores. Large tables are best parsed where they are read, without a shuffle."""
    return df.repartition(tasks) if tasks else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet; with ``partition_by`` only the written partitions are replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out if out else job_dir(spark, job)


def sub(path: str, name: str) -> str:
    return os.path.join(path, name)


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, over views named like the input tables,
    or None where the result cannot be stated in SQL."""
    path = os.path.join(os.path.dirname(__file__), f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()
