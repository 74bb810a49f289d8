"""Helpers shared by the corpus operators: written intermediate tables, ASCII folding and connected groups."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from tagloom.session import job_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared checkpoint folder and read back. Later
    steps start from the written rows, so a lost executor costs at most a reread."""
    path = job_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column | str) -> Column:
    """A-Z as a-z; every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def connected_groups(links: DataFrame) -> DataFrame:
    """The connected groups of an undirected graph as rows (node, root), root being the group's
    smallest node; nodes without links to others are left out.

    ``links`` has two long columns, one row per link. Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node seen next to it, until all groups
    are stars. Rounds grow with the logarithm of a group's diameter and rows never exceed the links.
    The minima are combined before their shuffle and rebalanced after it, so that the join with
    them has shuffles of its own and can split a node with very many links.
    """
    a, b = links.columns
    pairs = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .filter("high > low").distinct(), "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).hint("rebalance")
        larger = (both.join(least, "high").filter("low > high")
                  .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least")).hint("rebalance")
        smaller = (larger.join(least, "high").filter("low > least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        pairs = stored(smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return (pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
                    .unionByName(pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()))
        before = now
