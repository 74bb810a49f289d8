"""Gazetteer entity extraction: device, operation and room mentions in typed commands.

Words are scanned left to right; at each position the longest gazetteer term (most words)
whose words equal the next words is taken and the scan continues after it. Candidate matches
come from an equi-join of every word position with the terms starting with that word; the
greedy left-to-right choice is a fold over each utterance's (few) candidate positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import normalized, words

ENTITY_KINDS = ("device", "operation", "room")


def gazetteer(lexicon: DataFrame, kinds: tuple[str, ...] = ENTITY_KINDS) -> DataFrame:
    """Terms of the given kinds with their letter-run words: term, kind, twords, first, n."""
    g = lexicon.where(F.col("kind").isin(*kinds)).select(
        "term", "kind", F.regexp_extract_all(F.lower("term"), F.lit(r"(\p{L}+)"), 1).alias("twords"))
    g = g.where(F.size("twords") > 0)
    return g.select("term", "kind", "twords", F.col("twords")[0].alias("first"),
                    F.size("twords").alias("n")).dropDuplicates(["term", "kind"])


def extract_entities(df: DataFrame, lexicon: DataFrame, id_col: str, text_col: str = "text",
                     kinds: tuple[str, ...] = ENTITY_KINDS) -> DataFrame:
    """``id_col``, position (first word, 0-based), entity_type and value (the term as listed).

    A term listed under several kinds gives one row per kind. Null text gives no rows.
    """
    g = gazetteer(lexicon, kinds)
    docs = df.where(F.col(text_col).isNotNull()).select(id_col, words(normalized(F.col(text_col))).alias("ws"))
    at = docs.select(id_col, "ws", F.posexplode("ws").alias("pos", "first"))
    found = F.struct(F.col("pos").cast("int").alias("pos"), (-F.col("n")).cast("int").alias("minus_n"), "kind", "term")
    cand = (at.join(g, "first", "inner")
            .where(F.slice("ws", F.col("pos") + 1, F.col("n")) == F.col("twords"))
            .groupBy(id_col).agg(F.array_sort(F.collect_set(found)).alias("found")))
    start = F.struct(F.lit(0).alias("next"), F.lit(-1).alias("pos"), F.lit(0).alias("minus_n"),
                     F.array().cast("array<struct<pos:int,minus_n:int,kind:string,term:string>>").alias("acc"))

    def step(state, x):
        # From left to right, the longest term first; the same words under other kinds stay too.
        take = (x["pos"] >= state["next"]) | ((x["pos"] == state["pos"]) & (x["minus_n"] == state["minus_n"]))
        return F.when(take, F.struct((x["pos"] - x["minus_n"]).alias("next"), x["pos"].alias("pos"),
                                     x["minus_n"].alias("minus_n"), F.concat(state["acc"], F.array(x)).alias("acc"))
                      ).otherwise(state)

    return (cand.select(id_col, F.inline(F.aggregate("found", start, step)["acc"]))
            .groupBy(id_col, "pos", "kind").agg(F.min("term").alias("value"))
            .select(id_col, F.col("pos").alias("position"), F.col("kind").alias("entity_type"), "value"))
