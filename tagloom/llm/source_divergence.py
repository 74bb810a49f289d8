"""Which sources of a language write differently: exact distances between their term frequencies."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tagloom.llm.common import stored
from tagloom.session import ship_package

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # runs of letters, with every non-ASCII character
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCALE = 1_000_000_000
HELD_TERMS = 500_000
BLOCK_ROWS = 1_000_000
COUNTS = "lang string, source string, term string, count long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each group's terms and the documents that hold them over a partition's (lang, source,
    text) rows. Partial sums leave whenever ``HELD_TERMS`` of them are held."""
    schema = pa.schema([(n, pa.int64() if n in ("count", "docs") else pa.string())
                        for n in ("lang", "source", "term", "count", "docs")])
    counts: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)

    def partial_sums() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        counts.clear()
        docs.clear()
        return pa.record_batch([list(c) for c in zip(*rows, strict=True)] or [[]] * 5, schema=schema)

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = Counter(TERM.findall(text.translate(LOWER) if not text.isascii() else text.lower()))
            counts[lang, source].update(found)
            docs[lang, source].update(found.keys())
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield partial_sums()
    yield partial_sums()


def share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """1 + floor(SCALE * smoothed share of ``count``), in integers wide enough for any corpus."""
    wide = (count + smoothing).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + smoothing * terms).cast("decimal(20,0)"))


def common_shares(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """What each group of one language has in common with later ones, over one block of terms: the
    sum of the smaller of both groups' shares, less the group's zero share for every term. Groups
    that hold none of the terms have nothing to add; the first block lists them all the same.

    ``groups`` (lang, number, zero) numbers all groups by their share of a term that they lack, smallest
    first; ``terms`` (number, term, share) lists the terms that they hold. Sorted by term, then
    group, it is an index whose entries after a group's own are its later peers. A group scatters its
    terms through it into one dense row of peers, which first counts every peer as lacking them.
    """
    zeros = groups.sort_values("number").zero.to_numpy(np.int64)
    code = pd.factorize(terms.term)[0]
    order = np.lexsort((terms.number, code))
    code, peer, value = code[order], terms.number.to_numpy(np.int64)[order], terms.share.to_numpy(np.int64)[order]
    ends = np.searchsorted(code, code, side="right")
    by_group = np.argsort(peer, kind="stable")
    starts = np.searchsorted(peer[by_group], np.arange(len(zeros) + 1))
    rows = []
    for group in range(len(zeros)):
        own = by_group[starts[group]:starts[group + 1]]
        if not len(own) and groups.block.iloc[0]:
            continue
        mine, later = value[own], zeros[group + 1:]
        ranked = np.sort(mine)
        sums, smaller = np.append(0, np.cumsum(ranked)), np.searchsorted(ranked, later)
        row = sums[smaller] + later * (len(own) - smaller) - zeros[group] * len(own)
        sizes = ends[own] - own - 1
        entries = np.arange(sizes.sum()) + np.repeat(own + 1 - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        shares, peers = np.repeat(mine, sizes), peer[entries]
        np.add.at(row, peers - group - 1, np.minimum(shares, value[entries]) - np.minimum(shares, zeros[peers]))
        rows.append((group, row))
    return pd.DataFrame({"lang": groups.lang.iloc[0], "number": [g for g, _ in rows],
                         "common": pd.Series([r for _, r in rows], dtype=object)})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that compare the sources of each language.

    Terms are runs of letters with A-Z lower-cased; a language keeps those in at least ``min_docs`` of
    its documents. A group (language and source) gives each kept term the smoothed share of its
    occurrences, in billionths. Part ``pair`` ranks all other sources of the language by the sum of
    absolute differences of these shares; part ``term`` ranks the group's ``top_terms`` terms that it
    uses more than the whole language does. Ranks start with the largest value; ties follow the item.

    Every text is read once and summed per partition before the shuffle. A difference is both shares
    less twice the smaller one, so pairs only need their common shares: blocks of terms are
    indexed separately, each group adds up one row of peers per block, and the rows are summed. Blocks
    keep their size however many terms there are. The result has a row per pair of sources, so work
    and memory never exceed those of one row of it per group and block.

    Null texts, languages and sources count as empty ones, repeated rows count each, groups without
    kept terms take part, and other columns are ignored. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = stored(rows.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).filter(
        F.col("docs") >= min_docs).drop("docs")
    totals = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    used = counts.drop("docs").join(kept, ["lang", "term"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("zero", "source")) - 1
    groups = stored(
        rows.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(totals, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("zero", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"), smoothing)).otherwise(0))
        .withColumn("number", number), "term_groups")
    shares = stored(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", share(F.col("count"), F.col("total"), F.col("terms"), smoothing).alias("share"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms"), smoothing).alias("lang_share"), "zero"), "term_shares")

    blocks = 1 + shares.count() // BLOCK_ROWS
    by_block = shares.select("lang", "number", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    peers = groups.select("lang", "number", "zero", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
                          .alias("block"))
    common = (by_block.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block"))
              .applyInPandas(common_shares, "lang string, number int, common array<long>")
              .select("lang", "number", F.posexplode("common"))
              .groupBy("lang", "number", (F.col("number") + F.col("pos") + 1).alias("peer")).agg(F.sum("col").alias("common")))
    sums = shares.groupBy("lang", "number").agg((F.sum(F.col("share") - F.col("zero"))).alias("above_zero"))
    sized = groups.join(sums, ["lang", "number"], "left").select(
        "lang", "number", "source", (F.col("terms") * F.col("zero")).alias("least"),
        (F.coalesce("above_zero", F.lit(0)) + F.col("terms") * F.col("zero")).alias("sum"))
    other = sized.select("lang", F.col("number").alias("peer"), F.col("source").alias("other"), F.col("sum").alias("other_sum"))
    both = common.join(sized, ["lang", "number"]).join(other, ["lang", "peer"]).select(
        "lang", "source", "other", (F.col("sum") + F.col("other_sum") - 2 * (F.col("least") + F.col("common"))).alias("value"))
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value").unionByName(
        both.select("lang", F.col("other").alias("source"), F.lit("pair").alias("part"), F.col("source").alias("item"), "value"))
    telling = shares.filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(telling.withColumn("rank", rank).filter(F.col("rank") <= top_terms)))
