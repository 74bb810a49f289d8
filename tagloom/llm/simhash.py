"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagloom.llm.common import connected_groups, stored
from tagloom.session import ship_package

CHUNK = 1 << 15
# Reference fingerprints: the 64-bit hashes of 0 to 15, spread over the space.
PIVOTS = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed integer; 0 without words.

    Words are the runs between ASCII white space with A-Z lower-cased. A bit is 1 if it is set in
    over half of the shingles' XXH64 hashes (seed 42), repeated shingles counting each time.
    """
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts)).view(">i8")[0])


def fingerprint_column(text: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(F.col(text))


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct longs in ``prints.fingerprint`` that differ in at
    most ``max_bits`` bits.

    Every fingerprint gets a table of its Hamming distances to the pivots. By the triangle
    inequality two fingerprints within ``max_bits`` have no pivot distance further apart than
    that, so a pair is discarded by its largest coordinate difference and only survivors are
    compared bit by bit. Pairs meet on two equal blocks out of ``max_bits`` + 2: that many
    differing bits leave at least two blocks untouched, so none is missed and no table is
    compared with all others.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    keys = [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))).alias("bits"))
            for i, (x, y) in enumerate(combinations(masks, 2))]
    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.xxhash64(F.lit(i)))).cast("tinyint").alias(f"d{i}")
                 for i in range(PIVOTS)]
    table = prints.select("fingerprint", F.struct(*distances).alias("pivots"), F.explode(F.array(*keys)).alias("key"))
    a, b = table.alias("a"), table.alias("b")
    furthest = F.greatest(*[F.abs(F.col(f"a.pivots.d{i}") - F.col(f"b.pivots.d{i}")) for i in range(PIVOTS)])
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (furthest <= max_bits)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint long, component_id) per document: the groups that fingerprints within
    ``max_bits`` bits form, directly or through others, named by their smallest doc_id.

    Copies share one fingerprint, so a group of any number of copies is searched as one row.
    Null and blank texts have fingerprint 0 and link like any other. Repeated rows are returned
    each; a null doc_id never names a group, unless the group has no other.
    """
    ship_package(docs.sparkSession)
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(text, shingle_words)
                              .alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected_groups(close_fingerprints(prints, max_bits))
    rooted = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id of every near-duplicate group. Rows that
    repeat an id are one document and stay or go together; rows without an id stay."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
    later = (groups.groupBy("doc_id").agg(F.min("component_id").alias("kept")).filter("kept < doc_id")
             .select(F.col("doc_id").alias(doc_id)))
    return docs.join(later, doc_id, "left_anti").select(docs.columns)
