"""Benchmark passages in training documents, found through a positional inverted index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from tagloom.llm.common import stored
from tagloom.session import ship_package

# After lower-casing A-Z: digits, letters and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
ANCHORS = 3
MARKS = 1 << 24
COUNTED = 1 << 20
# Items that one task compares with a document at a time.
COMPARED = 200


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_hashes(found: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(found, object)).view(np.int64)


def marked(terms: DataFrame) -> Broadcast:
    """Marks, for every task, at the places of the given terms' hashes."""
    places = terms.select(F.col("term").bitwiseAND(MARKS - 1).cast("int").alias("place")).distinct().toArrow()
    marks = np.zeros(MARKS, bool)
    marks[places.column(0).to_numpy()] = True
    return terms.sparkSession.sparkContext.broadcast(marks)


def window_anchors(counts: np.ndarray, window: int) -> set[int]:
    """Places in an item that hold, for every window of it, that window's rarest terms. ``counts`` says
    how often each word of the item occurs."""
    places: set[int] = set()
    for start in range(max(1, len(counts) - window + 1)):
        inside = range(start, min(start + window, len(counts)))
        places.update(sorted(inside, key=lambda i: (counts[i], i))[:ANCHORS])
    return places


def phrase_places(doc: np.ndarray, item: np.ndarray, shift: int, window: int, changed: int) -> tuple[np.ndarray, int, bool]:
    """Where in ``doc`` windows of ``item`` laid at ``shift`` start that fit exactly, how long they are,
    and whether some window fits but for up to ``changed`` replaced words."""
    size = min(window, len(item))
    first, end = max(0, -shift), min(len(item), len(doc) - shift)
    if end - first < size:
        return np.zeros(0, np.int64), size, False
    same = np.concatenate(([0], np.cumsum(doc[first + shift:end + shift] == item[first:end])))
    fitting = same[size:] - same[:-size]
    return np.flatnonzero(fitting == size) + first + shift, size, bool((fitting >= size - changed).any())


def is_near(doc: np.ndarray, item: np.ndarray, shift: int, window: int, changed: int) -> bool:
    """Whether some window of ``item`` stands in ``doc`` at ``shift`` to ``shift + changed`` but for
    up to ``changed`` words that are replaced, inserted or, between its first and last, left out."""
    size = min(window, len(item))
    starts = np.arange(len(item) - size + 1)
    far = changed + 1
    # Least changes so far for every window (column), by how far its next word is shifted (row).
    least = np.zeros((far, len(starts)), np.int64)
    slide = shift + np.arange(far)[:, None]
    for k in range(size):
        if k:
            for i in range(1, far):
                least[i] = np.minimum(least[i], least[i - 1] + 1)
        at = starts + k + slide
        inside = (at >= 0) & (at < len(doc))
        differs = np.where(inside, doc[np.clip(at, 0, len(doc) - 1)] != item[starts + k], far)
        after = least + differs
        if 0 < k < size - 1:
            after[:-1] = np.minimum(after[:-1], least[1:] + 1)
        least = after
        if least.min() > changed:
            return False
    return True


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = 13, changed: int = 1) -> DataFrame:
    """The other columns of ``docs`` with ``n_words``, ``n_hit`` (words inside an exact window of
    any item), ``items`` (sorted ids of the items with exact windows) and ``near_items`` (those
    with a window in which at most ``changed`` words are replaced, inserted or left out between
    others, exact ones included).

    A window is ``window`` consecutive words of an item; a shorter item is one window. Documents
    are stored as term numbers with their positions. For every window the postings of its rarest
    terms, counted over all documents, are shifted by their place in the item and intersected;
    where enough of them meet, at shifts that differ by ``changed`` at most, the whole window is
    compared.

    Items are tables like the documents, so a suite may have any size. What every task holds of it has
    a fixed size: marks and counts in as many places as ``MARKS`` and ``COUNTED`` say, found by a word's
    hash. Words that share a place with another are told apart where postings and anchors join, and a
    shared count only changes which terms serve as anchors. Null texts have no words, repeated rows are
    judged each, repeated item ids count once, an empty table has no passages, and input columns with
    the names of results are replaced.
    """
    ship_package(docs.sparkSession)
    made = ["n_words", "n_hit", "items", "near_items"]
    suite = items.select(F.struct(F.monotonically_increasing_id().alias("__number"), F.col(item_id).cast("string").alias("id"))
                         .alias("row"), F.col(item_text).alias("text")).filter("row.id is not null")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {w for t in batch.column(0) for w in words(t.as_py())}
            yield pa.RecordBatch.from_arrays([pa.array(word_hashes(list(found)))], names=["term"])

    known = marked(suite.select("text").mapInArrow(distinct_words, "term long"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                each = [words(t.as_py()) for t in part.column(1)]
                hashes = word_hashes([w for found in each for w in found])
                terms = np.where(known.value[hashes & (MARKS - 1)], hashes, 0)
                ends = np.cumsum([0, *map(len, each)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["row", "terms"])

    def indexed(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows.mapInArrow(hashed, f"row {rows.schema['row'].dataType.simpleString()}, terms array<long>")
                      .withColumn("number", F.col("row.__number")), name)

    index = indexed(docs.select(F.struct(F.monotonically_increasing_id().alias("__number"), *[
        c for c in docs.columns if c not in (text, *made)]).alias("row"), F.col(text).alias("text")), "postings")
    wanted = indexed(suite, "items").select(F.col("number").alias("item"), "row.id", F.col("terms").alias("wanted"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED, np.int64)
        for batch in batches:
            terms = batch.column(0).flatten().to_numpy()
            total += np.bincount(terms[terms != 0] & (COUNTED - 1), minlength=COUNTED)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total[place])], names=["place", "n"])

    totals = index.select("terms").mapInArrow(counted, "place int, n long").groupBy("place").agg(F.sum("n")).toArrow()
    each = np.zeros(COUNTED, np.int64)
    each[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    counts = docs.sparkSession.sparkContext.broadcast(each)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, terms in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = terms.values.to_numpy()
                places = np.array(sorted(window_anchors(counts.value[terms & (COUNTED - 1)], window)), np.int32)
                needed = max(1, min(ANCHORS, window, len(terms)) - changed)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(places), item, np.int64)), pa.array(terms[places]), pa.array(places),
                    pa.array(np.full(len(places), needed, np.int32))], names=["item", "term", "place", "needed"])

    anchors = stored(wanted.select("item", "wanted").filter("size(wanted) > 0")
                     .mapInArrow(anchored, "item long, term long, place int, needed int"), "anchors")
    is_anchor = marked(anchors.select("term"))

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lengths = part.column(1).value_lengths().to_numpy()
                terms = part.column(1).flatten().to_numpy()
                found = np.flatnonzero(is_anchor.value[terms & (MARKS - 1)] & (terms != 0))
                row = np.repeat(np.arange(len(lengths)), lengths)[found]
                position = found - (np.cumsum(lengths) - lengths)[row]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part.column(0).to_numpy()[row]), pa.array(position, pa.int32()), pa.array(terms[found])],
                    names=["number", "position", "term"])

    postings = index.select("number", "terms").mapInArrow(posted, "number long, position int, term long")
    # An inserted or left out word moves the terms behind it, so each one also counts for the shifts below its own.
    shift = F.col("position") - F.col("place")
    meeting = (postings.join(anchors, "term")
               .select("number", "item", "needed", F.explode(F.sequence(shift - changed, shift)).alias("shift"))
               .groupBy("number", "item", "shift")
               .agg(F.count("*").alias("n"), F.first("needed").alias("needed")).filter("n >= needed")
               .groupBy("number", "item").agg(F.collect_list("shift").alias("shifts")))
    # A document that meets many items is compared with some of them at a time.
    parts = F.ceil(F.count("*").over(Window.partitionBy("number")) / COMPARED)
    meeting = (meeting.withColumn("part", F.pmod(F.xxhash64("item"), parts)).join(wanted, "item")
               .groupBy("number", "part").agg(F.collect_list(F.struct("id", "wanted", "shifts")).alias("found")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, doc, found in zip(*(batch.column(i) for i in range(3)), strict=True):
                doc = doc.values.to_numpy()
                hit, exact, near = np.zeros(len(doc) + 2, np.int8), set(), set()
                ids, items, shifts = found.values.flatten()
                for name, item, at in zip(ids.to_pylist(), items, shifts.to_pylist(), strict=True):
                    item = item.values.to_numpy()
                    for shift in {low + i for low in at for i in range(changed + 1)}:
                        starts, size, close = phrase_places(doc, item, shift, window, changed)
                        if close:
                            near.add(name)
                        if len(starts):
                            exact.add(name)
                            hit[np.add.outer(starts, np.arange(size)) + 1] = 1
                    if name not in near and any(is_near(doc, item, low, window, changed) for low in at):
                        near.add(name)
                edges = np.flatnonzero(np.diff(hit))
                runs = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                out.append((key.as_py(), runs, sorted(exact), sorted(near)))
            kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
                     pa.list_(pa.string()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)],
                                             names=["number", "runs", "items", "near_items"])

    hits = index.select("number", "terms").join(meeting, "number").select("number", "terms", "found").mapInArrow(
        compared, "number long, runs array<struct<start:int,end:int>>, items array<string>, near_items array<string>")
    # Runs of hit words found with different items may overlap: each adds what lies behind all earlier ones.
    none_yet = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    fresh = F.aggregate(F.array_sort(F.flatten(F.collect_list("runs"))), none_yet, lambda s, r: F.struct(
        F.greatest(s.end, r.end).alias("end"),
        (s.n + F.greatest(F.lit(0), r.end - F.greatest(r.start, s.end))).alias("n"))).n
    hits = hits.groupBy("number").agg(fresh.alias("n_hit"), *[
        F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near_items")])
    none = F.array().cast("array<string>")
    return (index.select("row", "number", F.size("terms").cast("long").alias("n_words")).join(hits, "number", "left")
            .select("row.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.array_sort(F.coalesce("items", none)).alias("items"),
                    F.array_sort(F.coalesce("near_items", none)).alias("near_items")).drop("__number"))


def is_contaminated(least_share: float = 0.05):
    """Whether benchmark passages make up at least ``least_share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(least_share).cast("decimal(9,6)")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      least_share: float = 0.05) -> DataFrame:
    """``docs`` without contaminated documents. Rows that repeat an id go if one of them is
    contaminated; rows without an id stay."""
    found = find_benchmark_text(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), items)
    gone = found.filter(is_contaminated(least_share)).select(F.col("id").alias(doc_id)).distinct()
    return docs.join(gone, doc_id, "left_anti").select(docs.columns)
