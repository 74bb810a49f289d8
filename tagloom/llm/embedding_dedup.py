"""Near-duplicate embeddings by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagloom.llm.common import connected_groups, stored
from tagloom.session import ship_package

BLOCK = 256
# The 240 shortest vectors of E8: the steps from a lattice point to its neighbours.
STEPS = np.array([*[np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in combinations(range(8), 2) for s in (1, -1)
                    for t in (1, -1)],
                  *[signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]])


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum: round, and where the sum is odd, round the
    coordinate furthest from its integer the other way."""
    rounded = np.rint(points)
    left = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(left[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(left[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_lattice_points(points: np.ndarray, cells: int) -> np.ndarray:
    """For every row of eight numbers its nearest E8 point and the next ``cells`` - 1 around it."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    home = np.where(nearer[:, None], whole, half)
    best = np.argsort(-((points - home) @ STEPS.T), axis=1, kind="stable")[:, :cells - 1]
    return np.concatenate([home[:, None], home[:, None] + STEPS[best]], axis=1)


def cell_keys(unit: np.ndarray, tables: int, cells: int, spacing: float) -> np.ndarray:
    """Hashed cells of unit vectors, ``cells`` squared for each table: a table joins the cells of
    two lattices, each over its own eight random projections."""
    draw = np.random.default_rng(unit.shape[1])
    odd = np.random.default_rng(0).integers(1, 1 << 62, 8, dtype=np.int64) | 1
    keys = []
    for table in range(tables):
        sides = []
        for _ in range(2):
            points = unit @ draw.normal(size=(unit.shape[1], 8)) / spacing
            twice = (nearest_lattice_points(points, cells) * 2).astype(np.int64)
            sides.append((twice * odd).sum(axis=2))
        mixed = sides[0][:, :, None] * np.int64(0x9E3779B97F4A7C1) + sides[1][:, None, :]
        mixed = (mixed ^ (mixed >> 31)) * np.int64(0x3F58476D1CE4E5B9) + table
        keys.append(mixed.reshape(len(unit), -1))
    return np.concatenate(keys, axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hashed(vectors: DataFrame, tables: int, cells: int, spacing: float) -> DataFrame:
    """(cell, id) for every cell of every row of ``vectors`` (id, vector)."""
    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, rows = batch.slice(at, 1000).columns
                ids, sizes = ids.to_numpy(), np.diff(rows.offsets.to_numpy())
                flat, ends = rows.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(sizes)))
                for size in np.unique(sizes):
                    which = np.flatnonzero(sizes == size)
                    keys = cell_keys(unit_rows(flat[ends[which][:, None] + np.arange(size)]), tables, cells, spacing)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(ids[which], keys.shape[1]))],
                                                     names=["cell", "id"])

    return vectors.select("id", "vector").mapInArrow(cells_of, "cell long, id long").distinct()


def linked_roots(links: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric matrix of links reaches."""
    roots = np.arange(len(links))
    while True:
        lower = np.minimum(roots, np.where(links, roots[None, :], len(links)).min(axis=1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def compared(members: DataFrame, vectors: DataFrame, min_cosine: float, count: bool) -> DataFrame:
    """Compare the members (group, id) of every group with one another, in blocks.

    Large groups are dealt into blocks of about ``BLOCK`` vectors, and each pair of blocks is one
    matrix product, so no task holds a whole group and pairs are not written out. Returns, summed
    within each pair of blocks, (id, other): with ``count`` the copies of the vectors linked to
    id, else the smallest id reached from id by links.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    blocks = (members.join(sizes, "group").withColumn("part", part).join(vectors, "id").groupBy("group", "part")
              .agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows")))
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.part") <= F.col("b.part"))).select(
        F.col("a.rows").alias("a"), F.when(F.col("a.part") != F.col("b.part"), F.col("b.rows")).alias("b"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def opened(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, copies, vectors = (rows.values.field(i) for i in range(3))
            return ids.to_numpy(), copies.to_numpy(), unit_rows(
                vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))

        for batch in batches:
            out_ids, out = [], []
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                ids, copies, unit = opened(left)
                if right.is_valid:
                    other_ids, other_copies, other = opened(right)
                    if unit.shape[1] != other.shape[1]:
                        continue
                    links = unit @ other.T >= min_cosine
                    if count:
                        values = np.concatenate((links @ other_copies, links.T @ copies))
                    ids = np.concatenate((ids, other_ids))
                    n = len(unit)
                    both = np.zeros((len(ids), len(ids)), bool)
                    both[:n, n:], both[n:, :n] = links, links.T
                else:
                    both = unit @ unit.T >= min_cosine
                    np.fill_diagonal(both, False)
                    if count:
                        values = both @ copies
                if not count:
                    order = np.argsort(ids)
                    ids, values = ids[order], ids[order][linked_roots(both[np.ix_(order, order)])]
                told = values > 0 if count else values != ids
                out_ids.append(ids[told])
                out.append(values[told])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_ids), pa.int64()),
                                                  pa.array(np.concatenate(out), pa.int64())], names=["id", "other"])

    return pairs.mapInArrow(products, "id long, other long")


def near_duplicate_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           min_cosine: float = 0.95, tables: int = 3, cells: int = 4, spacing: float = 1.3) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row: how many other vectors have a cosine of
    ``min_cosine`` or more, the smallest vec_id reachable through such links, and whether it is
    the row's own.

    Vectors are hashed to cells of random E8 lattices, each into its own cell and the neighbouring
    ones nearest to it. Vectors that share a cell are compared exactly, in double precision; links
    are then counted among all vectors of each connected group. With the defaults a pair at the
    very threshold meets in about 98 of 100 cases, closer ones practically always.

    Equal vectors are searched once. Vectors that are null, empty, zero or hold null or infinite
    components link with nothing. Repeated rows count as vectors of their own; rows with a null id
    are counted but never name a group.
    """
    ship_package(table.sparkSession)
    vector = F.transform(embedding, lambda x: x.cast("double"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    rows = stored(table.select(F.col(vec_id).alias("vec_id"), vector.alias("vector"), F.monotonically_increasing_id()
                               .alias("number")).withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    distinct = stored(rows.filter("vector is not null").groupBy("vector").agg(
        F.min("number").alias("id"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "distinct_vectors")
    buckets = stored(hashed(distinct, tables, cells, spacing).withColumnRenamed("cell", "group"), "lattice_cells")
    near = compared(buckets, distinct, min_cosine, False)
    groups = stored(connected_groups(near.distinct()).select(F.col("root").alias("group"), F.col("node").alias("id")), "groups")
    links = compared(groups, distinct, min_cosine, True).groupBy("id").agg(F.sum("other").alias("links"))
    rooted = stored(distinct.select("id", "copies", "first_id", F.xxhash64("vector").alias("hash")).join(groups, "id", "left")
                    .join(links, "id", "left").withColumn("group", F.coalesce("group", "id")), "rooted")
    named = rooted.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = (distinct.select("id", "vector").join(rooted.join(named, "group"), "id")
             .select("vector", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    joined = rows.join(found, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
