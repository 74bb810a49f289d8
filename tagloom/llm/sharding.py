"""Consistent-hash sharding with bounded loads."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, functions as F, Window

from tagloom.llm.common import stored

RING_SLOTS = 4096
SPLITS = 16


def ring_slots(shards: int, points_per_shard: int) -> int:
    """Slots of a ring that its points fill to half at most: ``RING_SLOTS``, or a greater power of two."""
    return max(RING_SLOTS, 1 << (2 * shards * points_per_shard - 1).bit_length())


def ring_points(shards: int, points_per_shard: int) -> dict[int, int]:
    """Ring slot -> shard of every virtual node. A taken slot passes the node on clockwise, and
    shards are placed in order, so one more shard never moves the points of the others while the ring
    keeps its size."""
    slots = ring_slots(shards, points_per_shard)
    points: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points_per_shard):
            slot = zlib.crc32(f"shard {shard} point {point}".encode()) % slots
            while slot in points:
                slot = (slot + 1) % slots
            points[slot] = shard
    return points


def place_cells(counts: dict[int, int], shards: int, load_factor: float = 1.0,
                points_per_shard: int = 16) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each ring cell go: (cell, first row, end row, shard, slot of first row).

    A cell is a ring slot times ``SPLITS`` plus a split. Each shard first takes the rows whose next
    point clockwise is its own, up to its capacity; what overflows continues clockwise to the next
    point whose shard has room. Capacities add up to ``load_factor`` times the rows.
    """
    total = sum(counts.values())
    places = max(total, int(total * load_factor))
    room = [places // shards + (shard < places % shards) for shard in range(shards)]
    filled = [0] * shards
    points = sorted(ring_points(shards, points_per_shard).items())
    following = list(range(1, len(points))) + [0]
    out = []

    def put(cell: int, first: int, shard: int) -> int:
        end = first + min(counts[cell] - first, room[shard] - filled[shard])
        if end > first:
            out.append((cell, first, end, shard, filled[shard]))
            filled[shard] += end - first
        return end

    over, at = [], 0
    for cell in sorted(counts):
        while at < len(points) and points[at][0] < cell // SPLITS:
            at += 1
        end = put(cell, 0, points[at % len(points)][1])
        if end < counts[cell]:
            over.append((cell, end, at % len(points)))
    for cell, end, point in over:
        while end < counts[cell]:
            passed = []
            while filled[points[point][1]] == room[points[point][1]]:
                passed.append(point)
                point = following[point]
            for p in passed:  # full shards stay full: later rows skip them in one step
                following[p] = point
            end = put(cell, end, points[point][1])
    return out


def shard_rows(df: DataFrame, key: str, shards: int, load_factor: float = 1.0,
               points_per_shard: int = 16) -> DataFrame:
    """Every row with its ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in the shard).

    Keys hash to a ring of virtual nodes. No shard holds more than its capacity: at a
    ``load_factor`` of 1 the counts of any two shards differ by at most one; at 1.25 a shard may
    hold a quarter more than the mean, and a new shard moves few rows besides its own.

    Only row counts per ring cell (``SPLITS`` for each of the ``ring_slots``, whatever the size of
    the table) reach the driver. Rows of one key are spread over splits, so a key that holds a
    third of the table is ranked by many tasks. Null keys hash like any other value, repeated
    rows each get a slot of their own, an empty table gives an empty result, and input columns
    named ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    kept = df.drop("shard", "slot")
    row = F.monotonically_increasing_id()
    slot = F.pmod(F.xxhash64(key), F.lit(ring_slots(shards, points_per_shard)))
    rows = stored(kept.select(F.struct("*").alias("row"), row.alias("number"), slot.alias("ring_slot"))
                  .withColumn("cell", (F.col("ring_slot") * SPLITS + F.pmod(F.xxhash64("number"), F.lit(SPLITS)))
                              .cast("int")), "shards")
    counts = {cell: n for cell, n in rows.groupBy("cell").count().collect()}
    placed = spark.createDataFrame(place_cells(counts, shards, load_factor, points_per_shard),
                                   "cell int, first long, end long, shard int, base long")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("number")) - 1)
    return (ranked.join(F.broadcast(placed), "cell").filter("rank >= first and rank < end")
            .select("row.*", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot")))
