"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tagloom.llm.common import WHITE_SPACE, lower_ascii, stored


def stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def line_key(line: Column) -> Column:
    """The form in which lines are compared: white space stripped at both ends, A-Z lower-cased."""
    return lower_ascii(stripped(line))


def key_hash(key: Column) -> Column:
    """128 bits, so that unequal lines do not meet in any corpus."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the places ``dropped`` (from 0, ascending): the runs between them."""
    def runs(both: Column) -> Column:
        def run(i: Column) -> Column:
            start = F.coalesce(F.get(both.dropped, i - 1) + 1, F.lit(0))
            return F.slice(both.lines, start + 1, F.coalesce(F.get(both.dropped, i), F.size(both.lines)) - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(both.dropped)), run))

    # As an array's only element, both are computed once and not for every run.
    return F.get(F.transform(F.array(F.struct(lines.alias("lines"), dropped.alias("dropped"))), runs), F.lit(0))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40,
                        min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, plus ``n_lines``
    (before) and ``n_dropped``.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters never count. The
    document with the largest id keeps its copies, so no passage leaves the corpus. Kept lines
    are put together again in their order.

    Lines are normalised and hashed once; the stored hashes are counted, partly summed before each
    shuffle, so a line that a third of the corpus holds is no hot spot. Texts move once, to meet
    the places of the lines that they lose, in time proportional to their length. Null text counts as one
    empty line and stays null; rows repeating an id are one document; rows without an id neither count
    nor lose lines; an empty table stays empty. Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    # Lines are stripped and measured first; those of ASCII characters only take the quicker ``lower``.
    ascii_only = F.octet_length("line") == F.char_length("line")
    keys = stored(docs.filter(F.col(doc_id).isNotNull())
                  .select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
                  .select("doc", "body", "place", stripped(F.col("line")).alias("line")).filter(F.char_length("line") >= min_chars)
                  .select("doc", "body", "place", F.when(ascii_only, F.lower("line")).otherwise(lower_ascii("line")).alias("key"))
                  .select("doc", "body", "place", key_hash(F.col("key")).alias("hash")), "line_keys")
    shared = stored(keys.groupBy("hash").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"))
                    .filter(F.col("docs") >= min_docs).select("hash", "last"), "shared_lines")
    lost = (keys.join(shared, "hash").filter("doc < last")
            .groupBy("doc", "body").agg(F.array_sort(F.collect_set("place")).alias("lost")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")]).alias("row"))
    lines = F.split(f"row.{text}", "\n")
    same = (F.col(f"row.{doc_id}") == F.col("doc")) & (F.xxhash64(f"row.{text}") == F.col("body"))
    joined = (rows.join(lost, same, "left").withColumn("lines", F.coalesce(F.size(lines), F.lit(1)))
              .withColumn("kept", F.when(F.col("lost").isNotNull(), without(lines, F.col("lost")))))
    columns = [F.coalesce(F.array_join("kept", "\n"), f"row.{text}").alias(text) if c == text else F.col(f"row.{c}")
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.greatest("lines", F.lit(1)).cast("long").alias("n_lines"),
                         F.coalesce(F.col("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"))
