"""Fill-in-the-middle examples: texts cut at line ends and reordered, so that a model learns to infill."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

LINE = r"[^\n]*+\n|[^\n]++"  # a line with its end, or the last one without
MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


def draw(doc_id: Column, seed: int, number: int) -> Column:
    """The ``number``-th (from 0) unsigned 32-bit value that ``seed`` and a document's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    parts = F.split(output, "|".join(map(re.escape, markers)))

    def joined(*order: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(i)) for i in order])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                   spm_percent: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with its text replaced by the reordered one, and ``n_lines``, ``form``,
    ``prefix_chars`` and ``middle_chars`` (characters).

    Two line borders, drawn from ``seed`` and the document's id, cut a text into prefix, middle and
    suffix, each possibly empty. Form ``psm`` is prefix, suffix, middle, each behind its marker; ``spm``
    (``spm_percent`` of them) starts with the suffix. A text stays ``plain``, with null lengths, if
    it is empty, holds a marker, or is not among the ``percent`` drawn.

    The number of lines is counted first; then one match of a pattern made for the row, with as
    many lines in its first two groups as were drawn, yields all parts. The groups are possessive, so
    that texts of any length take linear time and no stack. There is no shuffle.

    Null text counts as empty and a null id as an empty one. Repeated rows come out alike. Input
    columns named like the four new ones are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", m) for m in markers)  # as replacement text
    rows = docs.withColumns({text: value, "n_lines": F.regexp_count(value, F.lit(LINE)).cast("long")})
    first, second = (draw(F.col(doc_id), seed, i) % (F.col("n_lines") + 1) for i in (0, 1))
    is_plain = ((F.col(text) == "") | (draw(F.col(doc_id), seed, 2) % 100 >= percent)
                | F.greatest(*[F.contains(F.col(text), F.lit(m)) for m in markers]))
    form = (F.when(is_plain, "plain").when(draw(F.col(doc_id), seed, 3) % 100 < spm_percent, "spm").otherwise("psm"))
    start, end = F.least(first, second), F.greatest(first, second)
    pattern = F.concat(F.lit(rf"\A((?:{LINE}){{"), start, F.lit(rf"}}+)((?:{LINE}){{"), end - start, F.lit(r"}+)([\s\S]*+)"))
    orders = {"psm": rf"{prefix}$1{suffix}$3{middle}$2", "spm": rf"{suffix}$3{prefix}$1{middle}$2"}
    rows = rows.withColumn("form", form)
    output = F.when(F.col("form") == "plain", F.col(text)).otherwise(F.regexp_replace(
        F.col(text), pattern, F.when(F.col("form") == "psm", orders["psm"]).otherwise(orders["spm"])))
    rows = rows.withColumn(text, output)
    parts = F.split(F.col(text), "|".join(map(re.escape, markers)))

    def chars(psm: int, spm: int) -> Column:
        return F.when(F.col("form") != "plain", F.char_length(
            F.when(F.col("form") == "psm", F.get(parts, F.lit(psm))).otherwise(F.get(parts, F.lit(spm)))).cast("long"))

    return rows.withColumns({"prefix_chars": chars(1, 2), "middle_chars": chars(3, 3)})
