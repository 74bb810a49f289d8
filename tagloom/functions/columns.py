"""Scalar column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rewrite_url(url: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` in ``url`` with ``new`` (literal, case-sensitive)."""
    return F.replace(F.col(url) if isinstance(url, str) else url, F.lit(old), F.lit(new))


def join_url(base: str, path: Column) -> Column:
    """``base`` without trailing slashes, one slash, then ``path`` without leading slashes."""
    return F.concat(F.lit(base.rstrip("/")), F.lit("/"), F.regexp_replace(path, "^/+", ""))


def form_url(endpoint: str, text: Column) -> Column:
    """``endpoint`` followed by ``text`` form-encoded as UTF-8 (space becomes ``+``, ``*-._`` kept)."""
    return F.concat(F.lit(endpoint), F.url_encode(text))


def round_probability(p: Column, places: int = 8) -> Column:
    """Round to ``places`` decimals, ties to even; NaN stays NaN and null stays null."""
    d = p.cast("double")
    return F.when(F.isnan(d), F.lit(float("nan"))).otherwise(F.bround(d, places))


def format_percent(p: Column) -> Column:
    """``p * 100`` with exactly two decimals (ties to even), no grouping, then ``%``."""
    d = p.cast("double") * 100
    # DecimalFormat rounds HALF_EVEN on the exact binary value and uses no grouping with this pattern.
    text = F.call_function("format_number", d, F.lit("0.00"))
    return F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit("%")))


def sentiment_label(score: Column, threshold: float = 0.5) -> Column:
    """``positive`` at or above the threshold, ``negative`` below, null for null or NaN scores."""
    s = score.cast("double")
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s >= threshold, F.lit("positive")).otherwise(F.lit("negative")))


def valid_probs(probs: Column) -> Column:
    """True when ``probs`` is a non-empty list with no null and no NaN element."""
    return (probs.isNotNull() & (F.size(probs) > 0)
            & ~F.exists(probs, lambda x: x.isNull() | F.isnan(x)))


def top_index(probs: Column) -> Column:
    """0-based index of the largest element, lowest index on ties; null unless ``valid_probs``."""
    return F.when(valid_probs(probs), F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def top_value(probs: Column) -> Column:
    """Largest element as double; null unless ``valid_probs``."""
    return F.when(valid_probs(probs), F.array_max(probs).cast("double"))


def label_lines(label_file: Column) -> Column:
    """Lines of a label file: drop one final line feed, split on line feeds, strip white space.

    An empty file gives an empty list; blank lines keep their place as empty labels.
    """
    body = F.regexp_replace(label_file, r"\n\z", "")
    lines = F.split(body, "\n", -1)
    stripped = F.transform(lines, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+\z", ""))
    return F.when(label_file.isNull(), F.lit(None)).when(label_file == "", F.array().cast("array<string>")).otherwise(stripped)


def valid_embedding(emb: Column, dim: int = 64) -> Column:
    """True for an embedding of exactly ``dim`` non-null finite values."""
    return (emb.isNotNull() & (F.size(emb) == dim)
            & F.forall(emb, lambda x: x.isNotNull() & ~F.isnan(x)
                       & (F.abs(x) != F.lit(float("inf")))))
