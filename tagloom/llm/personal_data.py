"""Personal data in texts: fixed patterns, and identifiers found by the words around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tagloom.llm.common import lower_ascii, stored

KINDS = ("email", "ip", "card", "phone")
OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Each pattern may only start where a run of its first characters starts (or the last match
# ended), and takes runs whole: the matches are the same, and long runs cost no retries.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words with a digit or an at sign, and the same again after one space, as in "(415) 555 0100".
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
BEFORE = 60


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits' checksum holds: from the right, every second digit counts double."""
    reverse = F.reverse(digits(value))
    each = F.transform(F.sequence(F.lit(1), F.length(reverse)), lambda i: F.when(
        i % 2 == 1, F.substring(reverse, i, 1).cast("int")).otherwise(
        F.substring(reverse, i, 1).cast("int") * 2 - F.when(F.substring(reverse, i, 1) > "4", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    count = F.length(digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^({OCTET}\.){{3}}{OCTET}$"), "phone": count.between(8, 15),
            "card": F.when(count.between(16, 19), passes_luhn(value)).otherwise(False)}[kind]


def last(text: Column) -> Column:
    return F.right(text, F.lit(BEFORE))


def context(before: Column) -> Column:
    """The two words at the end of ``before``. A word that fills it, such as a long web address, counts
    alone and by its end."""
    return lower_ascii(F.regexp_extract(before, r"(\S+\s+\S+|^\S{30,})\s*$", 1))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, end (exclusive, in characters), value, and the text just
    before. Positions add up the lengths of the matches and of the text between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state.at + pair.skipped
        end = start + F.length(pair.found)
        before = last(F.concat(state.before, pair.gap))
        span = F.struct(start.alias("start"), end.alias("end"), pair.found.alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), last(F.concat(before, last(pair.found))).alias("before"),
                        F.concat(state.spans, F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda f, b: F.struct(f.alias("found"), F.length(b).alias("skipped"), last(b).alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, none, add).spans).otherwise(F.array().cast(SPAN))


def valid_matches(kind: str) -> Column:
    """The matches of one kind in column ``text`` that pass its check, each with its kind."""
    return F.transform(F.filter(matches(F.col("text"), PATTERNS[kind]), lambda s: is_valid(kind, s.value)),
                       lambda s: F.struct(F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end"),
                                          s.value.alias("value"), context(s.before).alias("context")))


def other_identifiers() -> Column:
    """Identifiers in column ``text`` (an at sign or five digits) outside the spans of column ``base``."""
    def is_long(s: Column) -> Column:
        return F.contains(s.value, F.lit("@")) | (F.length(digits(s.value)) >= 5)

    def outside(s: Column) -> Column:
        def blank(value: Column, b: Column) -> Column:
            start = F.greatest(b.start, s.start)
            size = F.least(b.end, s.end) - start
            return F.overlay(value, F.repeat(F.lit(" "), size), start - s.start + 1, size)

        cuts = F.filter("base", lambda b: (b.start < s.end) & (b.end > s.start))
        rest = F.flatten(F.transform(F.array(F.aggregate(cuts, s.value, blank)), lambda value: matches(value, IDENTIFIER)))
        return F.when(F.size(cuts) == 0, F.array(s)).otherwise(F.transform(rest, lambda p: F.struct(
            (s.start + p.start).alias("start"), (s.start + p.end).alias("end"), p.value.alias("value"),
            last(F.concat(s.before, F.left(s.value, p.start))).alias("before"))))

    found = F.flatten(F.transform(F.filter(matches(F.col("text"), IDENTIFIER), is_long), outside))
    return F.transform(F.filter(found, is_long), lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.value.alias("value"), context(s.before).alias("context")))


def learn_identifiers(known: DataFrame, unknown: DataFrame, min_known: int, min_confidence: float) -> DataFrame:
    """(value, kind) of the unknown identifiers that the contexts of known ones reveal.

    ``known`` (kind, context, value) seeds the entities; ``unknown`` (context, value) are other
    identifiers. Each round scores a context, for a kind, by the share of its distinct identifiers
    known as that kind, and an unknown identifier by the contexts that it stands in together
    (one minus the product of their doubts). Those that reach ``min_confidence`` keep their kind and
    are known in the next round, so contexts learned from them find more, until a round finds none.
    """
    edges = stored(known.select("context", "value", "kind").unionByName(
        unknown.withColumn("kind", F.lit(None).cast("string"))).filter("context != ''").distinct(), "identifiers")
    sizes = edges.groupBy("context").agg(F.count_distinct("value").alias("size"))
    open_edges = edges.filter("kind is null").select("context", "value")
    learned, before = edges.select("value", "kind").limit(0), 0
    while True:
        labelled = edges.filter("kind is not null").unionByName(open_edges.join(learned, "value")).distinct()
        contexts = (labelled.groupBy("context", "kind").agg(F.count("*").alias("known"))
                    .filter(F.col("known") >= min_known).join(sizes, "context")
                    .withColumn("confidence", F.col("known") / F.col("size")))
        doubts = F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9))))
        scores = (open_edges.join(learned, "value", "left_anti").join(contexts, "context").groupBy("value", "kind")
                  .agg((1 - F.exp(doubts)).alias("score")).filter(F.col("score") >= min_confidence))
        new = scores.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        learned = stored(learned.unionByName(new), "learned")
        now = learned.count()
        if now == before:
            return learned
        before = now


def find_personal_data(docs: DataFrame, text: str = "text", min_known: int = 3,
                       min_confidence: float = 0.7) -> DataFrame:
    """The other columns of ``docs`` with ``base`` and ``learned``: arrays of (kind, start, end).

    ``base`` holds emails, IP addresses, payment cards (16 to 19 digits passing Luhn) and phone
    numbers (8 to 15 digits) by kind, then place. ``learned`` holds further identifiers (an at sign
    or five digits) that overlap none of these but stand, here or elsewhere, behind the same words as
    known ones; see ``learn_identifiers``. Positions count characters, ends exclusive.

    Every text is read once; the graph of contexts and identifiers is built from the stored
    matches, summed before each shuffle. Null text counts as empty, repeated rows are returned
    each, and input columns named ``base`` or ``learned`` are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in (text, "base", "learned")])
                       .alias("row"), content.alias("text"), F.monotonically_increasing_id().alias("number"))
    rows = rows.withColumn("base", F.concat(*[valid_matches(kind) for kind in KINDS]))
    found = stored(rows.select("row", "number", "base", other_identifiers().alias("others")), "personal_data")
    known = found.select(F.inline("base")).select("kind", "context", "value")
    unknown = found.select("number", F.inline("others"))
    learned = learn_identifiers(known, unknown.select("context", "value"), min_known, min_confidence)
    spans = (unknown.join(learned, "value").groupBy("number")
             .agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("learned")))
    plain = F.transform("base", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (found.join(spans, "number", "left")
            .select("row.*", plain.alias("base"), F.coalesce("learned", empty).alias("learned")).drop("_"))
