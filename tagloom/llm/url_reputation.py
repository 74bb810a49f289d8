"""Filtering of web addresses by rules and by the reputation of their hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tagloom.llm.common import lower_ascii, stored

# Second-level labels under which countries register domains, as in example.co.uk.
SHARED_LABELS = "ac|co|com|edu|gob|gov|net|org"
NUMERIC_HOST = r"^[0-9.]+(:[0-9]+)?$"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); both empty
    for null and for addresses without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]], field: str) -> Column:
    """The ``rule`` or ``verdict`` of the longest rule that fits, else null. A rule such as
    ``example.org/en/`` fits its host and all subdomains where the path starts with the rule's."""
    out = F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the longest is tried first
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        out = F.when(fits, F.lit(verdict if field == "verdict" else rule)).otherwise(out)
    return out


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered; numeric hosts are their own domain."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    short = F.regexp_extract(name, r"([^.]+\.[^.]+)\.?$", 1)
    shared = F.regexp_extract(name, rf"([^.]+\.({SHARED_LABELS})\.[a-z]{{2}})\.?$", 1)
    return (F.when(host.rlike(NUMERIC_HOST) | (short == ""), name).when(shared != "", shared).otherwise(short))


def shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` (n outcomes, k bad, prior mean) with the posterior's ``alpha`` and ``beta``.

    The prior's strength is learned from all groups of the level: the more their bad shares
    differ beyond chance, the weaker it is (moments of the beta-binomial distribution).
    """
    expected = F.col("n") * F.col("mean")
    chance = F.col("mean") * (1 - F.col("mean"))
    extra, scale = groups.agg(F.sum(F.pow(F.col("k") - expected, 2) - F.col("n") * chance),
                              F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    spread = min(0.99, max(0.001, extra / scale)) if scale else 0.5
    strength = 1 / spread - 1
    return (groups.withColumn("alpha", F.col("mean") * strength + F.col("k"))
            .withColumn("beta", (1 - F.col("mean")) * strength + F.col("n") - F.col("k")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad_share, deviation) for every host in ``outcomes`` (host, bad 0/1 or null).

    Each level is a beta-binomial posterior with the level above as its prior mean: all outcomes,
    then public suffix, registered domain and host. A host without outcomes of its own so gets its
    domain's share with a wide deviation. Outcomes are summed per host before anything is joined.
    """
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
                   .withColumn("domain", registered_domain(F.col("host")))
                   .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "hosts")
    n, k = hosts.agg(F.sum("n"), F.sum("k")).first()
    overall = (k + 0.5) / (n + 1) if n else 0.0
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    share = (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean")
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    by_suffix = shrunk(suffixes.withColumn("mean", F.lit(overall))).select("suffix", share)
    by_domain = shrunk(domains.join(by_suffix, "suffix")).select("domain", share)
    by_host = shrunk(hosts.join(by_domain, "domain"))
    total = F.col("alpha") + F.col("beta")
    return by_host.select("host", share.alias("bad_share"),
                          F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1))).alias("deviation"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", most_bad: float = 0.5,
               deviations: float = 1.64) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bound``.

    ``rules`` are (verdict, rule) pairs, verdicts ``allow`` or ``block``. Where a rule fits, its
    verdict holds, and the page is a labelled outcome for its host. All other pages are judged by
    their host's posterior: they are blocked if even its lower bound, ``deviations`` below the
    mean, exceeds ``most_bad``. Null and malformed addresses share the empty host. Repeated rows
    count each; input columns with the names of results are replaced.
    """
    made = ["host", "path", "rule", "verdict", "bad_share", "bound"]
    host, path = host_and_path(F.col(f"row.{url}"))
    rows = (pages.select(F.struct(*[c for c in pages.columns if c not in made]).alias("row"))
            .withColumn("host", host).withColumn("path", path))
    for field in ("rule", "verdict"):
        rows = rows.withColumn(field, matching_rule(F.col("host"), F.col("path"), rules, field))
    reputation = host_reputation(rows.select("host", (F.col("verdict") == "block").cast("int").alias("bad")))
    bound = F.greatest(F.col("bad_share") - deviations * F.col("deviation"), F.lit(0.0))
    judged = F.coalesce("verdict", F.when(F.col("bound") > most_bad, "block").otherwise("allow"))
    return (rows.join(reputation, "host").withColumn("bound", bound).withColumn("verdict", judged)
            .select("row.*", *made))
