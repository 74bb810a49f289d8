"""Tag registry operators: resolve tag names to ids, add missing tags, audit duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.search import first_tag_ids


def wanted_tags(rules: DataFrame) -> DataFrame:
    """Distinct (project, tag_name) over every element of every rule's ``tag_names``."""
    return rules.select("project", F.explode("tag_names").alias("tag_name")).distinct()


def new_tag_id(project, tag_name):
    """Deterministic id for a created tag: ``new-`` plus a SHA-256 of project and name.

    Existing ids are opaque service ids, so the prefix keeps new ids apart from them, and the
    same pair gets the same id on every run.
    """
    return F.concat(F.lit("new-"), F.sha2(F.concat_ws("\u0000", project, tag_name), 256))


def ensure_tags(existing: DataFrame, rules: DataFrame) -> DataFrame:
    """Existing tags (``is_new`` false) plus one new tag per wanted pair the project lacks.

    Names compare exactly. Running it again on its own output adds nothing.
    """
    missing = wanted_tags(rules).join(existing.select("project", "tag_name").distinct(),
                                      ["project", "tag_name"], "left_anti")
    created = missing.select(new_tag_id(F.col("project"), F.col("tag_name")).alias("tag_id"), "project",
                             "tag_name", F.lit(True).alias("is_new"))
    kept = existing.select("tag_id", "project", "tag_name", F.lit(False).alias("is_new"))
    return kept.unionByName(created)


def resolve_tags(rules: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per rule and tag name (``ordinal`` in list order) with the resolved ``tag_id``.

    ``missing`` is true, and ``tag_id`` null, when the project has no tag of exactly that name.
    """
    names = rules.select("rule_id", "project", F.posexplode("tag_names").alias("ordinal", "tag_name"))
    resolved = names.join(first_tag_ids(tags), ["project", "tag_name"], "left")
    return resolved.select("rule_id", F.col("ordinal").cast("int").alias("ordinal"), "project", "tag_name",
                           "tag_id", F.col("tag_id").isNull().alias("missing"))


def duplicate_tag_names(tags: DataFrame) -> DataFrame:
    """Tag names a project holds more than once, ids ordered by (created_at, tag_id)."""
    grouped = (tags.groupBy("project", "tag_name")
               .agg(F.count("*").alias("n"),
                    F.array_sort(F.collect_list(F.struct("created_at", "tag_id"))).alias("ids")))
    return (grouped.where(F.col("n") > 1)
            .select("project", "tag_name", "n", F.transform("ids", lambda s: s["tag_id"]).alias("tag_ids"),
                    F.col("ids")[0]["tag_id"].alias("kept_id")))
