"""Jobs over the tag registry: resolve rule tags, add missing tags, audit duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import tags as TG
from tagloom.plans.common import output_dir, sub, tables, write_table


def ensure_tags(spark: SparkSession, root: str) -> DataFrame:
    """Existing tags plus one new, deterministic tag for each (project, name) the rules lack."""
    tags, rules = tables(spark, root, "vision_tags", "request_labels")
    return TG.ensure_tags(tags, rules)


def tag_registry_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append missing tags to the tag table and return the table as (tag_id, project, tag_name, is_new).

    The tag table is copied to ``out`` once; new tags are appended with the run time as
    ``created_at``. Feeding the result back in adds nothing.
    """
    tags, rules = tables(spark, root, "vision_tags", "request_labels")
    out = output_dir(spark, "tag_registry_sync", out)
    synced = TG.ensure_tags(tags, rules)
    new_rows = (synced.where("is_new").select("tag_id", "project", "tag_name",
                                               F.localtimestamp().alias("created_at")))
    table = sub(out, "vision_tags")
    write_table(tags.select("tag_id", "project", "tag_name", "created_at"), table)
    write_table(new_rows, table, mode="append")
    stored = spark.read.parquet(table)
    existing_ids = tags.select("tag_id", F.lit(False).alias("is_new"))
    return (stored.join(existing_ids, "tag_id", "left")
            .select("tag_id", "project", "tag_name", F.coalesce("is_new", F.lit(True)).alias("is_new")))


def resolve_tags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rule tag name with its id; unresolved names are written to an error table."""
    rules, tags = tables(spark, root, "request_labels", "vision_tags")
    resolved = TG.resolve_tags(rules, tags)
    out = output_dir(spark, "resolve_tags", out)
    write_table(resolved, sub(out, "resolved"))
    stored = spark.read.parquet(sub(out, "resolved"))
    write_table(stored.where("missing").select("rule_id", "ordinal", "project", "tag_name"), sub(out, "errors"))
    return stored


def tag_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tag names a project holds more than once, with all their ids and the one lookups use."""
    (tags,) = tables(spark, root, "vision_tags")
    return TG.duplicate_tag_names(tags)
