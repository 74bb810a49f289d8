"""Jobs over stored image-search responses: the labelled training set and its reports.

Each public function takes ``(spark, root)``; ``root`` holds ``search_results``,
``request_labels`` and ``vision_tags`` as Parquet.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.operators import search as S
from tagloom.operators.tags import first_tag_ids
from tagloom.plans.common import output_dir, sub, tables, write_table
from tagloom.session import checkpoint_root

PAGES = 100
PAGE_SIZE = 10
CAP = 200
SHOP_DOMAIN = "shop.example.com"
ASSET_DOMAIN = "assets.example.com"


def _capped(spark: SparkSession, root: str, n: int = CAP, pages: int = PAGES) -> DataFrame:
    responses, rules = tables(spark, root, "search_results", "request_labels", hit_fields=S.LABEL_FIELDS)
    return S.capped_hits(responses, rules, n=n, pages=pages)


def request_grid(spark: SparkSession, root: str, pages: int = PAGES, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every search rule's query paired with the page offsets to request."""
    (rules,) = tables(spark, root, "request_labels")
    return S.request_grid(rules, pages, page_size)


def paged_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer each requested page from a catalog of the photos the stored searches returned."""
    responses, rules = tables(spark, root, "search_results", "request_labels")
    requests = S.request_grid(rules, PAGES, PAGE_SIZE)
    return S.paged_search(requests, S.search_catalog(responses), PAGE_SIZE, max_rank=PAGES * PAGE_SIZE)


def _all_hits(spark: SparkSession, root: str, fields: list[str] = S.LABEL_FIELDS) -> DataFrame:
    (responses,) = tables(spark, root, "search_results", hit_fields=fields)
    return S.explode_hits(S.unique_responses(responses), keep=["response_id", "query", "offset", "status"])


def explode_urls(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of every response (copies once), with its list index and URL."""
    return _all_hits(spark, root).select("response_id", "idx", "query", "offset", "position",
                                         F.col("content_url").alias("url"))


def with_label(spark: SparkSession, root: str) -> DataFrame:
    """Hits of status-200 responses joined to every search rule requesting their query."""
    (rules,) = tables(spark, root, "request_labels")
    hits = _all_hits(spark, root).where(F.col("status") == 200)
    return (hits.join(S.search_rules(rules), "query")
            .select("response_id", "position", "rule_id", "project", "tag_name", "class_ord",
                    F.col("content_url").alias("url")))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Hits with no null field; empty strings count as values."""
    hits = _all_hits(spark, root, S.HIT_FIELDS).select("response_id", *S.HIT_FIELDS)
    return S.drop_incomplete(hits)


def rewrite_url(spark: SparkSession, root: str, old: str = SHOP_DOMAIN, new: str = ASSET_DOMAIN) -> DataFrame:
    """Every hit URL with the shop domain swapped for the asset domain."""
    from tagloom.functions.columns import rewrite_url as rewrite
    return _all_hits(spark, root).select("response_id", "idx", "content_url",
                                         rewrite(F.col("content_url"), old, new).alias("url"))


def rebalance(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """All hits (response_id, idx, content_url) spread over exactly ``n`` partitions. Responses are dealt
    out whole, as lists of URLs, and opened where they land: that moves far less than a row per hit."""
    (responses,) = tables(spark, root, "search_results", hit_fields=["content_url"])
    urls = S.unique_responses(responses).select("response_id", F.col("images.content_url").alias("urls"))
    return (S.rebalance(urls, n).select("response_id", F.posexplode("urls").alias("idx", "content_url"))
            .select("response_id", F.col("idx").cast("int").alias("idx"), "content_url"))


def cap_per_class(spark: SparkSession, root: str) -> DataFrame:
    """At most 200 hits per class across its queries, best ranks first."""
    return _capped(spark, root).select("project", "tag_name", "query", "rank", F.col("content_url").alias("url"))


def union_sets(spark: SparkSession, root: str) -> DataFrame:
    """The per-class hit sets concatenated, duplicates kept (classes are rows of one plan)."""
    capped = _capped(spark, root).select("project", "tag_name", "query", "rank", F.col("content_url").alias("url"))
    return S.union_sets(capped)


def head_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` capped hits of each class for inspection."""
    capped = _capped(spark, root)
    return (capped.where(F.col("row_no") <= n)
            .select("project", "tag_name", F.col("row_no").cast("int").alias("row_no"), "query", "rank",
                    F.col("content_url").alias("url")))


def count_examples(spark: SparkSession, root: str) -> DataFrame:
    """Capped hits with a URL per class, before duplicate URLs collapse."""
    capped = _capped(spark, root).where(F.col("content_url").isNotNull())
    return (capped.groupBy("project", "tag_name")
            .agg(F.max("class_ord").cast("int").alias("class_ord"), F.count("*").alias("n")))


def collapse_urls(spark: SparkSession, root: str) -> DataFrame:
    """One label per (project, URL): the last by (class_ord, rank, tag_name), plus all labels."""
    collapsed = S.collapse_urls(_capped(spark, root))
    return collapsed.select("project", F.col("content_url").alias("url"), "tag_name", "all_tags",
                            F.col("n_classes").cast("int").alias("n_classes"))


def build_search_training_set(responses: DataFrame, rules: DataFrame, tags: DataFrame, pages: int = PAGES,
                              cap: int = CAP, old: str = SHOP_DOMAIN, new: str = ASSET_DOMAIN,
                              reuse: bool = False) -> dict[str, DataFrame]:
    """The training set with its side outputs.

    ``examples``: one row per (project, source_url); ``unresolved_rules``: search rules whose tag
    name has no tag in the project; ``class_counts``: capped rows with a URL per class before the
    URL collapse. With ``reuse`` the capped hits (at most ``cap`` per class) are checkpointed
    once to the shared checkpoint folder, so the outputs do not each rescan the responses.
    """
    capped = S.capped_hits(responses, rules, n=cap, pages=pages)
    if reuse:
        capped = capped.checkpoint(eager=True)
    examples = S.training_examples(capped, tags, old, new)
    resolved = first_tag_ids(tags)
    unresolved = (S.search_rules(rules).join(resolved, ["project", "tag_name"], "left_anti")
                  .select("rule_id", "project", "query", "tag_name"))
    counts = (capped.where(F.col("content_url").isNotNull()).groupBy("project", "tag_name")
              .agg(F.count("*").alias("n_before_collapse")))
    return {"examples": examples, "unresolved_rules": unresolved, "class_counts": counts}


def search_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write each project's labelled image-URL training set; return the stored table.

    Writes ``examples`` partitioned by project, ``unresolved_rules`` (quarantine) and
    ``class_counts`` under ``out`` (default: a fresh folder under the checkpoint root).
    """
    responses, rules, tags = tables(spark, root, "search_results", "request_labels", "vision_tags", hit_fields=S.LABEL_FIELDS)
    checkpoint_root(spark)
    parts = build_search_training_set(responses, rules, tags, reuse=True)
    out = output_dir(spark, "search_training_set", out)
    write_table(parts["examples"], sub(out, "examples"), partition_by=["project"])
    write_table(parts["unresolved_rules"], sub(out, "unresolved_rules"))
    write_table(parts["class_counts"], sub(out, "class_counts"))
    stored = spark.read.parquet(sub(out, "examples"))
    return stored.select("project", "source_url", "url", "tag_name", "tag_id", "class_ord", "rank")


def training_urls(examples: DataFrame) -> DataFrame:
    """(project, url, tag_ids) rows; when two source URLs rewrite to one url, the smaller wins."""
    best = F.min_by(F.struct("tag_id"), F.col("source_url"))
    return (examples.groupBy("project", "url").agg(best.alias("b"))
            .select("project", "url", F.array(F.col("b.tag_id")).alias("tag_ids")))


def write_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store (url, tag_ids) examples partitioned by project, replacing only written projects."""
    responses, rules, tags = tables(spark, root, "search_results", "request_labels", "vision_tags", hit_fields=S.LABEL_FIELDS)
    examples = build_search_training_set(responses, rules, tags)["examples"]
    out = output_dir(spark, "write_training_set", out)
    write_table(training_urls(examples), out, partition_by=["project"])
    return spark.read.parquet(out).select("project", "url", "tag_ids")


def tag_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the training set per project and tag, with the tag's share of the project."""
    responses, rules, tags = tables(spark, root, "search_results", "request_labels", "vision_tags", hit_fields=S.LABEL_FIELDS)
    examples = build_search_training_set(responses, rules, tags)["examples"]
    counts = examples.groupBy("project", "tag_name").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("project"))
    return counts.select("project", "tag_name", "n", (F.col("n") / total).alias("share"))


def _latest_photo_url_classes(spark: SparkSession, root: str) -> DataFrame:
    responses, rules = tables(spark, root, "search_results", "request_labels", hit_fields=S.LABEL_FIELDS)
    hits = S.photo_hits(S.explode_hits(S.latest_ok_pages(responses), keep=["query", "offset"]))
    hits = hits.where(F.col("content_url").isNotNull()).select("query", "content_url")
    return S.label_hits(hits, rules).select("project", "tag_name", "content_url")


def class_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per project and pair of tag names, the URLs both classes' searches return.

    URLs are grouped first, so each URL contributes each pair of its (few, per-project)
    classes once; no two hit rows are ever paired.
    """
    per_url = (_latest_photo_url_classes(spark, root).groupBy("project", "content_url")
               .agg(F.array_sort(F.collect_set("tag_name")).alias("tags"))
               .where(F.size("tags") > 1))
    idx = F.sequence(F.lit(0), F.size("tags") - 1)
    pairs = per_url.select("project", F.explode(F.flatten(F.transform(
        idx, lambda i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                   lambda b: F.struct(F.col("tags")[i].alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    return pairs.groupBy("project", "p.tag_a", "p.tag_b").agg(F.count("*").alias("n_urls"))


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per query: responses, successes, depth and usable photo hits of its latest pages."""
    responses, rules = tables(spark, root, "search_results", "request_labels", hit_fields=S.LABEL_FIELDS)
    uniq = S.unique_responses(responses.drop("images"))
    per_query = uniq.groupBy("query").agg(
        F.count("*").alias("n_responses"),
        F.count(F.when(F.col("status") == 200, 1)).alias("n_ok"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("offset"))).alias("n_pages"),
        F.min("requested_at").alias("first_requested"), F.max("requested_at").alias("last_requested"))
    hits = S.explode_hits(S.latest_ok_pages(responses), keep=["query", "offset"])
    per_hits = hits.groupBy("query").agg(
        F.count("*").alias("n_hits"),
        F.count(F.when(F.col("image_type") == "photo", 1)).alias("n_photo"),
        F.count(F.when(F.col("content_url").isNull(), 1)).alias("n_null_url"),
        F.count_distinct("content_url").alias("n_distinct_urls"),
        F.max("rank").alias("max_rank"))
    labelled = S.search_rules(rules).select("query").distinct().withColumn("labelled", F.lit(True))
    out = per_query.join(per_hits, "query", "left").join(labelled, "query", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "query", "n_responses", "n_ok", "n_pages",
        F.coalesce("n_hits", zero).alias("n_hits"), F.coalesce("n_photo", zero).alias("n_photo"),
        F.coalesce("n_null_url", zero).alias("n_null_url"),
        F.coalesce("n_distinct_urls", zero).alias("n_distinct_urls"), "max_rank",
        F.coalesce("labelled", F.lit(False)).alias("labelled"), "first_requested", "last_requested")


def approx_distinct_urls(spark: SparkSession, root: str, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct photo URLs per class over every status-200 response ever stored.

    A theta sketch per class merges map-side and is exact while a class holds fewer than
    ``2**lg_nom_entries`` distinct URLs; above that its relative error is about
    ``1/sqrt(2**lg_nom_entries)`` (0.8% at the default).
    """
    responses, rules = tables(spark, root, "search_results", "request_labels", hit_fields=S.LABEL_FIELDS)
    ok = responses.where(F.col("status") == 200).select("query", "images", F.lit(0).alias("offset"))
    hits = S.photo_hits(S.explode_hits(ok, keep=["query", "offset"])).where(F.col("content_url").isNotNull())
    labelled = S.label_hits(hits.select("query", "content_url"), rules)
    return (labelled.groupBy("project", "tag_name")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("content_url", lg_nom_entries)).alias("n_urls_est"))
            .select("project", "tag_name", F.col("n_urls_est").cast("long").alias("n_urls_est")))


INGEST_COLUMNS = ["response_id", "query", "offset", "requested_at", "ingested_at", "position", "rank",
                  "content_url", "host_page_url", "name", "encoding_format", "width", "height", "image_type"]


def ingest_rows(responses: DataFrame) -> DataFrame:
    """Validate responses (copies once) in one pass: every row carries ``kind`` = ``hit``,
    ``unusable_hit`` (no usable http(s) URL) or ``failed_response`` (non-200 or null images,
    one row per response with its status and null hit fields)."""
    return checked_hits(S.unique_responses(responses))


def checked_hits(uniq: DataFrame) -> DataFrame:
    """``ingest_rows`` of responses that hold no copies."""
    usable = (F.col("status") == 200) & F.col("images").isNotNull()
    # A failed response keeps one row with an empty hit so the same explode carries it.
    blank = F.array(F.lit(None).cast(uniq.schema["images"].dataType.elementType))
    rows = uniq.withColumn("usable", usable).withColumn(
        "images", F.when(F.col("usable"), F.col("images")).otherwise(blank))
    hits = S.explode_hits(rows, keep=["response_id", "query", "offset", "requested_at", "ingested_at", "status",
                                      "usable"])
    good = F.coalesce(F.regexp_like(F.trim("content_url"), F.lit("^https?://")), F.lit(False))
    kind = (F.when(~F.col("usable"), F.lit("failed_response")).when(good, F.lit("hit"))
            .otherwise(F.lit("unusable_hit")))
    return hits.select(*INGEST_COLUMNS, "status", kind.alias("kind"))


def search_results_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land hits of valid responses as a flat deduplicated table; quarantine the rest."""
    (responses,) = tables(spark, root, "search_results")
    out = output_dir(spark, "search_results_ingest", out)
    write_table(ingest_rows(responses), sub(out, "landed"), partition_by=["kind"])
    landed = spark.read.parquet(sub(out, "landed"))
    return landed.where(F.col("kind") == "hit").select(*INGEST_COLUMNS)


def stage_chain(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The training-set build as a saved chain of parameterised stages, loaded and run again."""
    from pyspark.ml import PipelineModel

    from tagloom.operators.stages import training_set_chain
    from tagloom.sources.tables import table_path
    (responses,) = tables(spark, root, "search_results", hit_fields=S.LABEL_FIELDS)
    chain = training_set_chain(table_path(root, "request_labels"), table_path(root, "vision_tags"))
    out = output_dir(spark, "stage_chain", out)
    chain.write().overwrite().save(sub(out, "chain"))
    return PipelineModel.load(sub(out, "chain")).transform(responses)


def _committed_days(spark: SparkSession, progress: str) -> list:
    from tagloom.session import path_exists
    if not path_exists(spark, progress):
        return []
    return [r["day"] for r in spark.read.parquet(progress).select("day").collect()]


def page_versions(pages: DataFrame) -> DataFrame:
    """Which page answers each (query, offset) from which ``day`` on, and ``until`` which day another
    one does (null: it still does). ``pages`` are status-200 responses with the ``day`` they count from;
    one that is older than the page already known never becomes a version."""
    latest = S.latest_ok_pages(pages, by=("day",)).withColumn("order", F.struct("requested_at", "response_id"))
    by_day = Window.partitionBy("query", "offset").orderBy("day")
    known = F.max("order").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    newer = latest.withColumn("known", known).where(F.col("known").isNull() | (F.col("order") > F.col("known")))
    return newer.withColumn("until", F.lead("day").over(by_day)).drop("order", "known")


def class_reach(versions: DataFrame, rules: DataFrame, first: date, n: int) -> DataFrame:
    """Per class, a rank up to which it has ``n`` photo hits on every day since ``first``: hits beyond
    it never get past the cap. Classes with fewer hits are left out."""
    photos = F.size(F.filter("images", lambda h: h.image_type == "photo"))
    last_rank = F.col("offset") + F.array_max(F.transform("images", lambda h: h.position))
    lasting = (versions.where(F.col("images").isNotNull())
               .select("query", "offset", "day", photos.alias("photos"), last_rank.alias("last_rank"))
               .groupBy("query", "offset").agg(F.min("day").alias("since"), F.min("photos").alias("photos"),
                                               F.max("last_rank").alias("last_rank")).where(F.col("since") == F.lit(first)))
    so_far = Window.partitionBy("project", "tag_name").orderBy("offset", "query")
    return (S.label_hits(lasting, rules)
            .select("project", "tag_name", F.sum("photos").over(so_far).alias("hits"),
                    F.max("last_rank").over(so_far).alias("reach"))
            .where(F.col("hits") >= n).groupBy("project", "tag_name").agg(F.min("reach").alias("reach")))


def training_sets_by_day(versions: DataFrame, rules: DataFrame, tags: DataFrame, days: list[date]) -> DataFrame:
    """The training set as of the end of each day in ``days``, keyed by ``as_of``.

    Every version of a page is labelled once. Only hits that the per-class cap may let through are
    then repeated for the days on which their page is current, so the work of a day depends on the
    number of classes and the cap, not on how many pages are known.
    """
    hits = S.photo_hits(S.explode_hits(versions, keep=["query", "offset", "response_id", "day", "until"]))
    labelled = S.label_hits(hits.select("query", "offset", "response_id", "position", "rank", "content_url", "day",
                                        "until"), rules)
    reach = class_reach(versions, rules, days[0], CAP)
    near = labelled.join(reach, ["project", "tag_name"], "left").where(F.coalesce(F.col("rank") <= F.col("reach"), F.lit(True)))
    current = F.filter(F.array(*[F.lit(d) for d in days]),
                       lambda d: (d >= F.col("day")) & F.coalesce(d < F.col("until"), F.lit(True)))
    capped = S.cap_per_class(near.withColumn("as_of", F.explode(current)), CAP, by=("as_of",))
    return S.training_examples(capped, tags, SHOP_DOMAIN, ASSET_DOMAIN, by=("as_of",))


def incremental_training_set(spark: SparkSession, root: str, out: str | None = None,
                             days_per_run: int = 31, stop_after: int | None = None) -> DataFrame:
    """Maintain the search training set one ingest day (UTC) at a time, resumable.

    After day d commits, ``table/day=d`` equals the training set over every response ingested
    up to the end of d; a late response counts on the day it lands. The state carried from one
    run to the next is the current page per (query, offset) - bounded by queries x pages, not by
    the responses seen. Days still to apply are taken in runs of up to ``days_per_run`` days: each
    run reads only the responses of its days, stores which pages they change from which day on,
    writes one committed partition per day, then records those days in ``progress``. A
    restart resumes after the last recorded day, so no day is applied twice. ``stop_after``
    ends after that many runs (a planned stop); the returned table is the last committed one.
    """
    responses, rules, tags = tables(spark, root, "search_results", "request_labels", "vision_tags", hit_fields=S.LABEL_FIELDS)
    out = output_dir(spark, "incremental_training_set", out)
    progress, state_root, table_root = sub(out, "progress"), sub(out, "state"), sub(out, "table")
    limit = PAGES * PAGE_SIZE
    ok = (responses.where((F.col("status") == 200) & (F.col("offset") < limit))
          .select("query", "offset", "response_id", "requested_at", "ingested_at", "images", "status"))
    all_days = [r["day"] for r in ok.select(F.to_date("ingested_at").alias("day")).distinct().orderBy("day").collect()]
    done = _committed_days(spark, progress)
    last = max(done) if done else None
    todo = [d for d in all_days if last is None or d > last]
    runs = 0
    while todo and (stop_after is None or runs < stop_after):
        chunk, todo = todo[:days_per_run], todo[days_per_run:]
        rows = ok.where((F.col("ingested_at") >= F.lit(chunk[0])) & (F.col("ingested_at") < F.lit(chunk[-1] + timedelta(1))))
        rows = rows.withColumn("day", F.to_date("ingested_at"))
        if last is not None:
            before = spark.read.parquet(sub(state_root, f"day={last}")).where(F.col("until").isNull())
            rows = rows.unionByName(before.drop("until").withColumns({"status": F.lit(200), "day": F.lit(chunk[0])}))
        state = sub(state_root, f"day={chunk[-1]}")
        write_table(page_versions(rows), state)
        examples = training_sets_by_day(spark.read.parquet(state), rules, tags, chunk)
        # One file a day, unless a day's table is large.
        write_table(examples.withColumnRenamed("as_of", "day").hint("rebalance", "day"), table_root, partition_by=["day"])
        spark.createDataFrame([(d,) for d in chunk], "day date").write.mode("append").parquet(progress)
        last = chunk[-1]
        runs += 1
    if last is None:
        return spark.createDataFrame([], "project string, source_url string, url string, tag_name string, "
                                         "tag_id string, class_ord int, rank long")
    return spark.read.parquet(sub(table_root, f"day={last}")).select(
        "project", "source_url", "url", "tag_name", "tag_id", "class_ord", "rank")


def late_responses(spark: SparkSession, root: str, late_after_hours: int = 24) -> DataFrame:
    """Per ingest day (UTC): responses landed (copies once), how many landed more than a day
    after their request, and the longest delay in hours."""
    (responses,) = tables(spark, root, "search_results", hit_fields=S.LABEL_FIELDS)
    uniq = S.unique_responses(responses.select("response_id", "requested_at", "ingested_at"))
    delay = (F.unix_micros(F.col("ingested_at").cast("timestamp"))
             - F.unix_micros(F.col("requested_at").cast("timestamp"))) / 3.6e9
    return (uniq.groupBy(F.to_date("ingested_at").alias("ingest_day"))
            .agg(F.count("*").alias("n_responses"),
                 F.count(F.when(delay > late_after_hours, 1)).alias("n_late"),
                 F.max(delay).alias("max_delay_hours")))
