"""Operators over stored image-search responses and the caller's search rules.

A response row is one page of hits for a (query, offset) request. Copies of a response share
its ``response_id``. The training-set build is one lazy plan with the classes as rows:

    responses -> latest status-200 page per (query, offset) -> photo hits
              -> classes of the rules whose request equals the query
              -> at most ``cap`` hits per class by (rank, query)
              -> non-null URLs -> one label per (project, URL) -> domain rewrite -> tag ids

The per-class cap is a ``row_number`` filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so a hot query or class ships at most ``cap`` rows per
map task instead of all of its hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.columns import rewrite_url

LABEL_FIELDS = ["position", "content_url", "image_type"]
HIT_FIELDS = ["position", "content_url", "host_page_url", "name", "encoding_format", "width", "height",
              "image_type"]


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per response: rows with equal ``response_id`` are identical copies."""
    return responses.dropDuplicates(["response_id"])


def latest_ok_pages(responses: DataFrame, max_offset: int | None = None, by: tuple[str, ...] = (),
                    fields: list[str] | None = None) -> DataFrame:
    """Per (query, offset), the latest status-200 response by (requested_at, response_id).

    Copies of a response tie on both keys and carry the same page, so they need no dedupe.
    The ``max_by`` aggregate combines map-side, so each map task ships one page per key.
    With ``fields``, hits keep only those fields before anything is shuffled.
    """
    ok = responses.where(F.col("status") == 200)
    if max_offset is not None:
        ok = ok.where(F.col("offset") < max_offset)
    if fields is not None:
        ok = ok.withColumn("images", F.transform("images", lambda h: F.struct(*[h[f].alias(f) for f in fields])))
    best = F.max_by(F.struct("response_id", "requested_at", "ingested_at", "images"),
                    F.struct("requested_at", "response_id"))
    return (ok.groupBy(*by, "query", "offset").agg(best.alias("p"))
            .select(*by, "query", "offset", "p.response_id", "p.requested_at", "p.ingested_at", "p.images"))


def explode_hits(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per list element: ``idx`` (0-based list index), the hit fields and
    ``rank = offset + position``. Null and empty lists give no rows."""
    keep = keep if keep is not None else [c for c in pages.columns if c != "images"]
    exploded = pages.select(*keep, F.posexplode("images").alias("idx", "hit"))
    present = [f for f in HIT_FIELDS if f in exploded.schema["hit"].dataType.fieldNames()]
    return exploded.select(*keep, F.col("idx").cast("int").alias("idx"),
                           *[F.col(f"hit.{f}").alias(f) for f in present],
                           (F.col("offset") + F.col("hit.position")).alias("rank"))


def photo_hits(hits: DataFrame) -> DataFrame:
    return hits.where(F.col("image_type") == "photo")


def search_rules(rules: DataFrame) -> DataFrame:
    """Search rules with their single tag name (null for an empty list) as ``query``."""
    return (rules.where(F.col("source") == "search")
            .select("rule_id", "project", F.col("request").alias("query"),
                    F.try_element_at("tag_names", F.lit(1)).alias("tag_name"), "class_ord"))


def query_classes(rules: DataFrame) -> DataFrame:
    """Distinct classes (project, tag_name) per query text, with the class position."""
    return (search_rules(rules).groupBy("query", "project", "tag_name")
            .agg(F.max("class_ord").alias("class_ord")))


def label_hits(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach every class whose rule requests exactly the hit's query; unmatched queries drop."""
    return hits.join(query_classes(rules), "query", "inner")


def cap_per_class(labelled: DataFrame, n: int = 200, by: tuple[str, ...] = ()) -> DataFrame:
    """Keep the ``n`` hits per (project, tag_name) smallest by (rank, query); null URLs count."""
    w = Window.partitionBy(*by, "project", "tag_name").orderBy("rank", "query", "content_url")
    return labelled.withColumn("row_no", F.row_number().over(w)).where(F.col("row_no") <= n)


def class_hits(responses: DataFrame, rules: DataFrame, pages: int = 100, page_size: int = 10) -> DataFrame:
    """Labelled photo hits of the latest status-200 page per (query, offset) below the page limit."""
    latest = latest_ok_pages(responses, max_offset=pages * page_size, fields=LABEL_FIELDS)
    hits = photo_hits(explode_hits(latest, keep=["query", "offset", "response_id"]))
    return label_hits(hits.select("query", "offset", "response_id", "position", "rank", "content_url"), rules)


def capped_hits(responses: DataFrame, rules: DataFrame, n: int = 200, pages: int = 100) -> DataFrame:
    """Hits kept by the per-class cap: project, tag_name, class_ord, query, rank, content_url, row_no."""
    return cap_per_class(class_hits(responses, rules, pages=pages), n).select(
        "project", "tag_name", "class_ord", "query", "rank", "content_url", "row_no")


def union_sets(*sets: DataFrame) -> DataFrame:
    """Concatenate hit sets by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), sets)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column; empty strings stay."""
    return df.dropna(how="any", subset=subset)


def collapse_urls(capped: DataFrame, keep: str = "last", by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (project, content_url) among non-null URLs.

    ``tag_name`` (with its ``class_ord`` and ``rank``) is the hit with the greatest
    (class_ord, rank, tag_name); ``all_tags`` is the sorted distinct tag names and
    ``n_classes`` their number. With ``keep="all"`` the caller reads ``all_tags``.
    """
    if keep not in ("last", "all"):
        raise ValueError("keep must be 'last' or 'all'")
    order = F.struct("class_ord", "rank", "tag_name")
    best = F.max_by(F.struct("tag_name", "class_ord", "rank"), order)
    return (capped.where(F.col("content_url").isNotNull())
            .groupBy(*by, "project", "content_url")
            .agg(best.alias("b"), F.array_sort(F.collect_set("tag_name")).alias("all_tags"))
            .select(*by, "project", "content_url", "b.tag_name", "b.class_ord", "b.rank", "all_tags",
                    F.size("all_tags").alias("n_classes")))


def first_tag_ids(tags: DataFrame) -> DataFrame:
    """Per (project, tag_name) compared exactly, the id created first (then smallest id)."""
    return (tags.groupBy("project", "tag_name")
            .agg(F.min_by("tag_id", F.struct("created_at", "tag_id")).alias("tag_id")))


def training_examples(capped: DataFrame, tags: DataFrame, old: str, new: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Collapsed, rewritten and tag-resolved examples; classes whose tag does not resolve drop."""
    collapsed = collapse_urls(capped, by=by)
    return (collapsed.join(first_tag_ids(tags), ["project", "tag_name"], "inner")
            .select(*by, "project", F.col("content_url").alias("source_url"),
                    rewrite_url(F.col("content_url"), old, new).alias("url"),
                    "tag_name", "tag_id", F.col("class_ord").cast("int").alias("class_ord"),
                    F.col("rank").cast("long").alias("rank")))


def request_grid(rules: DataFrame, pages: int = 100, page_size: int = 10) -> DataFrame:
    """Each search rule paired with offsets 0, page_size, ..., page_size*(pages-1)."""
    offsets = F.sequence(F.lit(0), F.lit(pages - 1)) if pages > 0 else F.array().cast("array<int>")
    return (search_rules(rules)
            .select("rule_id", "project", "query", "tag_name", F.explode(offsets).alias("i"))
            .select("rule_id", "project", "query", "tag_name",
                    (F.col("i").cast("long") * page_size).alias("offset")))


def query_terms(text: Column) -> Column:
    """Lower-case letter runs of a query after removing ``site:`` words."""
    no_site = F.regexp_replace(text, r"(^|\s)site:\S*", " ")
    return F.regexp_extract_all(F.lower(no_site), F.lit(r"(\p{L}+)"), 1)


def search_catalog(responses: DataFrame) -> DataFrame:
    """A catalog of known photos: one item per distinct non-null photo URL.

    ``title`` is the smallest non-null name seen with the URL and ``terms`` its distinct
    lower-case words. Items are ordered by URL in byte order (Spark compares strings as bytes),
    which is the item order searches use.
    """
    hits = photo_hits(explode_hits(responses.select("images", F.lit(0).alias("offset")), keep=["offset"]))
    items = (hits.where(F.col("content_url").isNotNull())
             .groupBy("content_url").agg(F.min("name").alias("title")))
    terms = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("title", F.lit(""))), F.lit(r"(\p{L}+)"), 1))
    return items.select(F.col("content_url").alias("url"), "title", terms.alias("terms"))


def paged_search(requests: DataFrame, catalog: DataFrame, page_size: int = 10, max_rank: int = 1000) -> DataFrame:
    """Answer each (rule_id, query, offset) request with its query's matches offset+1 .. offset+page_size.

    An item matches when its title holds every query term; matches are ranked by URL. Each
    query is joined to the items on its rarest term only (term frequencies come from the
    catalog), and ``array_except`` checks the other terms, so a common word never fans a query
    out over the whole catalog. Only the first ``max_rank`` matches per query can be requested;
    the ``row_number`` filter becomes a partial per-query limit before the shuffle.
    """
    queries = requests.select("query").distinct().withColumn("qterms", F.array_distinct(query_terms(F.col("query"))))
    item_terms = catalog.select("url", "terms", F.explode("terms").alias("term"))
    freq = item_terms.groupBy("term").agg(F.count("*").alias("freq"))
    q_exploded = queries.select("query", "qterms", F.explode("qterms").alias("term"))
    rarest = (q_exploded.join(freq, "term", "left")
              .groupBy("query", "qterms")
              .agg(F.min_by("term", F.struct(F.coalesce("freq", F.lit(0)), "term")).alias("term")))
    # A query without terms is matched by every item: it joins on the empty term, which every
    # item among the first max_rank by URL also carries (a bounded set, at most max_rank rows).
    no_terms = queries.where(F.size("qterms") == 0).select("query", "qterms", F.lit("").alias("term"))
    head = catalog.orderBy("url").limit(max_rank).select("url", "terms", F.lit("").alias("term"))
    candidates = rarest.unionByName(no_terms).join(item_terms.unionByName(head), "term")
    matches = candidates.where(F.size(F.array_except("qterms", "terms")) == 0).select("query", "url")
    w = Window.partitionBy("query").orderBy("url")
    ranked = matches.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= max_rank)
    ranked = ranked.withColumn("rank", F.col("rn") - 1).withColumn("offset", (F.floor(F.col("rank") / page_size) * page_size).cast("long"))
    pages = (ranked.groupBy("query", "offset")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("rank").cast("long").alias("rank"), "url"))).alias("hits")))
    empty = F.array().cast("array<struct<rank:bigint,url:string>>")
    return (requests.join(pages, ["query", "offset"], "left")
            .select("rule_id", "query", "offset", F.coalesce("hits", empty).alias("hits")))


def explode_urls(df: DataFrame, images_col: str = "images") -> DataFrame:
    """One row per element of a list of hits: the other columns, ``idx`` and the hit's fields."""
    keep = [c for c in df.columns if c != images_col]
    exploded = df.select(*keep, F.posexplode(images_col).alias("idx", "hit"))
    return exploded.select(*keep, F.col("idx").cast("int").alias("idx"), "hit.*")


def with_label(df: DataFrame, tag_id: str, col: str = "tag_id") -> DataFrame:
    """Attach a constant class label (for a hit set that belongs to one class)."""
    return df.withColumn(col, F.lit(tag_id))


def keep_ok(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Rows fetched with status exactly 200."""
    return df.where(F.col(status_col) == 200)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """The same rows in exactly ``n`` partitions (round-robin)."""
    return df.repartition(n)


def head_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (by ``order_by``) overall, or of each ``by`` group, with ``row_no``.

    Per group it is a ``row_number`` filter, which Spark limits map-side before the shuffle.
    """
    order = [F.col(c) for c in (order_by or df.columns)]
    if not by:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("row_no", F.row_number().over(w)).where(F.col("row_no") <= n)
