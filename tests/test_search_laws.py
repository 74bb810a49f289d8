"""Laws of the search training-set jobs: idempotence, exact partitions, brute-force search,
per-day incremental state and saved stage chains."""

import datetime as dt
import os
import re
from datetime import datetime

from pyspark.sql import functions as F

from tagloom.operators import search as S
from tagloom.operators import tags as TG
from tagloom.plans import search_jobs as J
from tagloom.plans import tag_jobs
from tagloom.sources.tables import SCHEMAS
from tests.compare import multiset


def test_collapse_is_idempotent(spark, sf001):
    capped = J._capped(spark, sf001)
    once = S.collapse_urls(capped)
    again = S.collapse_urls(once.select("project", "tag_name", "class_ord", "rank", "content_url"))
    cols = ["project", "content_url", "tag_name", "class_ord", "rank"]
    assert multiset(once.select(*cols).collect()) == multiset(again.select(*cols).collect())


def test_rebalance_holds_exactly_n_partitions(spark, sf001):
    for n in (1, 2, 5):
        df = J.rebalance(spark, sf001, n)
        assert df.rdd.getNumPartitions() == n
    assert multiset(J.rebalance(spark, sf001, 3).collect()) == multiset(J.explode_urls(spark, sf001).select(
        "response_id", "idx", F.col("url").alias("content_url")).collect())


def test_rebalance_deals_out_responses_before_it_opens_them(spark, sf001):
    plan = J.rebalance(spark, sf001, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Repartition 2")


def test_ensure_tags_is_idempotent_and_ids_are_fresh(spark, sf001):
    first = J.tables(spark, sf001, "vision_tags", "request_labels")
    tags, rules = first
    out = TG.ensure_tags(tags, rules)
    new = out.where("is_new").collect()
    assert new, "the rules name tags the registry lacks"
    old_ids = {r["tag_id"] for r in tags.collect()}
    assert not ({r["tag_id"] for r in new} & old_ids)
    fed_back = out.select("tag_id", "project", "tag_name", F.lit(datetime(2026, 9, 1)).cast("timestamp_ntz")
                          .alias("created_at"))
    assert TG.ensure_tags(fed_back, rules).where("is_new").count() == 0
    assert sorted(r["tag_id"] for r in new) == sorted(r["tag_id"] for r in TG.ensure_tags(tags, rules)
                                                       .where("is_new").collect())


def test_registry_sync_adds_missing_tags_once(spark, sf001, tmp_path):
    rules = os.path.join(sf001, "request_labels.parquet")
    first = tag_jobs.tag_registry_sync(spark, sf001, out=str(tmp_path / "first"))
    assert first.where("is_new").count() > 0
    again = tmp_path / "again"
    spark.read.parquet(str(tmp_path / "first" / "vision_tags")).write.parquet(str(again / "vision_tags.parquet"))
    spark.read.parquet(rules).write.parquet(str(again / "request_labels.parquet"))
    second = tag_jobs.tag_registry_sync(spark, str(again), out=str(tmp_path / "second"))
    assert second.where("is_new").count() == 0
    assert second.count() == first.count()


def test_paged_search_matches_brute_force(spark):
    # Made-up catalog and rules; "site:" words are not terms.
    urls = [(f"https://x/{i:03d}.jpg", name) for i, name in enumerate(
        ["Red Boots", "red rain boots", "blue boots", None, "Rain coat", "red boots red", "BOOTS"] * 4)]
    hits = [(i, 200, [(p, u, None, n, None, None, None, "photo") for p, (u, n) in enumerate(urls[i * 7:(i + 1) * 7])])
            for i in range(4)]
    responses = spark.createDataFrame(
        [(rid, "q", 0, None, None, st, imgs) for rid, st, imgs in hits], SCHEMAS["search_results"])
    rules = spark.createDataFrame(
        [(1, "p", "search", "site:x.example.com red boots", ["a"], 0, None),
         (2, "p", "search", "site:x.example.com", ["b"], 1, None),
         (3, "p", "search", "purple", ["c"], 2, None)], SCHEMAS["request_labels"])
    requests = S.request_grid(rules, pages=3, page_size=4)
    got = {(r["rule_id"], r["offset"]): [(h["rank"], h["url"]) for h in r["hits"]]
           for r in S.paged_search(requests, S.search_catalog(responses), page_size=4, max_rank=12).collect()}
    titles = {}
    for u, n in urls:
        if n is not None:
            titles[u] = min(titles.get(u, n), n)
        else:
            titles.setdefault(u, None)
    terms = {u: set(re.findall(r"[^\W\d_]+", (t or "").lower())) for u, t in titles.items()}
    for rid, q in [(1, {"red", "boots"}), (2, set()), (3, {"purple"})]:
        matches = sorted(u for u in terms if q <= terms[u])
        for off in (0, 4, 8):
            assert got[(rid, off)] == [(i, matches[i]) for i in range(off, min(off + 4, len(matches)))]


def test_daily_sets_repeat_only_hits_that_the_cap_may_keep(spark, monkeypatch):
    """Pages that are replaced by fuller, emptier and older ones, in classes below and above the cap."""
    monkeypatch.setattr(J, "CAP", 15)
    days = [dt.date(2026, 1, d) for d in (1, 2, 4, 5)]
    rows, number = [], 0
    for day in range(4):
        for query, pages in (("boots", range(0, 60, 10)), ("boots2", range(0, 30, 10)), ("hats", range(0, 10, 10))):
            for offset in pages:
                number += 1
                if day and (number * 7) % 3:
                    continue
                at = dt.datetime.combine(days[day], dt.time()) - dt.timedelta(days=2 if number % 4 == 0 else 0)
                hits = [(i, f"https://shop.example.com/{query}/{(offset + i * number) % 97}", "photo" if (i + number) % 5 else "line")
                        for i in range(number % 11)]
                rows.append((query, offset, number, at, days[day], 200, hits))
    responses = spark.createDataFrame(rows, "query string, offset long, response_id long, requested_at timestamp, day date, status int, "
                                            "images array<struct<position:long,content_url:string,image_type:string>>")
    responses = responses.withColumn("ingested_at", F.col("day").cast("timestamp"))
    rules = spark.createDataFrame([(1, "p", "search", "boots", ["boot"], 0), (2, "p", "search", "boots2", ["boot"], 0),
                                   (3, "p", "search", "hats", ["hat"], 1)],
                                  "rule_id long, project string, source string, request string, tag_names array<string>, class_ord int")
    tags = spark.createDataFrame([("p", "boot", "t1", days[0]), ("p", "hat", "t2", days[0])],
                                 "project string, tag_name string, tag_id string, created_at date")
    versions = J.page_versions(responses).cache()
    assert {r.tag_name for r in J.class_reach(versions, rules, days[0], 15).collect()} == {"boot"}
    got = J.training_sets_by_day(versions, rules, tags, days).collect()
    for day in days:
        want = J.build_search_training_set(responses.where(F.col("day") <= F.lit(day)), rules, tags, cap=15)["examples"]
        assert multiset([r[1:] for r in got if r.as_of == day]) == multiset([tuple(r) for r in want.collect()]), day


def test_stage_chain_reloads_with_parameters(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    from tagloom.operators.stages import training_set_chain
    from tagloom.sources.tables import table_path
    chain = training_set_chain(table_path(sf001, "request_labels"), table_path(sf001, "vision_tags"), cap=50)
    path = str(tmp_path / "chain")
    chain.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert loaded.stages[2].getOrDefault("n") == 50
    responses = spark.read.schema(SCHEMAS["search_results"]).parquet(table_path(sf001, "search_results"))
    assert multiset(chain.transform(responses).collect()) == multiset(loaded.transform(responses).collect())


def test_generic_frame_operators(spark):
    df = spark.createDataFrame([("a", 3, 200), ("a", 1, 404), ("b", 2, 200), ("a", 2, 200), ("b", 1, 200)],
                               "k string, rank int, status int")
    heads = sorted(tuple(r) for r in S.head_rows(df, 2, ["rank"], ["k"]).select("k", "rank", "row_no").collect())
    assert heads == [("a", 1, 1), ("a", 2, 2), ("b", 1, 1), ("b", 2, 2)]
    assert [r["rank"] for r in S.head_rows(df, 2, ["rank", "k"]).collect()] == [1, 1]
    assert S.keep_ok(df).count() == 4
    assert S.rebalance(df, 3).rdd.getNumPartitions() == 3
    assert set(r["tag_id"] for r in S.with_label(df, "t1").collect()) == {"t1"}
    pages = spark.createDataFrame([(1, [(0, "u0", None, None, None, None, None, "photo"),
                                        (1, None, None, None, None, None, None, None)]), (2, None)],
                                  SCHEMAS["search_results"].fields[-1].dataType.simpleString().join(
                                      ["response_id long, images ", ""]))
    rows = sorted((r["response_id"], r["idx"], r["content_url"]) for r in S.explode_urls(pages).collect())
    assert rows == [(1, 0, "u0"), (1, 1, None)]


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from tagloom.plans import text_jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((multiset(J.search_training_set(spark, odd_dir).collect()),
                            multiset(text_jobs.key_phrases(spark, odd_dir).collect()),
                            multiset(J.class_overlap_report(spark, odd_dir).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
