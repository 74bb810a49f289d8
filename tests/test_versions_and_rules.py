"""Version times of stored tables, parsing rules of service data, learned sentiment, spread downloads.
All rows are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.functions.columns import label_lines
from tagloom.operators import responses
from tagloom.plans import search_jobs, text_jobs
from tagloom.sources import keyed
from tagloom.sources.keyed import read_keyed, upsert_keyed
from tagloom.sources.web import fetch_urls


def test_older_and_equal_versions_change_nothing(spark, tmp_path):
    def upsert(*rows):
        upsert_keyed(spark.createDataFrame(list(rows), "id string, at int, v string"), str(tmp_path), "id", "at")
        return {r.id: r.v for r in read_keyed(spark, str(tmp_path)).collect()}

    assert upsert(("a", 2, "first"), ("b", 1, "b1")) == {"a": "first", "b": "b1"}
    assert upsert(("a", 1, "older")) == {"a": "first", "b": "b1"}
    assert upsert(("a", 2, "equal"), ("c", 1, "c1")) == {"a": "first", "b": "b1", "c": "c1"}
    assert upsert(("a", 3, "newer"), ("a", 2, "late")) == {"a": "newer", "b": "b1", "c": "c1"}


def test_an_upsert_that_breaks_off_leaves_no_trace(spark, tmp_path, monkeypatch):
    def upsert(first, last, at, bucket_rows=20):
        rows = spark.range(first, last).select("id", F.lit(at).alias("at"), F.concat(F.lit(f"{at} "), "id").alias("v"))
        upsert_keyed(rows, str(tmp_path), "id", "at", bucket_rows)

    def stored():
        rows = read_keyed(spark, str(tmp_path)).collect()
        assert len({r.id for r in rows}) == len(rows)
        return {r.id: r.v for r in rows}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    expected = {}
    for at, (first, last) in enumerate([(0, 100), (50, 300), (10, 12), (290, 320), (0, 3), (5, 5)]):
        with monkeypatch.context() as patch:
            patch.setattr(keyed, "commit", stop)
            if first < last:
                with pytest.raises(RuntimeError):
                    upsert(first - 5, last + 5, at + 100)
        if at:
            assert stored() == expected
        upsert(first, last, at)
        expected |= {i: f"{at} {i}" for i in range(first, last)}
        assert stored() == expected
    assert len(keyed.last_commit(spark, str(tmp_path)).slots) >= 8  # more buckets as the table grew


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    def files():
        return {f for f in tmp_path.glob("rows/*/bucket=*/slot=*/*.parquet")}

    for at in range(3):
        upsert_keyed(spark.range(1000).select("id", F.lit(at).alias("at")), str(tmp_path), "id", "at", bucket_rows=50)
    before = files()
    upsert_keyed(spark.range(1).select("id", F.lit(9).alias("at")), str(tmp_path), "id", "at", bucket_rows=50)
    assert len(files() - before) == 1 and len(before) > 16
    upsert_keyed(spark.range(0).select("id", F.lit(10).alias("at")), str(tmp_path / "none"), "id", "at")
    assert read_keyed(spark, str(tmp_path / "none")).count() == 0


def test_stored_phrases_and_sentiment_follow_the_newest_version(spark, tmp_path):
    lexicon = spark.createDataFrame([("and", "stop", "en"), ("good", "positive", "en"), ("bad", "negative", "en")],
                                    "term string, kind string, language string")

    def store(day, text, name):
        root = str(tmp_path / name)
        docs = spark.createDataFrame([("d", "en", text, dt.datetime(2026, 3, day))],
                                     "doc_id string, language string, text string, submitted_at timestamp_ntz")
        docs.write.parquet(os.path.join(root, "text_docs.parquet"))
        lexicon.write.parquet(os.path.join(root, "lexicon.parquet"))
        phrases = text_jobs.document_key_phrases(spark, root, str(tmp_path / "phrases"))
        sentiment = text_jobs.document_sentiment(spark, root, str(tmp_path / "sentiment")).first().sentiment
        return [r.phrase for r in phrases.collect()], sentiment

    assert store(2, "good boots", "a") == (["good boots"], "positive")
    assert store(1, "bad boots", "b") == (["good boots"], "positive")
    assert store(3, "and", "c") == ([], "positive")


@pytest.mark.parametrize(("text", "labels"), [
    ("a\nb\n\n", ["a", "b", ""]), ("\n", [""]), ("", []), (" a \r\nb", ["a", "b"]), (None, None), ("a\n", ["a"])])
def test_label_files_lose_one_final_line_feed(spark, text, labels):
    assert spark.createDataFrame([(text,)], "f string").select(label_lines(F.col("f"))).first()[0] == labels


@pytest.mark.parametrize(("body", "ok"), [
    ('\n {"a": 1}\n', True), ('{"a": 1, "a": 2}', True), ('{"a": {"b": [1, "x"]}}', True), ("{}", True), ('{"a": 1', False),
    ('[{"a": 1}]', False), ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ("3", False), ("", False), (None, False),
    ('{"a": 1} x', False)])
def test_bodies_must_be_one_json_object(spark, body, ok):
    assert spark.createDataFrame([(body,)], "b string").select(responses.is_json_object(F.col("b"))).first()[0] is ok


def test_downloads_spread_over_tasks(spark):
    def transport():
        return lambda url, timeout, headers: (200, url.encode())

    urls = spark.range(3000).select(F.concat(F.lit("http://x.test/"), "id").alias("url"))
    out = fetch_urls(urls, make_transport=transport, partitions=16, group_bytes=100)
    rows = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) == 16 and sum(r["count"] for r in rows) == 3000


def test_reviews_are_scored_as_their_stars(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    reviews = spark.read.parquet(os.path.join(root, "reviews.parquet"))
    scored = text_jobs.review_sentiment(spark, root)
    assert scored.count() == reviews.where("text is not null").count()
    held_out = scored.join(reviews.where("review_id % 5 = 0 and stars != 3"), "review_id")
    right = held_out.select(F.avg(((F.col("stars") > 3) == (F.col("sentiment") == "positive")).cast("int"))).first()[0]
    assert right >= 0.8


def test_training_set_reads_three_hit_fields(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = search_jobs.cap_per_class(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "images:array<struct<position:int,content_url:string,image_type:string>>" in plan
