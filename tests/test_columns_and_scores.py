"""Column functions and model-output operators on small hand-made rows."""

import math

from pyspark.sql import functions as F

from tagloom.functions.columns import (format_percent, join_url, label_lines, round_probability, sentiment_label,
                                       top_index, top_value, valid_embedding)
from tagloom.operators import scores as SC


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_label_lines(spark):
    assert one(spark, label_lines, " a \n\nb\n", "string") == ["a", "", "b"]
    assert one(spark, label_lines, "x\r\ny\r\n", "string") == ["x", "y"]
    assert one(spark, label_lines, "", "string") == []
    assert one(spark, label_lines, "only", "string") == ["only"]
    assert one(spark, label_lines, None, "string") is None


def test_top_index_lowest_on_ties_and_invalid_vectors(spark):
    assert one(spark, top_index, [0.4, 0.4, 0.2], "array<float>") == 0
    assert one(spark, top_index, [0.1, 0.7, 0.2], "array<float>") == 1
    assert one(spark, top_index, [], "array<float>") is None
    assert one(spark, top_index, [0.1, None], "array<float>") is None
    assert one(spark, top_index, [0.1, float("nan")], "array<float>") is None
    assert one(spark, top_value, [0.25, 0.5], "array<float>") == 0.5


def test_format_percent_ties_to_even(spark):
    assert one(spark, format_percent, 0.03125, "double") == "3.12%"
    assert one(spark, format_percent, 1.0, "double") == "100.00%"
    assert one(spark, format_percent, 0.000049, "double") == "0.00%"
    assert one(spark, format_percent, None, "double") is None
    assert one(spark, format_percent, float("nan"), "double") is None


def test_round_probability(spark):
    assert one(spark, round_probability, 0.123456789, "double") == 0.12345679
    assert math.isnan(one(spark, round_probability, float("nan"), "double"))
    assert one(spark, round_probability, None, "double") is None


def test_sentiment_label(spark):
    assert one(spark, sentiment_label, 0.5, "double") == "positive"
    assert one(spark, sentiment_label, 0.4999, "double") == "negative"
    assert one(spark, sentiment_label, None, "double") is None
    assert one(spark, sentiment_label, float("nan"), "double") is None


def test_join_url_single_slash(spark):
    def joined(c):
        return join_url("https://a.example.com//", c)
    assert one(spark, joined, "//c/x?p=1", "string") == "https://a.example.com/c/x?p=1"


def test_valid_embedding(spark):
    good = [0.125] * 64
    assert one(spark, valid_embedding, good, "array<float>") is True
    assert one(spark, valid_embedding, good[:63], "array<float>") is False
    assert one(spark, valid_embedding, good[:63] + [float("inf")], "array<float>") is False
    assert one(spark, valid_embedding, good[:63] + [None], "array<float>") is False


def test_label_predictions_need_matching_label_count(spark):
    scores = spark.createDataFrame(
        [(1, 10, "m1", [0.2, 0.8]), (2, 11, "m1", [0.5, 0.3, 0.2]), (3, 12, "m2", [1.0]), (4, 13, "m1", None)],
        "score_id long, photo_id long, model_version string, probs array<float>")
    models = spark.createDataFrame([("m1", "p", "cat\ndog\n")], "model_version string, project string, label_file string")
    rows = {r["score_id"]: r for r in SC.label_predictions(scores, models).collect()}
    assert rows[1]["label"] == "dog" and rows[1]["label_idx"] == 1 and rows[1]["percent"] == "80.00%"
    assert rows[2]["label"] is None and rows[2]["probability"] is None
    assert rows[3]["label"] is None
    assert rows[4]["label_idx"] is None


def test_default_versions_prefers_marked_then_latest(spark):
    from datetime import datetime
    models = spark.createDataFrame([
        ("a1", "a", datetime(2026, 1, 1), True, "x\n"), ("a2", "a", datetime(2026, 2, 1), False, "x\ny\n"),
        ("b1", "b", datetime(2026, 1, 1), False, "x\n"), ("b2", "b", datetime(2026, 2, 1), False, "x\n\ny\n"),
    ], "model_version string, project string, trained_at timestamp, is_default boolean, label_file string")
    got = {r["project"]: (r["model_version"], r["n_labels"]) for r in SC.default_versions(models).collect()}
    assert got == {"a": ("a1", 1), "b": ("b2", 3)}


def test_score_quantiles_within_rank_bound(spark, data_dir):
    import os

    from tagloom.plans import score_jobs
    from tagloom.sources.tables import read_table
    root = os.path.join(data_dir, "sf0.1")
    got = {r["model_version"]: r for r in score_jobs.approx_score_quantiles(spark, root).collect()}
    values = {}
    for r in read_table(spark, root, "image_scores").select("model_version", "probs").collect():
        p = r["probs"]
        if p and all(x is not None and not math.isnan(x) for x in p):
            values.setdefault(r["model_version"], []).append(float(max(p)))
    assert set(got) == set(values)
    for v, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[v]["n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            value = got[v][col]
            assert value in xs
            lo, hi = xs.index(value) + 1, n - xs[::-1].index(value)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
