"""Similarity search against NumPy brute force, tagger quality bounds and round trips, and
streaming restarts."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tagloom.operators import taggers as TG


def brute_top_k(items, k):
    out = {}
    by_v = {}
    for v, pid, emb in items:
        by_v.setdefault(v, []).append((pid, np.asarray(emb, dtype=float)))
    for v, rows in by_v.items():
        for pid, e in rows:
            sims = [(-(e @ f) / (np.linalg.norm(e) * np.linalg.norm(f)), q) for q, f in rows if q != pid]
            out[(v, pid)] = [q for _, q in sorted(sims)[:k]]
    return out


def test_tagger_registry_newest_is_default_until_another_is_chosen(spark, tmp_path):
    from datetime import datetime
    schema = "model_version string, method string, label string, weights array<double>, intercept double"
    reg = str(tmp_path / "reg")
    first = spark.createDataFrame([("m", "logistic", "x", [1.0, 0.0], 0.5)], schema)
    second = spark.createDataFrame([("m", "centroid", "y", [0.0, 1.0], 0.0)], schema)
    old = TG.save_taggers(first, reg, datetime(2026, 1, 1))
    TG.save_taggers(second, reg, datetime(2026, 2, 1))

    def labels(**which):
        return [r["label"] for r in TG.load_taggers(spark, reg, **which).collect()]

    assert labels() == ["y"]
    assert labels(method="logistic") == labels(trained_at=old) == ["x"]
    TG.choose_taggers(first.withColumn("trained_at", F.lit(old)), reg)
    assert labels() == ["x"]
    assert labels(method="centroid") == ["y"]


def test_multi_tag_models_score_in_one_pass(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((300, 3))
    rows = [(i, v.tolist(), [t for t, on in zip("ab", v > 0) if on]) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, features array<double>, tags array<string>")
    got = {(r["id"], r["tag"]): r["probability"] for r in TG.predict_multi_tag(TG.fit_multi_tag(df), df, "id").collect()}
    assert len(got) == 600
    right = sum((got[i, t] > 0.5) == (t in tags) for i, _, tags in rows for t in "ab")
    assert right >= 0.95 * 600


def copy_tables(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))
