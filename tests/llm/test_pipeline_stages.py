"""Every stage of the corpus pipeline on odd rows: missing and repeated values, clashing names, no rows. All texts are made up."""

import random

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    words = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "ivy", "juniper", "katsura", "larch"]
    shared = "this made-up line stands in very many of the documents"
    texts = [" ".join(rng.choices(words, k=60)) + f"\n{shared}" for _ in range(30)] + [None, "", " ", "x"]
    texts += [texts[0], " ".join(rng.choices(words, k=200))]
    rows = [(i if i != 31 else None, t, 7, 777, "old", 5.0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int, n_dropped int, fingerprint string, score double").write.parquet(
        f"{folder}/documents.parquet")
    item = " ".join(texts[-1].split()[:100])
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize(("name", "kept"), [("toxicity", 36), ("line dedup", 36), ("near-duplicate documents", None),
                                            ("benchmark decontamination", 35)])
def test_filtering_stages_keep_columns_and_clean_rows(spark, root, name, kept):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, root)
    rows = out.collect()
    assert out.columns == docs.columns and all((r.n_dropped, r.fingerprint, r.score) == (777, "old", 5.0) for r in rows)
    assert len(rows) == kept if kept else 30 <= len(rows) < 36
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), root).count() == 0
    if name == "line dedup":
        assert sum("made-up line" in (r.text or "") for r in rows) == 1 and {r.n_chars for r in rows if r.text == "x"} == {7}


def test_the_whole_chain_packs_what_is_left(spark, root):
    out = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} > {1, 2, 3, 33} and out.where("doc_id = 35").count() == 0
