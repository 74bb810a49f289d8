"""Corpus operators on documents against plain-Python versions, over made-up texts with odd rows."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tagloom.llm import decontamination, line_dedup, packing, sharding, simhash, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "ve") for b in ("bar", "del", "fin", "gor", "hul", "jam")]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_up_texts():
    """Invented prose with exact and near copies, shared lines, blanks, nulls and a long text."""
    rng = random.Random(7)
    shared = ["  All rights reserved by the made-up press, every year. ", "all RIGHTS reserved by the made-up press, every year."]
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:5] * 3 + [None, "", " ", "\n\n", "Ünï CODE é x", "one", "one two", "<|endoftext|> a"]
    texts += [f"{sentence(rng, 9)}\n{shared[i % 2]}\n{sentence(rng, 5)}" for i in range(9)] + [shared[0]]
    long = sentence(rng, 4000)
    return texts + [long, long + " tail", long.replace("kabar", "other", 1)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, number string").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize("shards", [1, 7, 40, 1000])
def test_shards_hold_equal_numbers_and_slots_have_no_gaps(docs, shards):
    out = sharding.shard_rows(docs.withColumn("shard", F.lit("old")), "doc_id", shards).toPandas()
    sizes = out.groupby("shard").size().reindex(range(shards), fill_value=0)
    assert len(out) == docs.count() and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard").slot)


def test_one_key_with_most_rows_overflows_to_other_shards(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 1).when(F.col("id") > 9, F.col("id")).alias("k"))
    sizes = sharding.shard_rows(rows, "k", 8).groupBy("shard").count().toPandas()["count"]
    assert sizes.sum() == 3000 and sizes.max() - sizes.min() <= 1
    assert sharding.shard_rows(rows.limit(0), "k", 8).count() == 0


def test_a_new_shard_moves_few_rows_when_there_is_room():
    rng = np.random.default_rng(1)
    counts = dict(zip(*np.unique(rng.integers(0, sharding.RING_SLOTS * sharding.SPLITS, 100_000), return_counts=True), strict=True))
    counts = {int(c): int(n) for c, n in counts.items()}

    def owners(shards):
        placed = sharding.place_cells(counts, shards, load_factor=1.25, points_per_shard=32)
        assert sum(end - first for _, first, end, _, _ in placed) == 100_000
        return {(cell, row): shard for cell, first, end, shard, _ in placed for row in range(first, end)}

    before, after = owners(20), owners(21)
    assert max(np.bincount(list(before.values()))) <= 100_000 * 1.25 / 20 + 1
    assert sum(before[k] != after[k] for k in before) < 0.2 * 100_000


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, texts):
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in texts}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_close_fingerprints_finds_every_pair(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints for _ in range(6)}
    table = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long")
    pairs = {(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_fingerprints(table, 2).collect()}
    assert {frozenset(p) for p in pairs} == {frozenset((p, q)) for p in prints for q in prints
                                             if p != q and (p ^ q).bit_count() <= 2}


def test_packing_restores_every_token(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_path)
    assert whole.encode("<|endoftext|>", add_special_tokens=False).ids == [50256]
    out = packing.pack_documents(docs, tokenizer_path, longest=256).toPandas()
    assert out.sequence_id.is_unique and set(out.doc_id) == set(texts) and "number" in out
    assert (out.length == 2 ** out.bucket).all() and out.length.max() == 256
    for i, pieces in out.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.token_ids])
        assert ids.tolist() == whole.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert pieces.start.tolist() == np.cumsum([0, *pieces.length[:-1]]).tolist() and (pieces.doc_tokens == len(ids)).all()


def test_special_tokens_in_long_texts_keep_their_ids(tokenizer_path, monkeypatch):
    encode = packing.Encoder(open(tokenizer_path).read())
    text = " ".join(["some words <|endoftext|> and <|endoftext|>more"] * 200)
    expected = encode.whole.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "SEGMENT", 300)
    assert encode(text).tolist() == expected and expected.count(50256) == 400


def test_both_encoders_agree_on_odd_text(tokenizer_path, monkeypatch):
    encode = packing.Encoder(open(tokenizer_path).read())
    rng = random.Random(5)
    letters = "aZé9ß 　  \x1c\x85\t\n\r'sll_,.-😀́中文\0"
    for _ in range(400):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))
        assert encode(text).tolist() == encode.whole.encode(text, add_special_tokens=False).ids
    text = sentence(rng, 3000) + " " * 3000 + "x" * 30000
    expected = encode.whole.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "SEGMENT", 500)
    assert encode(text).tolist() == expected


def test_long_runs_are_found_wherever_they_start():
    for before in range(0, 230, 7):
        for run, least in ((" ", 1000), ("x", 20000)):
            other = "ab " * 50 + ("x" if run == " " else " ")
            for length in (least - 1, least):
                text = (other * 2)[-before:] * bool(before) + run * length + other[::-1]
                assert packing.has_long_run(text) == bool(packing.LONG_RUN.search(text))


def test_repeated_lines_go_from_all_but_the_last_document(docs, texts):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert found[i].text == (None if text is None else "\n".join(kept))
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in found.values()) >= 9


def test_line_rules_for_missing_and_repeated_ids(spark):
    line = "this made-up line is certainly longer than forty characters"
    rows = [(None, line), (None, line), (1, line), (1, line), (2, line), (3, line), (4, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()] == [0] * 7  # four documents only
    more = docs.union(spark.createDataFrame([(9, line)], docs.schema))
    kept = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_repeated_lines(more).collect())
    assert kept == [(0, line), (0, line), (1, ""), (1, ""), (2, ""), (3, ""), (4, ""), (9, line)]


def test_a_document_that_meets_many_items_counts_each_word_once(spark):
    # Every item shares most of its words with the next one; the text is made up.
    text = [f"w{i}" for i in range(1500)]
    suite = spark.createDataFrame([(f"q{i:03}", " ".join(text[3 * i:3 * i + 16])) for i in range(450)], "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(text)), (2, "nothing of it"), (3, " ".join(text[300:330]))], "id long, text string")
    found = {r.id: r for r in decontamination.find_benchmark_text(docs, suite).collect()}
    assert (found[1].n_hit, found[1].items) == (449 * 3 + 16, [f"q{i:03}" for i in range(450)])
    assert (found[2].n_hit, found[2].items) == (0, [])
    assert (found[3].n_hit, found[3].items) == (30, [f"q{i:03}" for i in range(99, 106)])


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(11)
    items = {"a": sentence(rng, 30), "b": sentence(rng, 13), "c": "Kabar LODEL", "d": "", "e": None, "f": sentence(rng, 20)}
    a, f = items["a"].split(), items["f"].split()
    texts = [sentence(rng, 300), f"{sentence(rng, 40)} {' '.join(a[5:20])}. {sentence(rng, 40)}", items["b"].upper(),
             " ".join(a[:12]), " ".join(f[:6] + ["changed"] + f[7:]), "kabar, lodel; kabar lodel", None, "", items["a"] * 2,
             " ".join(a[3:]) + " " + " ".join(a[:14])]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string").withColumnRenamed("n_words", "id")
    suite = spark.createDataFrame(list(items.items()) + [(None, "kabar")], "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    found = {r.id: r for r in decontamination.find_benchmark_text(docs, suite).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = re.findall(pattern, lower(text)), set(), set()
        for name, item in items.items():
            item = re.findall(pattern, lower(item))
            size = min(13, len(item))
            for s in range(len(item) - size + 1 if item else 0):
                for p in range(len(words) - size + 1):
                    if words[p:p + size] == item[s:s + size]:
                        hit.update(range(p, p + size))
                        ids.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(ids))
    assert found[4]["items"] == ["f"] and found[3].near_items == []


def test_a_suite_of_over_five_million_words_is_searched_whole(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit(12_999)), lambda i: F.concat(F.lit("w"), (F.col("id") * 13_000 + i) % 50_021))
    suite = spark.range(400).select(F.col("id").alias("item_id"), F.array_join(words, " ").alias("text"))
    docs = suite.filter("item_id in (0, 399)").select("item_id", F.substring_index("text", " ", 20).alias("text"))
    found = {r.item_id: r for r in decontamination.find_benchmark_text(docs, suite).collect()}
    assert all(found[i].n_hit == 20 and str(i) in found[i]["items"] for i in (0, 399))


def test_one_replaced_word_is_a_near_match(spark):
    item = "made up benchmark question with thirteen words in all for this test case"
    docs = spark.createDataFrame([(1, item.replace("question", "riddle")), (2, item.replace("made up", "x y"))], "id long, text string")
    found = {r.id: r for r in decontamination.find_benchmark_text(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()}
    assert (found[1].n_hit, found[1]["items"], found[1].near_items, found[2].near_items) == (0, [], ["q"], [])


def test_one_inserted_or_left_out_word_is_a_near_match(spark):
    item = "made up benchmark question with thirteen words in all for this test case"
    words = item.split()
    texts = [" ".join(["so", *words[:i], *extra, *words[i + skip:], "on"]) for i in range(1, 12) for extra, skip in (([], 1), (["new"], 0))]
    two = ["made up question with thirteen words in for this test case", "made up a benchmark question with thirteen words in all of for this test case"]
    docs = spark.createDataFrame(list(enumerate(texts + two)), "id long, text string")
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()
    assert {r.id for r in found if r.near_items == ["q"]} == set(range(len(texts))) and not any(r.n_hit for r in found)


def test_contaminated_share_is_exact(spark):
    rows = spark.createDataFrame([(20, 1), (21, 1), (400, 20), (401, 20), (0, 0)], "n_words long, n_hit long")
    assert [r[0] for r in rows.select(decontamination.is_contaminated()).collect()] == [True, False, True, False, False]


def test_toxicity_is_learned_from_toxic_and_unlabelled_text(spark):
    rng = random.Random(2)  # "grumbag" and its forms stand for an insult in these invented texts
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        extra = [rng.choice(["grumbag", "grumbags", "grumbagly", "snorfle"])] * toxic
        words = sentence(rng, rng.randint(5, 60)).split() + extra
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learning = table.filter("doc_id % 5 != 0")
    model = toxicity.train_toxicity(learning.select("doc_id", "text"), learning.filter("doc_id % 2 = 0 or doc_id % 3 = 0"))
    held_out = toxicity.score_toxicity(table.filter("doc_id % 5 = 0"), model).toPandas()
    assert ((held_out.score >= 0.5) == (held_out.toxic == 1)).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "snorfle " * 50_000)], "score long, text string")
    scores = [r.score for r in toxicity.score_toxicity(odd, model).collect()]
    assert scores[0] == scores[1] < 0.5 <= scores[2] <= 1


def test_without_toxic_examples_nothing_is_toxic(spark, docs):
    none = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, none)
    assert toxicity.score_toxicity(docs, model).filter("score >= 0.5").count() == 0


def test_empty_tables_give_empty_results(no_docs, spark, tokenizer_path):
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert packing.pack_documents(no_docs, tokenizer_path).count() == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert decontamination.find_benchmark_text(no_docs, items).count() == 0
    assert toxicity.train_toxicity(no_docs, no_docs.withColumn("toxic", F.lit(1))).score("x") < 0.5


def test_no_items_hit_nothing(docs, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_text(docs, items).filter("n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(docs, items).count() == docs.count()


def test_checksums_of_pieces(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "made up")], "doc_id long, text string")
    row = packing.pack_documents(docs, tokenizer_path).select("*", F.crc32("token_ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.token_ids)) and hashlib.sha256(row.token_ids).digest()


def test_documents_of_many_shared_lines_take_time_in_proportion(spark):
    def seconds(lines):
        text = "\n".join(f"a made-up line that many documents share, number {i}" for i in range(lines))
        docs = spark.createDataFrame([(i, text) for i in range(6)] + [(0, "another text of document 0"), (None, text)], "doc_id long, text string")
        start = time.perf_counter()
        out = line_dedup.drop_repeated_lines(docs).agg(F.sum("n_dropped"), F.sum(F.char_length("text"))).first()
        assert tuple(out) == (5 * lines, 2 * len(text) + 26)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 3 * seconds(10_000) + 2
