"""Source comparison, secret scanning and fill-in-the-middle against plain-Python versions, on made-up texts."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import fill_in_middle, jobs, secret_scan, source_divergence


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def compared_sources(rows, min_docs, top):
    """Every source of a language against every other, term by term."""
    docs, counts = Counter(), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        counts[lang or "", source or ""].update(words)
        docs.update((lang or "", w) for w in set(words))
    out = set()
    for lang, source in counts:
        kept = [w for (where, w), n in docs.items() if where == lang and n >= min_docs]

        def shares(*groups):
            total = sum(counts[g][w] for g in groups for w in kept)
            return {w: 1 + 10**9 * (sum(counts[g][w] for g in groups) + 5) // (total + 5 * len(kept)) for w in kept}

        own, whole = shares((lang, source)), shares(*[g for g in counts if g[0] == lang])
        pairs = [(-sum(abs(own[w] - p) for w, p in shares(g).items()), g[1].encode()) for g in counts
                 if g[0] == lang and g[1] != source]
        terms = [(whole[w] - own[w], w.encode()) for w in kept if counts[lang, source][w] and own[w] > whole[w]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def texts_of_sources():
    """Invented texts whose sources prefer different words; one source holds a third of them."""
    rng = random.Random(11)
    words = ["Alpha", "beta", "ÉTÉ", "été", "ß", "gamma", "delta", "zz", "über", "mot", "x", "q"]
    rows = [(" ".join(rng.choices(words, [1 + (i * s) % 7 for i in range(len(words))], k=rng.randint(0, 60))),
             rng.choice(["en", "fr", None, "en"]), f"s{s}") for s in (rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6]) for _ in range(400))]
    return rows + rows[:9] * 2 + [(None, "en", "s1"), ("", "en", "silent"), ("alpha", "xx", "a"), ("beta", "xx", None), (None, None, None)]


@pytest.mark.parametrize("block_rows", [1_000_000, 7])
def test_source_distances_equal_a_comparison_term_by_term(spark, monkeypatch, block_rows):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", block_rows)
    rows = texts_of_sources()
    docs = spark.createDataFrame([(*r, "made up") for r in rows], "text string, lang string, source string, term string")
    found = source_divergence.source_divergence(docs.repartition(5), min_docs=30, top_terms=4).collect()
    expected = compared_sources(rows, 30, 4)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_an_empty_table_has_no_sources(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0


def reordered(doc_id, text, percent=100, spm_percent=50):
    """Lines, form, prefix, middle and output of a text, from its id's digest."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < spm_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_infilling_texts_match_their_digests_and_can_be_restored(spark, percent):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "é😀", "\n", " $1\\2 ", "\r\n", "{", "<", "S>"]) for _ in range(rng.randint(0, 40)))
             for _ in range(300)]
    texts += [None, "", "\n", "x" * 100_000, "line\n" * 50_000, "has <M> in it\nb", "\0\n b\u0085c\n"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    out = fill_in_middle.fill_in_middle(docs, percent=percent)
    back = fill_in_middle.restore_text(F.col("text"), F.col("form"))
    for r in out.withColumn("back", back).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.text) == reordered(r.doc_id, text, percent)
        assert r.back == text
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_markers_may_hold_signs_that_patterns_use(spark):
    markers = ("<|$pre|>", "<|\\suf|>", "<|mid+|>")
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(20)] + [(None, "a\nb")], "doc_id long, text string")
    out = fill_in_middle.fill_in_middle(docs, markers=markers)
    texts = out.select("text", fill_in_middle.restore_text(F.col("text"), F.col("form"), markers).alias("back")).collect()
    assert {r.back for r in texts} == {"a\nb\nc\n", "a\nb"} and all(m in r.text for r in texts for m in markers)


def test_infilling_takes_time_in_proportion_to_the_text(spark):
    def seconds(lines):
        docs = spark.range(1).select("id", F.repeat(F.lit("some words\n"), lines).alias("text"))
        start = time.perf_counter()
        fill_in_middle.fill_in_middle(docs, doc_id="id").agg(F.sum("middle_chars")).collect()
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(400_000) < 4 * seconds(200_000) + 1


def made_up_key(rng, letters="abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", size=28):
    return "".join(rng.choice(letters) for _ in range(size))


def plain_secrets(text):
    """Spans of the three patterns, each searched as it reads, dropping matches that are too short."""
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text,
                         re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def settings_texts(rng, n):
    """Invented prose and settings files with made-up keys behind the words that the patterns know."""
    words = ["the", "service", "reads", "its", "name", "region", "from", "value", "2026", "port", "8080", "and", "Host"]
    for i in range(n):
        line = " ".join(rng.choices(words, k=rng.randint(3, 25)))
        key = made_up_key(rng)
        yield rng.choice([line, f"{line}\n{line}", f'{line}\ntoken = "{key}"\n{line}', f"{line} secret: {key} {line}",
                          f"region = \"{rng.choice(words)}\"\nport: 8080\napi_key: '{key}'\n", f"PASSWORD={key[:9]}/{key[9:]}== {line}"])


def test_fixed_secrets_of_every_document_are_found(spark, tmp_path):
    rng = random.Random(6)
    pieces = ["token", "=", " ", '"', "ToKen", "password", ":", "AKIA", "ABCD0123", "deadbeef01", "é😀", "\n", "api_key", "ſecret", "x.y/z+", "'"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "token " * 20_000, "token" + " " * 100_000, texts[5], texts[5]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_secrets(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged")] == expected
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex"))


def test_secrets_that_no_pattern_matches_are_tagged(spark):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(settings_texts(rng, 1500))], "doc_id long, text string, base int")
    tagger = secret_scan.train_tagger(docs)
    keys = [made_up_key(rng) for _ in range(100)]
    unseen = [(i, f"the service reads its name\ntoken {rng.choice(['is', '->', '=> <'])} {key} and the port 8080", key) for i, key in enumerate(keys)]
    clean = [(100 + i, t, None) for i, t in enumerate(settings_texts(rng, 400)) if not plain_secrets(t)]
    out = secret_scan.find_secrets(spark.createDataFrame(unseen + clean, "doc_id long, text string, key string"), tagger=tagger).collect()
    found = sum(r.key is not None and [r.text[s.start:s.end] for s in r.tagged] == [r.key] for r in out)
    assert found >= 95 and not any(r.tagged for r in out if r.key is None)


def test_texts_without_any_known_secret_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    assert [r.tagged for r in secret_scan.find_secrets(docs).collect()] == [[], []]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_decoding_runs_of_unsure_tokens_finds_the_best_sequence_of_the_whole_text():
    rng = np.random.default_rng(4)
    for _ in range(200):
        tagger = secret_scan.SecretTagger({}, rng.normal(size=(3, 3)) * 2)
        scores = rng.normal(size=(rng.integers(1, 40), 3)) * 4 + [3, 0, 0]
        tagger.scores = lambda rows, traits, scores=scores: scores
        whole, inside = [], False
        for i, state in enumerate(tagger.decode(scores)):
            if state == secret_scan.INSIDE and inside:
                whole[-1] = (whole[-1][0], i)
            elif state:
                whole.append((i, i))
            inside = state != 0
        assert tagger.secret_tokens(np.arange(len(scores)), []) == whole
