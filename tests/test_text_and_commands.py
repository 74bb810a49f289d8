"""Key phrases, lexicon sentiment, payloads, intents and entities against plain-Python versions."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from tagloom.operators import entities as EN
from tagloom.operators import intents as IN
from tagloom.operators import text as TX

LEX_SCHEMA = "term string, kind string, language string"


def words(text):
    return re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", text).lower())


def lexicon(spark, rows):
    return spark.createDataFrame(rows, LEX_SCHEMA)


def phrases_of(spark, docs, lex, k=5):
    df = spark.createDataFrame(docs, "doc_id string, language string, text string")
    out = TX.key_phrases(df, lexicon(spark, lex), ["doc_id"], k).collect()
    return {(r["doc_id"], r["rank"]): (r["phrase"], round(r["score"], 9)) for r in out}


def test_rake_worked_example(spark):
    got = phrases_of(spark, [("d", "en", "red rain boots and red shoes")], [("and", "stop", "en")])
    assert got == {("d", 1): ("red rain boots", 8.5), ("d", 2): ("red shoes", 4.5)}


def test_rake_breaks_on_punctuation_case_and_accents(spark):
    # "Café" written with a combining accent must equal the precomposed form.
    text = "Café Latte, CAFÉ latte! the best"
    got = phrases_of(spark, [("d", " EN ", text)], [("the", "stop", "en")])
    assert got[("d", 1)][0] == "café latte"
    assert [v[0] for k, v in sorted(got.items())] == ["café latte", "best"]


def test_rake_stop_words_only_for_the_document_language(spark):
    got = phrases_of(spark, [("d", "fr", "red and blue")], [("and", "stop", "en")])
    assert got == {("d", 1): ("red and blue", 9.0)}


def test_rake_null_and_empty_text_give_no_rows(spark):
    assert phrases_of(spark, [("a", "en", None), ("b", "en", ""), ("c", "en", "!!")], []) == {}


def test_sentiment_counts_and_score(spark):
    docs = spark.createDataFrame([("1", "en", "GREAT, great and awful"), ("2", "de", "great"), ("3", None, "great"),
                                  ("4", "en", None), ("5", "en", "")], "doc_id string, language string, text string")
    lex = lexicon(spark, [("great", "positive", "en"), ("awful", "negative", "en"), ("great", "negative", "de")])
    got = {r["doc_id"]: (r["pos"], r["neg"], r["score"], r["sentiment"])
           for r in TX.lexicon_sentiment(docs, lex).collect()}
    assert got["1"] == (2, 1, 3 / 5, "positive")
    assert got["2"] == (0, 1, 1 / 3, "negative")
    assert got["3"] == (0, 0, 0.5, "positive")
    assert got["4"] == (None, None, None, None)
    assert got["5"] == (0, 0, 0.5, "positive")


def test_pack_documents_roundtrip_keeps_text_exactly(spark):
    # Made-up documents with quotes, newlines, unusual spaces and decomposed accents.
    rows = [(f"id{i}", "en" if i % 3 else None, t) for i, t in enumerate(
        ['say "hi"\n', "tab\there", "nbsp x", "é", "", "back\\slash", " line"] * 5)]
    docs = spark.createDataFrame([(f"{d}-{i}", lang, t) for i, (d, lang, t) in enumerate(rows)],
                                 "doc_id string, language string, text string")
    packed = TX.pack_documents(docs, 4)
    payloads = packed.collect()
    assert sorted(r["n_docs"] for r in payloads) == [3] + [4] * 8
    assert len({r["batch"] for r in payloads}) == 9
    assert sorted(payloads) == sorted(TX.pack_documents(docs.repartition(5), 4).collect())
    assert TX.pack_documents(docs.limit(0), 4).count() == 0
    back = sorted(tuple(r) for r in TX.unpack_payloads(packed).collect())
    assert back == sorted(tuple(r) for r in docs.select("doc_id", "language", "text").collect())


def naive_bayes(train, text):
    classes = sorted({c for c, _ in train})
    n = Counter(c for c, _ in train)
    wc = {c: Counter() for c in classes}
    for c, t in train:
        wc[c].update(words(t))
    vocab = set().union(*[set(x) for x in wc.values()])
    total = {c: sum(wc[c].values()) for c in classes}
    scores = []
    for c in classes:
        s = math.log(n[c] / len(train))
        for w in words(text):
            if w in vocab:
                s += math.log((wc[c][w] + 1) / (total[c] + len(vocab)))
        scores.append((s, c))
    best = max(s for s, _ in scores)
    return min(c for s, c in scores if s == best), best


def test_naive_bayes_matches_plain_python(spark):
    # Made-up commands, including unknown words, repeats, capitals and an empty text.
    labelled = [("turn_on", "turn on the light"), ("turn_on", "switch ON the fan"), ("turn_off", "turn off the light"),
                ("turn_off", "switch off the hall fan please"), ("none", "what a day"), ("turn_on", "on on on")]
    queries = ["TURN the light ON", "off", "blorp", "", "the the the", "Switch off, switch on"]
    rows = [(i, t, c) for i, (c, t) in enumerate(labelled)] + [(100 + i, t, None) for i, t in enumerate(queries)]
    rows.append((200, None, None))
    df = spark.createDataFrame(rows, "utterance_id long, text string, intent string")
    model = IN.train_intents(df)
    got = {r["utterance_id"]: (r["intent"], r["log_score"]) for r in IN.classify_intents(model, df, "utterance_id").collect()}
    assert 200 not in got
    for uid, text, _ in rows:
        if text is None:
            continue
        want_c, want_s = naive_bayes(labelled, text)
        assert got[uid][0] == want_c
        assert got[uid][1] == pytest.approx(want_s, abs=1e-9)


def test_intent_model_save_and_load(spark, tmp_path):
    df = spark.createDataFrame([(1, "turn on", "turn_on"), (2, "turn off", "turn_off"), (3, "off", None)],
                               "utterance_id long, text string, intent string")
    model = IN.train_intents(df)
    model.save(str(tmp_path / "m"))
    loaded = IN.IntentModel.load(spark, str(tmp_path / "m"))
    a = sorted(IN.classify_intents(model, df, "utterance_id").collect())
    b = sorted(IN.classify_intents(loaded, df, "utterance_id").collect())
    assert a == b


def greedy(ws, terms):
    out, i = [], 0
    by_len = sorted(terms, key=lambda t: -len(t[0]))
    while i < len(ws):
        for tw, term, kind in by_len:
            if ws[i:i + len(tw)] == tw:
                n = len(tw)
                out.extend((i, kind, t) for twx, t, kind in terms if twx == tw)
                i += n
                break
        else:
            i += 1
    return sorted(set(out))


def test_entities_longest_match_first(spark):
    lex_rows = [("living room", "room", "en"), ("room", "room", "en"), ("light", "device", "en"),
                ("on", "operation", "en"), ("on", "stop", "en"), ("living room light", "device", "en"),
                ("fan", "device", "en"), ("fan", "operation", "en")]
    # Made-up commands with capitals, punctuation and a two-word room.
    texts = ["Turn ON the living room light", "living room, light on", "room room fan", "", "on-on", None,
             "living  room fan"]
    df = spark.createDataFrame(list(enumerate(texts)), "utterance_id long, text string")
    got = sorted((r["utterance_id"], r["position"], r["entity_type"], r["value"])
                 for r in EN.extract_entities(df, lexicon(spark, lex_rows), "utterance_id").collect())
    terms = [(words(t), t, k) for t, k, _ in lex_rows if k in EN.ENTITY_KINDS]
    want = sorted((i, p, k, t) for i, text in enumerate(texts) if text is not None
                  for p, k, t in greedy(words(text), terms))
    assert got == want


def test_unpack_responses_shapes_and_bad_bodies(spark):
    from tagloom.operators.responses import unpack_responses
    # Made-up service bodies: escaped and raw non-ASCII, a truncated body, an empty list.
    bodies = [(1, '{"documents":[{"id":"a","keyPhrases":["caf\\u00e9","x"]},{"id":"b","keyPhrases":[]}]}'),
              (2, '{"documents":[{"id":"c","keyPhrases":["café"]}]'), (3, '{"documents":[]}'), (4, None),
              (5, '[1,2]')]
    df = spark.createDataFrame(bodies, "response_id long, body string")
    got = sorted(tuple(r) for r in unpack_responses(df, "body", "keyPhrases").collect())
    assert got == [(1, 0, "a", 0, "café"), (1, 0, "a", 1, "x")]
    scores = spark.createDataFrame([(1, '{"documents":[{"id":"a","score":0.25},{"id":"b","score":null}]}')],
                                   "response_id long, body string")
    assert sorted(tuple(r) for r in unpack_responses(scores, "body", "sentiment").collect()) == [
        (1, 0, "a", 0.25), (1, 1, "b", None)]
