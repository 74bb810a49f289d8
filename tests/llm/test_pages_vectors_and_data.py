"""Page texts, URL verdicts, personal data and embedding groups on small made-up rows."""

import random
import re
import time

import numpy as np
import pytest

from tagloom.llm import embedding_dedup, html_text, personal_data, url_reputation

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("HTTP://WWW.Example.ORG/es/5?x=/", "www.example.org", "/es/5", "example.org/es/"),
    ("https://example.org/en/12#/es/", "example.org", "/en/12", "example.org/en/1"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
    ("https://example.org?a=://b/", "example.org", "", None),
    ("a://b://c/d", "b:", "//c/d", None), ("no scheme/x", "", "", None), ("://", "", "", None), (None, "", "", None), ("", "", "", None),
])
def test_url_parts_and_longest_rule(spark, url, host, path, rule):
    rows = spark.createDataFrame([(url, "old")], "url string, host string")
    row = url_reputation.judge_urls(rows, RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (dict((r, v) for v, r in RULES)[rule] if rule else "allow")


def test_reputation_shrinks_from_host_to_domain_to_suffix(spark):
    rows = [("bad.spam.test", 1)] * 60 + [("worse.spam.test", 1)] * 60 + [("new.spam.test", None), ("one.fine.test", 1)]
    rows += [(f"h{i}.fine.test", 0) for i in range(8) for _ in range(30)] + [("x.other.test", None), ("10.0.0.1", None)]
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["bad.spam.test"].bad_share > found["new.spam.test"].bad_share > found["x.other.test"].bad_share
    assert found["one.fine.test"].bad_share < 0.9 and found["h1.fine.test"].bad_share < 0.1
    assert found["new.spam.test"].deviation > found["bad.spam.test"].deviation


def test_hosts_with_a_bad_record_are_blocked(spark):
    rules = [("block", "spam.test/x"), ("allow", "fine.test/x")]
    urls = [f"http://{d}.test/x{i}" for d in ("spam", "fine") for i in range(50)] + ["http://spam.test/y", "http://fine.test/y"]
    out = url_reputation.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {r.url: r.verdict for r in out.filter("rule is null").collect()} == {
        "http://spam.test/y": "block", "http://fine.test/y": "allow"}
    assert url_reputation.judge_urls(out.select("url").limit(0), rules).count() == 0


def test_registered_domains(spark):
    hosts = {"a.b.example.com": "example.com", "www.example.co.uk": "example.co.uk", "localhost": "localhost", "": "",
             "10.0.0.1:80": "10.0.0.1", "x.example.com:8080": "example.com"}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.d for r in rows.select("host", url_reputation.registered_domain(rows.host).alias("d")).collect()} == hosts


def passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_matches(text):
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                          ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_equals_plain_patterns(spark):
    # Addresses, numbers and names here are made up for the test.
    texts = [None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", "é😀 a.b@c.de 😀 10.0.0.1",
             "4111 1111 1111 1111, 4111-1111-1111-1112, +1 (415) 555-0199 +49 30 123456 +1", "7" * 30_000 + " 1" * 3000,
             "x" * 60_000 + "@", "1.1.1.1 " * 300]
    rng = random.Random(4)
    texts += ["".join(rng.choice("ab1279@@.. -+()%_é") for _ in range(200)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, base long")
    for row in personal_data.find_personal_data(docs).collect():
        assert [tuple(s) for s in row.base] == plain_matches(texts[row.id])


def test_words_around_known_phones_reveal_unseen_ones(spark):
    # Phone numbers here are made up for the test.
    texts = [f"Please call me at +1 415 555 01{i:02}" for i in range(12)] + ["please CALL me at 415-555-0177 or so"]
    texts += ["then write me at 415-555-0177", "and write me at 0049-30-5550", "order number is 55501999", None]
    texts += [f"please write me at +1 212 555 01{i:02}" for i in range(5)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    learned = {r.id: [(s.kind, texts[r.id][s.start:s.end]) for s in r.learned] for r in found if r.learned}
    assert learned[12] == [("phone", "415-555-0177")] and 15 not in learned
    assert personal_data.find_personal_data(spark.createDataFrame([], "id long, text string")).count() == 0


def test_learned_identifiers_are_found_next_to_others(spark):
    # Phone numbers and addresses here are made up for the test.
    texts = [f"Please call me at +1 415 555 01{i:02}" for i in range(12)]
    texts += ["call me at 415-555-0177 jane@example.com", "order 7781 phone 415-555-0177", "415-555-0177",
              "é jane@example.com 415-555-0177 10.0.0.1 or joe@example.com", "jane@example.com 555-0177"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    learned = {r.id: [(s.kind, texts[r.id][s.start:s.end]) for s in r.learned] for r in found if r.learned}
    assert learned == {i: [("phone", "415-555-0177")] for i in range(12, 16)}


def test_identifiers_behind_a_very_long_word_are_found(spark):
    # Phone numbers here are made up for the test.
    word, other = "https://example.com/" + "x" * 200, "https://example.com/" + "y" * 200
    texts = [f"call {word} +1 415 555 01{i:02}" for i in range(5)] + [f"call {word} 415-555-0177",
                                                                      f"call {other} 415-555-0188"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    assert {r.id for r in found.collect() if r.learned} == {5}


def test_identifiers_are_learned_through_chains_of_contexts(spark):
    # Phone numbers here are made up for the test; each step's are revealed by those of the step before.
    steps = [[f"+1 415 555 010{j}" for j in range(3)]] + [[f"555-{i}{j}0-0199" for j in range(3)] for i in range(5)]
    texts = [f"list {'abcde'[i]} {'xyz'[j]} {value}" for i in range(5) for j in range(3) for value in [*steps[i], steps[i + 1][j]]]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "name string").selectExpr("name", "name text"))
    learned = {r.name[s.start:s.end] for r in found.collect() for s in r.learned}
    assert learned == {value for step in steps[1:] for value in step}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><h1>Head&amp;line</h1>intro <b>bold</b>text
<script>if (a < b) document.write("<p>no</p>")</script><ul><li>x<li>y<ol><li>p<li>q</ol><li>z</ul><div hidden>no</div>
<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3<tr><td>b<td>12</table><p>one<p style="display: none">two<div>three<br>four</div>
<pre>  a
    b</pre><!-- no --><img alt="no"><span title="a > b">end</span>"""
TEXT = """Head&line

intro boldtext

- x
- y
  1. p
  2. q
- z

Name      | Qty
apple pie | 3
b         | 12

one

three
four

  a
    b

end"""


def test_page_layout():
    assert html_text.visible_text(PAGE) == TEXT


@pytest.mark.parametrize("page", [None, "", "<", "a < b", "<p", "</p></div>", "<td>x</td>", "<table><table><td>a", "<div>" * 5000 + "x",
                                  "<li>a<li>b", "<a b='", "<!--", "<script>", "&#0;&bogus;", "<p>" * 20_000 + "y", "<td>" * 3000,
                                  "<a '" * 5000, "<table>" * 2000 + "z"])
def test_broken_pages_do_not_fail(page):
    assert isinstance(html_text.visible_text(page), str)


def test_extract_text_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, "<p>a", "old"), (2, None, None)], "id long, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(rows).orderBy("id").collect()] == [(1, "a"), (2, "")]


def test_embedding_groups_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 32))
    vectors = np.concatenate([centres, np.repeat(centres[:60], 4, axis=0) + 0.2 * rng.normal(size=(240, 32)),
                              centres[0] + 0.05 * rng.normal(size=(600, 32)), np.repeat(centres[:1], 50, axis=0)]).astype("float32")
    unit = vectors.astype("float64")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    counted = np.array([found[i].n_links for i in range(len(vectors))])
    assert len(found) == len(rows) and (counted <= links.sum(axis=1)).all() and counted.sum() >= 0.98 * links.sum()
    roots = embedding_dedup.linked_roots(links)
    assert np.mean([found[i].component_id == roots[i] for i in range(len(vectors))]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert [(found[5000 + i].n_links, found[5000 + i].component_id) for i in range(8)] == [
        (0, 5000), (0, 5001), (0, 5002), (0, 5003), (0, 5004), (0, 5005), (1, 5006), (1, 5006)]
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(0).normal(size=(300, 8)) * 2
    home = embedding_dedup.nearest_lattice_points(points, 1)[:, 0]
    around = home[:, None] + embedding_dedup.STEPS
    assert len(embedding_dedup.STEPS) == 240
    assert (((points - home) ** 2).sum(axis=1) <= ((points[:, None] - around) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()


def test_long_cells_and_deep_lists_line_up():
    rows = "".join(f"<tr><td>{'a' * n}<td>b" for n in (3, 100, 50))
    assert [line.index("b") for line in html_text.visible_text(f"<table>{rows}</table>").split("\n")] == [103] * 3
    deep = html_text.visible_text("".join(f"<ul><li>{i}" for i in range(30)))
    assert deep.split("\n")[-1] == "  " * 29 + "- 29"


def test_visible_parts_of_hidden_text_are_kept():
    page = """a<div style="visibility:hidden">b<span style="visibility: visible">c</span>d</div>e<p style="display:none">f<b style="visibility:visible">g</b>"""
    assert html_text.visible_text(page) == "a\nc\ne"
    assert html_text.visible_text("a <!-- b > c") == "a" and html_text.visible_text("a > b <!-- c") == "a > b"


@pytest.mark.parametrize("piece", ["x <y ", "<div>", "<p><span><div>", "<b>x", "<ul><li>a", "<table><tr><td>a", "<a '"])
def test_broken_pages_take_time_in_proportion_to_their_length(piece):
    def seconds(size):
        start = time.process_time()
        html_text.visible_text(piece * (size // len(piece)))
        return time.process_time() - start

    seconds(10_000)
    assert seconds(400_000) < 3 * seconds(200_000) + 0.2
