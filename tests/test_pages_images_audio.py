"""Listing-page cards, image operators, WAV decoding and fetching on hand-made inputs."""

import http.client
import os
import struct
import sys
import time

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tagloom.operators import audio as AU
from tagloom.operators import images as IM
from tagloom.sources.web import fetch_urls, session_transport, stored_answers

# The recognizer and transport below are defined here, so ship them to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_orientation_table():
    img = np.array([[1, 2, 3], [4, 5, 6]], dtype=np.uint8)[:, :, None]
    want = {1: [[1, 2, 3], [4, 5, 6]], 2: [[3, 2, 1], [6, 5, 4]], 3: [[6, 5, 4], [3, 2, 1]],
            4: [[4, 5, 6], [1, 2, 3]], 5: [[1, 4], [2, 5], [3, 6]], 6: [[4, 1], [5, 2], [6, 3]],
            7: [[6, 3], [5, 2], [4, 1]], 8: [[3, 6], [2, 5], [1, 4]], None: [[1, 2, 3], [4, 5, 6]],
            0: [[1, 2, 3], [4, 5, 6]]}
    for o, rows in want.items():
        assert IM.orient(img, o)[:, :, 0].tolist() == rows


def test_geometry_helpers():
    assert IM.capped_size(640, 480) == (640, 480)
    assert IM.capped_size(1599, 1599) == (1599, 1599)
    assert IM.capped_size(1600, 1200) == (1600, 1200)
    assert IM.capped_size(3200, 2400) == (1600, 1200)
    assert IM.capped_size(1000, 3001) == (533, 1600)
    assert IM.capped_size(4000, 2) == (1600, 0)
    assert IM.square_box(100, 51) == (51, 25, 0)
    assert IM.square_box(533, 1600) == (533, 0, 534)
    assert IM.square_box(256, 256)[0] == 256 and 256 // 2 - 227 // 2 == 15


def brute_resize(img, ow, oh):
    h, w, c = img.shape
    out = np.zeros((oh, ow, c))
    for y in range(oh):
        sy = min(max((y + 0.5) * h / oh - 0.5, 0), h - 1)
        y0 = int(np.floor(sy))
        y1 = min(y0 + 1, h - 1)
        fy = sy - y0
        for x in range(ow):
            sx = min(max((x + 0.5) * w / ow - 0.5, 0), w - 1)
            x0 = int(np.floor(sx))
            x1 = min(x0 + 1, w - 1)
            fx = sx - x0
            top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
            bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
            out[y, x] = top * (1 - fy) + bottom * fy
    return out


@pytest.mark.parametrize("shape,size", [((7, 5, 3), (11, 13)), ((40, 30, 3), (9, 4)), ((3, 17, 1), (17, 3))])
def test_resize_matches_formula(shape, size):
    img = np.random.default_rng(1).integers(0, 256, size=shape, dtype=np.uint8)
    got = IM.resize(img, *size).astype(int)
    assert np.abs(got - np.rint(brute_resize(img.astype(float), *size))).max() <= 1


def test_prepare_gives_227_or_error():
    img = np.random.default_rng(2).integers(0, 256, size=(300, 500, 3), dtype=np.uint8)
    assert IM.prepare(img, 6).shape == (227, 227, 3)
    with pytest.raises(IM.ImageError):
        IM.prepare(np.zeros((2, 4000, 3), dtype=np.uint8), 1)
    with pytest.raises(IM.ImageError):
        IM.prepare(np.zeros((5, 5, 1), dtype=np.uint8), 1)


def photo_rows():
    rng = np.random.default_rng(3)
    rows = []
    for pid, (h, w, c, o) in enumerate([(8, 9, 3, 6), (10, 12, 3, None), (5, 5, 1, 2), (4, 4, 4, 3), (2, 3, 3, 8)]):
        data = rng.integers(0, 256, size=h * w * c, dtype=np.uint8).tobytes()
        rows.append((pid, o, (None, h, w, c, 16, data)))
    rows.append((10, 1, (None, 4, 4, 3, 16, b"\x00" * 5)))  # made-up buffer shorter than its size says
    rows.append((11, 1, None))
    return rows


PHOTO_SCHEMA = ("photo_id long, orientation int, image struct<origin:string, height:int, width:int, "
                "nChannels:int, mode:int, data:binary>")


def test_image_jobs_on_rows(spark):
    df = spark.createDataFrame(photo_rows(), PHOTO_SCHEMA)
    oriented = {r["photo_id"]: r for r in IM.orient_images(df).collect()}
    assert (oriented[0]["height"], oriented[0]["width"]) == (9, 8)
    assert oriented[10]["error"] is not None and oriented[11]["data"] is None
    bgr = {r["photo_id"]: r for r in IM.to_bgr(df).collect()}
    assert bgr[2]["has_error"] and bgr[3]["has_error"] and not bgr[0]["has_error"]
    twice = IM.to_bgr(IM.to_bgr(df).selectExpr(
        "photo_id", "cast(null as int) as orientation",
        "named_struct('origin', cast(null as string), 'height', height, 'width', width, 'nChannels', 3, "
        "'mode', 16, 'data', data) as image").where("data is not null"))
    original = {r[0]: bytes(r[2][5]) for r in photo_rows() if r[2] is not None}
    for r in twice.collect():
        assert bytes(r["data"]) == original[r["photo_id"]]
    prepared = {r["photo_id"]: r for r in IM.prepare_images(df).collect()}
    assert prepared[0]["height"] == 227 and len(prepared[0]["data"]) == 227 * 227 * 3
    assert prepared[2]["error"] and prepared[10]["error"] and prepared[11]["error"]
    crops = {r["photo_id"]: r for r in IM.center_crop(df).collect()}
    assert (crops[1]["side"], crops[1]["x0"], crops[1]["y0"]) == (10, 1, 0)
    geo = {r["photo_id"]: r for r in IM.geometry(df).collect()}
    assert geo[0]["cap_width"] == 8 and geo[0]["cap_height"] == 9 and geo[0]["valid"]
    assert not geo[2]["valid"] and geo[2]["side"] is None and not geo[11]["valid"]


def wav(channels=1, width=2, rate=8000, frames=10, cut=0, fmt_tag=1):
    data = bytes((i * 7) % 256 for i in range(frames * channels * width))
    fmt = struct.pack("<HHIIHH", fmt_tag, channels, rate, rate * channels * width, channels * width, width * 8)
    body = b"WAVE" + b"fmt " + struct.pack("<I", len(fmt)) + fmt + b"data" + struct.pack("<I", len(data)) + data
    out = b"RIFF" + struct.pack("<I", len(body)) + body
    return out[: len(out) - cut] if cut else out


def test_wav_parsing():
    ok = AU.parse_wav(wav(frames=80))
    assert (ok["sample_rate"], ok["channels"], ok["sample_width"], ok["n_frames"], ok["duration_ms"]) == (8000, 1, 2, 80, 10)
    stereo = AU.parse_wav(wav(channels=2, width=1, rate=16000, frames=33))
    assert stereo["n_frames"] == 33 and len(stereo["pcm"]) == 66
    for bad in [None, b"", b"<html>error</html>", wav(cut=3), wav(fmt_tag=3), b"RIFF\x04\x00\x00\x00WAVE"]:
        with pytest.raises(AU.WavError):
            AU.parse_wav(bad)


def make_recognizer():
    def recognize(clip):
        if clip["sample_rate"] == 16000:
            return "unclear", None
        if clip["sample_rate"] == 44100:
            raise TimeoutError("slow")
        return "ok", "turn on the light"
    return recognize


def test_transcribe_statuses(spark):
    clips = spark.createDataFrame([(1, wav()), (2, wav(rate=16000)), (3, wav(rate=44100)), (4, b"junk"), (5, None)],
                                  "clip_id long, content binary")
    got = {r["clip_id"]: (r["status"], r["transcript"]) for r in
           AU.transcribe(AU.decode_audio(clips), make_recognizer).collect()}
    assert got == {1: ("ok", "turn on the light"), 2: ("unclear", None), 3: ("request_error", None),
                   4: ("request_error", None), 5: ("request_error", None)}


def flaky_transport():
    calls = {}

    def get(url, timeout, headers):
        calls[url] = calls.get(url, 0) + 1
        if "down" in url:
            raise ConnectionError("no route")
        if "busy" in url and calls[url] == 1:
            return 503, b""
        return 200, url.encode()
    return get


def test_fetch_retries_and_errors(spark):
    df = spark.createDataFrame([("http://a/ok",), ("http://a/ok",), ("http://a/busy",), ("http://a/down",), (None,)],
                               "url string")
    got = {r["url"]: r for r in fetch_urls(df, "url", make_transport=flaky_transport, retries=2, backoff=0.0).collect()}
    assert set(got) == {"http://a/ok", "http://a/busy", "http://a/down"}
    assert got["http://a/busy"]["status"] == 200 and got["http://a/busy"]["attempts"] == 2
    assert got["http://a/down"]["status"] is None and got["http://a/down"]["attempts"] == 3
    assert bytes(got["http://a/ok"]["content"]) == b"http://a/ok"


def test_read_audio_and_label_files(spark, tmp_path):
    from tagloom.operators.audio import read_audio
    from tagloom.sources.tables import read_label_file
    (tmp_path / "a.wav").write_bytes(wav(frames=16))
    (tmp_path / "b.wav").write_bytes(b"<html>error page</html>")  # made-up error page saved as audio
    got = {os.path.basename(r["path"]): r for r in read_audio(spark, str(tmp_path)).collect()}
    assert got["a.wav"]["n_frames"] == 16 and got["a.wav"]["error"] is None
    assert got["b.wav"]["error"] is not None
    (tmp_path / "labels.txt").write_text(" a \r\n\r\nb\n")
    assert [tuple(r) for r in read_label_file(spark, str(tmp_path / "labels.txt")).collect()] == [
        (0, "a"), (1, ""), (2, "b")]


def test_cap_image_size_reports_a_zero_side_as_error(spark):
    rows = [(1, None, (None, 2, 4000, 3, 16, bytes(2 * 4000 * 3))), (2, None, (None, 3000, 1000, 3, 16, bytes(3000 * 1000 * 3)))]
    got = {r["photo_id"]: r for r in IM.cap_image_size(spark.createDataFrame(rows, PHOTO_SCHEMA)).collect()}
    assert got[1]["has_error"] and got[1]["data"] is None and (got[1]["new_width"], got[1]["new_height"]) == (1600, 0)
    assert not got[2]["has_error"] and (got[2]["new_width"], got[2]["new_height"]) == (533, 1600)
    assert len(got[2]["data"]) == 533 * 1600 * 3


def test_sessions_keep_one_connection_per_host_and_follow_redirects(monkeypatch):
    opened, asked = [], []

    class Answer:
        def __init__(self, status, body, location=None):
            self.status, self.body, self.location = status, body, location

        def read(self):
            return self.body

        def getheader(self, name):
            return self.location

    class Connection:  # stands in for the network
        def __init__(self, host, timeout):
            self.host, self.uses = host, 0
            opened.append(host)

        def request(self, method, target, headers):
            self.uses += 1
            if self.uses == 3:  # the server closed the connection meanwhile
                raise ConnectionResetError
            asked.append((self.host, target, headers["Agent"]))
            self.target = target

        def getresponse(self):
            return Answer(302, b"", "/new?a=1") if self.target == "/old" else Answer(200, self.target.encode())

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPConnection", Connection)
    get = session_transport()
    answers = [get(url, 1.0, {"Agent": "x"}) for url in ("http://a/old", "http://a/2", "http://b", "http://a/3")]
    assert answers == [(200, b"/new?a=1"), (200, b"/2"), (200, b"/"), (200, b"/3")]
    assert opened == ["a", "a", "b"] and len(asked) == 5


def test_a_host_is_asked_by_few_tasks_with_pauses(spark):
    def transport():
        name = str(time.monotonic_ns())
        return lambda url, timeout, headers: (200, f"{name} {time.monotonic()}".encode())

    urls = spark.range(60).select(F.concat(F.lit("http://"), F.when(F.col("id") % 3 > 0, "big").otherwise("small"), F.lit(".example/"), "id").alias("url"))
    rows = fetch_urls(urls, make_transport=transport, tasks_per_host=2, pause=0.02).collect()
    times = {}
    for r in rows:
        session, at = r.content.decode().split()
        times.setdefault((r.url.split("/")[2], session), []).append(float(at))
    assert len(rows) == 60 and sum(host == "big.example" for host, _ in times) <= 2
    assert all(b - a >= 0.019 for asked in times.values() for a, b in zip(sorted(asked), sorted(asked)[1:]))


def test_stored_answers_are_the_latest_per_url(spark):
    answers = spark.createDataFrame([("u", 503, b"busy", 1), ("u", 200, b"page", 2), ("other", 200, b"", 1)],
                                    "url string, status int, content binary, fetched_at int")
    urls = spark.createDataFrame([("u",), ("u",), ("missing",), (None,)], "url string")
    got = {r.url: (r.status, r.content and bytes(r.content), r.error, r.attempts) for r in stored_answers(urls, answers).collect()}
    assert got == {"u": (200, b"page", None, 2), "missing": (None, None, "no stored answer", 0)}
