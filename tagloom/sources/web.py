"""Fetching URLs from executors: status, bytes and error per distinct URL.

URLs are scheduled by host. Each partition opens one transport (``make_transport()``, by default a
session that keeps its connections open) and fetches its URLs host by host, with a pause between
requests to the same host, a per-request timeout and a bounded number of retries with exponential
backoff for connection errors, 429 and 5xx answers. Failures become columns, never task
failures, so a retried task recomputes the same rows; store the result once and decode from
the stored table rather than fetching again. ``stored_answers`` gives the same rows from answers
stored earlier.
"""

from __future__ import annotations

import http.client
import time
from typing import Callable, Iterator
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status int, content binary, error string, attempts int"
RETRY_STATUS = {429, 500, 502, 503, 504}

Transport = Callable[[str, float, dict], tuple[int, bytes]]


def session_transport(redirects: int = 5) -> Transport:
    """HTTP(S) GETs over one open connection per host; redirects are followed. A connection that the
    server has closed meanwhile is opened again."""
    connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def ask(url: str, timeout: float, headers: dict) -> http.client.HTTPResponse:
        parts = urlsplit(url)
        kind = {"http": http.client.HTTPConnection, "https": http.client.HTTPSConnection}[parts.scheme]
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        for last in (False, True):
            reused = (parts.scheme, parts.netloc) in connections
            if not reused:
                connections[parts.scheme, parts.netloc] = kind(parts.netloc, timeout=timeout)
            connection = connections[parts.scheme, parts.netloc]
            try:
                connection.request("GET", target, headers=headers)
                return connection.getresponse()
            except (http.client.HTTPException, OSError):
                connection.close()
                del connections[parts.scheme, parts.netloc]
                if last or not reused:
                    raise
        raise AssertionError

    def get(url: str, timeout: float, headers: dict) -> tuple[int, bytes]:
        for _ in range(redirects + 1):
            answer = ask(url, timeout, headers)
            body = answer.read()
            if answer.status not in (301, 302, 303, 307, 308) or not answer.getheader("Location"):
                return answer.status, body
            url = urljoin(url, answer.getheader("Location"))
        raise ValueError("too many redirects")

    return get


def fetch_one(get: Transport, url: str, timeout: float, retries: int, backoff: float,
              headers: dict) -> tuple[int | None, bytes | None, str | None, int]:
    attempts = 0
    while True:
        attempts += 1
        try:
            status, body = get(url, timeout, headers)
            if status in RETRY_STATUS and attempts <= retries:
                time.sleep(backoff * 2 ** (attempts - 1))
                continue
            return status, body, None, attempts
        except Exception as e:  # network errors of any transport become an error column
            if attempts <= retries:
                time.sleep(backoff * 2 ** (attempts - 1))
                continue
            return None, None, f"{type(e).__name__}: {e}", attempts


def host_of(url: str) -> Column:
    return F.lower(F.regexp_extract(url, "^[^:/?#]+://([^/?#]*)", 1))


def fetch_urls(df: DataFrame, url_col: str = "url", make_transport: Callable[[], Transport] = session_transport,
               timeout: float = 10.0, retries: int = 2, backoff: float = 0.5, headers: dict | None = None,
               partitions: int | None = None, tasks_per_host: int | None = None, pause: float = 0.0,
               group_bytes: int = 16 << 20) -> DataFrame:
    """GET every distinct non-null URL of ``url_col`` once: url, status, content, error, attempts.

    URLs are dealt over ``partitions`` tasks (by default as many as the session's shuffles have), a
    host's to at most ``tasks_per_host`` of them: four by default, or all if the caller names
    ``partitions`` and no pause. Each waits ``pause`` seconds between two requests to one
    host, so no host gets more than ``tasks_per_host / pause`` requests a second. Answers are passed on
    whenever ``group_bytes`` of them have come together.
    """
    headers = dict(headers or {})
    schema = pa.schema([("url", pa.string()), ("status", pa.int32()), ("content", pa.binary()),
                        ("error", pa.string()), ("attempts", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, asked = make_transport(), {}
        for batch in batches:
            rows, held = [], 0
            for url, host in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if pause and host in asked:
                    time.sleep(max(0.0, asked[host] + pause - time.monotonic()))
                asked[host] = time.monotonic()
                status, body, error, attempts = fetch_one(get, url, timeout, retries, backoff, headers)
                rows.append({"url": url, "status": status, "content": body, "error": error, "attempts": attempts})
                held += len(body or b"")
                if held >= group_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    urls = df.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct().withColumn("host", host_of("url"))
    spread = tasks_per_host is None and partitions is not None and not pause
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["url"] if spread else ["host", F.pmod(F.xxhash64("url"), F.lit(tasks_per_host or 4))]
    return urls.repartition(partitions, *key).sortWithinPartitions("host").mapInArrow(run, FETCH_SCHEMA)


def stored_answers(df: DataFrame, answers: DataFrame, url_col: str = "url") -> DataFrame:
    """What ``fetch_urls`` returns, taken from ``answers`` (url, status, content, fetched_at) stored earlier:
    per distinct non-null URL the latest one, or the error that there is none."""
    urls = df.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    latest = F.max_by(F.struct("status", "content"), F.struct("fetched_at", "status"))
    found = answers.join(urls, "url", "left_semi").groupBy("url").agg(latest.alias("a"), F.count("*").cast("int").alias("n"))
    return urls.join(found, "url", "left").select(
        "url", F.col("a.status").cast("int").alias("status"), F.col("a.content").cast("binary").alias("content"),
        F.when(F.col("n").isNull(), "no stored answer").alias("error"), F.coalesce("n", F.lit(0)).alias("attempts"))
