"""Toxicity scores learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagloom.session import ship_package

WORD = re.compile(r"[^\W_]+")
FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
MEMORY = 100_000


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its first letters, which stand for its inflected forms."""
    parts = [word] + [word[:n] + "*" for n in PREFIXES if len(word) > n]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts]


def document_features(text: str | None) -> np.ndarray:
    return np.array(sorted({f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}), dtype=np.int32)


@dataclass
class ToxicityModel:
    """A logistic model over the presence of words: ``weights`` by hashed feature, and ``bias``."""

    weights: dict[int, float]
    bias: float
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1 that ``text`` is toxic, over all its words."""
        if len(self.seen) > MEMORY:
            self.seen.clear()
        telling: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            found = self.seen.get(word)
            if found is None:
                found = self.seen[word] = tuple(f for f in word_features(word) if f in self.weights)
            if found:
                telling.update(found)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(telling)), -50, 50))))

    def column(self, text: str) -> Column:
        model = ToxicityModel(self.weights, self.bias)

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

        return scores(F.col(text))


def telling_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], most: int, least_z: float) -> np.ndarray:
    """The features that toxic documents hold significantly more often than unlabelled ones."""
    in_toxic = np.bincount(np.concatenate(toxic), minlength=FEATURES)
    in_other = np.bincount(np.concatenate(unlabelled), minlength=FEATURES)
    a, b = len(toxic), len(unlabelled)
    share = (in_toxic + in_other) / (a + b)
    z = (in_toxic / a - in_other / b) / np.sqrt(share * (1 - share) * (1 / a + 1 / b) + 1e-12)
    z[in_toxic < 3] = 0
    top = np.argsort(-z, kind="stable")[:most]
    return top[z[top] > least_z]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200, rate: float = 0.1,
        penalty: float = 3e-4, most_features: int = 1000, least_z: float = 5.0) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic model with Adam.

    The risk on non-toxic text is that on unlabelled text less the share ``prior`` of toxic text
    in it. It cannot truly be negative; when the estimate is, the model has begun to fit the
    unlabelled documents one by one, and the step goes the other way.
    """
    if not toxic or not unlabelled:
        return ToxicityModel({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))) if prior < 0.5 else -1e-3)
    features = telling_features(toxic, unlabelled, most_features, least_z)
    place = np.full(FEATURES, -1)
    place[features] = np.arange(len(features))
    kept = [p[p >= 0] for p in (place[d] for d in toxic + unlabelled)]
    columns, rows = np.concatenate(kept), np.repeat(np.arange(len(kept)), [len(k) for k in kept])
    weights, n = np.zeros(len(features) + 1), len(toxic)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], len(kept)) + weights[-1]
        probability = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        slope = np.zeros(len(kept))
        if np.logaddexp(0, margin[n:]).mean() >= prior * np.logaddexp(0, margin[:n]).mean():
            slope[:n], slope[n:] = -prior / n, probability[n:] / len(unlabelled)
        else:
            slope[:n], slope[n:] = prior * probability[:n] / n, -probability[n:] / len(unlabelled)
        gradient = np.append(np.bincount(columns, slope[rows], len(features)) + penalty * weights[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(features.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   max_toxic: int = 4000, max_unlabelled: int = 8000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0/1) confirms as toxic, and from
    ``docs`` at large as unlabelled text.

    At most ``max_toxic`` and ``max_unlabelled`` documents are taken, in the order of their ids'
    hashes; only their features reach the driver. The share of toxic text is that among labels.
    Null labels and ids are skipped. Without confirmed toxic documents nothing is judged toxic.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(F.col(doc_id).alias("id"), "toxic").filter("id is not null and toxic is not null")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0

    def drawn(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return ids.distinct().orderBy(F.xxhash64("id"), "id").limit(most).withColumn("toxic", F.lit(toxic))

    everything = docs.select(F.col(doc_id).alias("id")).filter("id is not null")
    sample = drawn(labels.filter("toxic = 1").select("id"), max_toxic, True).unionByName(
        drawn(everything, max_unlabelled, False))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([document_features(t.as_py()).tobytes() for t in texts], pa.binary())

    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
            .select("toxic", features("text").alias("features")).collect())
    drawn_features = {t: [np.frombuffer(r.features, np.int32) for r in rows if r.toxic == t] for t in (True, False)}
    return fit(drawn_features[True], drawn_features[False], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``; null and empty texts get the score of a text without telling
    words. An input column named ``score`` is replaced."""
    ship_package(docs.sparkSession)
    return docs.withColumn("score", model.column(text))
