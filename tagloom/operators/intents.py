"""Intent classification of typed commands: multinomial naive Bayes with add-one smoothing.

For class c, utterance words w (with repetition) and training vocabulary V:

    log_score(c) = log(n_c / N) + sum_{w in V} log((count(w, c) + 1) / (words(c) + |V|))

which splits into a per-class constant, ``m * log(words(c) + |V|)`` for the ``m`` known words,
and a sparse sum of ``log(count(w, c) + 1)`` over pairs seen in training. The model is the
small class header (one entry per intent, kept on the driver like any fitted MLlib model) and
a distributed word table: word -> log(count + 1) per class, in header order. No stop words
are removed: "on" and "off" are what tell the two switching intents apart.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.text import normalized, words


@dataclass
class IntentModel:
    classes: list[str]          # intent names, ascending
    log_prior: list[float]      # log(n_c / N)
    log_denominator: list[float]  # log(words(c) + |V|)
    word_table: DataFrame       # word string, weights array<double> (log(count + 1) per class)

    def save(self, path: str) -> None:
        self.word_table.write.mode("overwrite").parquet(os.path.join(path, "words"))
        header = {"classes": self.classes, "log_prior": self.log_prior, "log_denominator": self.log_denominator}
        spark = self.word_table.sparkSession
        spark.createDataFrame([(json.dumps(header),)], "header string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(path, "header"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IntentModel":
        header = json.loads(spark.read.text(os.path.join(path, "header")).first()[0])
        table = spark.read.parquet(os.path.join(path, "words"))
        return IntentModel(header["classes"], header["log_prior"], header["log_denominator"], table)


def utterance_words(df: DataFrame, text_col: str = "text") -> Column:
    return words(normalized(F.col(text_col)))


def train_intents(examples: DataFrame, text_col: str = "text", label_col: str = "intent") -> IntentModel:
    """Fit on rows with non-null label and text. Only the per-class header reaches the driver."""
    rows = examples.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(label_col).alias("intent"), utterance_words(examples, text_col).alias("ws"))
    tokens = rows.select("intent", F.explode("ws").alias("word"))
    counts = tokens.groupBy("word", "intent").agg(F.count("*").alias("n"))
    per_class = rows.groupBy("intent").agg(F.count("*").alias("n_c"), F.sum(F.size("ws")).alias("words_c"))
    v = counts.select("word").distinct().count()
    stats = sorted(per_class.collect(), key=lambda r: r["intent"])
    classes = [r["intent"] for r in stats]
    total = sum(r["n_c"] for r in stats)
    log_prior = [math.log(r["n_c"] / total) for r in stats]
    log_den = [math.log((r["words_c"] or 0) + v) if (r["words_c"] or 0) + v > 0 else 0.0 for r in stats]
    # Dense per-word weights in class order; absent pairs weigh log(1) = 0.
    weights = F.transform(F.array(*[F.lit(c) for c in classes]),
                          lambda c: F.log(F.coalesce(F.element_at(F.col("m"), c), F.lit(0)) + 1.0))
    table = (counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("intent", "n"))).alias("m"))
             .select("word", weights.alias("weights")))
    return IntentModel(classes, log_prior, log_den, table)


def classify_intents(model: IntentModel, df: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``id_col``, ``intent`` and ``log_score`` for every row with non-null text.

    Ties go to the smallest intent name (classes are in ascending order and the first maximum
    wins); rows without a known word get the largest prior.
    """
    n = len(model.classes)
    docs = df.where(F.col(text_col).isNotNull()).select(id_col, utterance_words(df, text_col).alias("ws"))
    toks = docs.select(id_col, F.explode("ws").alias("word"))
    zeros = F.array(*[F.lit(0.0) for _ in range(n)])
    known = (toks.join(model.word_table, "word", "inner").groupBy(id_col)
             .agg(F.count("*").alias("m"),
                  F.aggregate(F.collect_list("weights"), zeros,
                              lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)).alias("sparse")))
    scored = docs.select(id_col).join(known, id_col, "left")
    prior = F.array(*[F.lit(x) for x in model.log_prior])
    den = F.array(*[F.lit(x) for x in model.log_denominator])
    m = F.coalesce(F.col("m"), F.lit(0)).cast("double")
    sparse = F.coalesce(F.col("sparse"), zeros)
    scores = F.transform(F.sequence(F.lit(1), F.lit(n)),
                         lambda i: F.element_at(prior, i) - m * F.element_at(den, i) + F.element_at(sparse, i))
    names = F.array(*[F.lit(c) for c in model.classes])
    out = scored.select(id_col, scores.alias("scores"))
    best = F.array_position(F.col("scores"), F.array_max("scores"))
    return out.select(id_col, F.element_at(names, best.cast("int")).alias("intent"),
                      F.array_max("scores").alias("log_score"))
