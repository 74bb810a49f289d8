"""Image taggers trained on stored embeddings, per model version.

Fitted taggers of both methods are rows of one small table (model_version, method, label, weights,
intercept), which is joined to the rows of its version, so all versions are scored in one pass:

``centroid``: the weights are the mean training embedding per label (MLlib ``Summarizer``, combined
map-side); a label's score is its cosine similarity, and softmax over these gives probabilities.

``logistic``: multinomial logistic regression (MLlib), fitted for each version; a label's score is
its margin.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import valid_embedding
from tagloom.session import checkpoint_root, path_exists

DIM = 64
SOFTMAX_SCALE = 20.0


def labelled_examples(scores: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows with a label and a valid embedding: score_id, photo_id, model_version, label, emb."""
    return (scores.where(F.col("label").isNotNull() & valid_embedding(F.col("embedding"), dim))
            .select("score_id", "photo_id", "model_version", "label",
                    F.col("embedding").cast("array<double>").alias("emb")))


def held_out() -> Column:
    """Rows kept out of training: photo ids divisible by five (a fixed split, the same every run)."""
    return F.col("photo_id") % 5 == 0


def fit_centroids(train: DataFrame) -> DataFrame:
    """A tagger per version whose weights are the mean embedding of every training label."""
    mean = Summarizer.mean(array_to_vector(F.col("emb")))
    return (train.groupBy("model_version", "label").agg(mean.alias("c"))
            .select("model_version", F.lit("centroid").alias("method"), "label", vector_to_array("c").alias("weights"),
                    F.lit(0.0).alias("intercept")))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; 0 where a vector is all zeros."""
    return F.coalesce(F.try_divide(_dot(a, b), F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b))), F.lit(0.0))


def score_taggers(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows with ``model_version`` and ``emb`` scored by every tagger of their version.

    Adds ``method``, ``scores`` (array of (label, score), labels ascending), ``predicted`` (the
    label of greatest score, ties to the smaller label) and ``best`` (that score). Versions without
    taggers drop. A tagger is one small array, so the join ships the models, not the rows.
    """
    model = (models.groupBy("model_version", "method")
             .agg(F.array_sort(F.collect_list(F.struct("label", "weights", "intercept"))).alias("labels")))

    def score(m: Column) -> Column:
        emb = F.col("emb")
        return F.when(F.col("method") == "centroid", cosine(emb, m["weights"])).otherwise(
            _dot(emb, m["weights"]) + m["intercept"])

    scores = F.transform("labels", lambda m: F.struct(m["label"].alias("label"), score(m).alias("score")))
    scored = (rows.join(model, "model_version").withColumn("scores", scores).drop("labels")
              .withColumn("best", F.array_max("scores.score")))
    winners = F.filter("scores", lambda s: s["score"] == F.col("best"))
    return scored.withColumn("predicted", F.array_min(F.transform(winners, lambda s: s["label"])))


def tag_probabilities(scored: DataFrame, scale: float = SOFTMAX_SCALE) -> DataFrame:
    """One row per tag with softmax probabilities summing to 1 per row. Cosine similarities lie
    close together, so those of centroid taggers are multiplied by ``scale`` first."""
    factor = F.when(F.col("method") == "centroid", scale).otherwise(1.0)
    e = F.transform("scores", lambda s: F.struct(s["label"].alias("tag"),
                                                 F.exp((s["score"] - F.col("best")) * factor).alias("e")))
    total = F.aggregate(F.transform("es", lambda x: x["e"]), F.lit(0.0), lambda a, b: a + b)
    return (scored.withColumn("es", e).withColumn("total", total)
            .select("score_id", F.inline("es"), "total")
            .select("score_id", "tag", (F.col("e") / F.col("total")).alias("probability")))


# ---------------------------------------------------------------- stored models

RUN = ["model_version", "method", "trained_at"]


def time_stamp(at: datetime | None = None) -> str:
    return (at or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S%f")


def save_taggers(models: DataFrame, registry: str, run_at: datetime | None = None) -> str:
    """Add fitted taggers to the folder ``registry``; returns the run's ``trained_at`` stamp."""
    stamp = time_stamp(run_at)
    models.withColumn("trained_at", F.lit(stamp)).write.mode("append").parquet(os.path.join(registry, "models"))
    return stamp


def choose_taggers(choices: DataFrame, registry: str) -> None:
    """Make the taggers in ``choices`` (model_version, method, trained_at) their versions' defaults."""
    (choices.select(*RUN).distinct().withColumn("chosen_at", F.lit(time_stamp()))
     .write.mode("append").parquet(os.path.join(registry, "defaults")))


def load_taggers(spark: SparkSession, registry: str, method: str | None = None, trained_at: str | None = None) -> DataFrame:
    """One stored tagger per version: the newest of ``method``, or the one trained at
    ``trained_at``; if neither is named, the version's default (last chosen, else newest)."""
    models = spark.read.parquet(os.path.join(registry, "models"))
    if method is not None:
        models = models.where(F.col("method") == method)
    if trained_at is not None:
        models = models.where(F.col("trained_at") == trained_at)
    runs = models.select(*RUN).distinct().withColumn("chosen_at", F.lit(""))
    defaults = os.path.join(registry, "defaults")
    if method is None and trained_at is None and path_exists(spark, defaults):
        runs = runs.unionByName(spark.read.parquet(defaults))
    used = runs.groupBy("model_version").agg(
        F.max_by(F.struct("method", "trained_at"), F.struct("chosen_at", "trained_at", "method")).alias("run"))
    return models.join(used.select("model_version", "run.*"), RUN, "left_semi").drop("trained_at")


# ---------------------------------------------------------------- logistic regression

def fit_logistic(train: DataFrame, max_iter: int = 50, reg: float = 1e-3, parallelism: int = 4) -> DataFrame:
    """A multinomial logistic tagger per version, ``parallelism`` versions being fitted at a time.

    Each fit is a distributed MLlib job over its version's examples, which are read from a checkpoint.
    Only the label lists and the fitted weights are on the driver.
    """
    checkpoint_root(train.sparkSession)
    data = train.select("model_version", "label", array_to_vector("emb").alias("features")).checkpoint()
    labels = {r["model_version"]: r["labels"] for r in data.groupBy("model_version")
              .agg(F.array_sort(F.collect_set("label")).alias("labels")).collect()}

    def fit(version: str) -> list[tuple]:
        index = (F.array_position(F.lit(labels[version]), F.col("label")) - 1).cast("double")
        lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", maxIter=max_iter, regParam=reg)
        model = lr.fit(data.where(F.col("model_version") == version).select("features", index.alias("y")))
        # The intercept of a version's only label is infinite; any finite one gives it probability 1.
        intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=0.0)
        return [(version, "logistic", *row) for row in zip(
            labels[version], model.coefficientMatrix.toArray().tolist(), intercepts.tolist(), strict=True)]

    with ThreadPool(parallelism) as pool:
        fitted = [row for rows in pool.map(fit, sorted(labels)) for row in rows]
    return train.sparkSession.createDataFrame(
        fitted, "model_version string, method string, label string, weights array<double>, intercept double")


# ---------------------------------------------------------------- several tags per example

def fit_multi_tag(train: DataFrame, features_col: str = "features", tags_col: str = "tags",
                  max_iter: int = 50, reg: float = 1e-2, parallelism: int = 4) -> dict[str, LogisticRegressionModel]:
    """One binary logistic regression per tag (yes when the example carries it).

    The tag list is read from the data (a project's tags: a short list); each model is an
    ordinary distributed MLlib fit over all examples, ``parallelism`` of them at a time.
    """
    tags = [r[0] for r in train.select(F.explode(tags_col)).distinct().orderBy(1).collect()]
    data = train.select(array_to_vector(F.col(features_col).cast("array<double>")).alias("features"), tags_col)

    def fit(tag: str) -> LogisticRegressionModel:
        labelled = data.select("features", F.array_contains(tags_col, tag).cast("double").alias("y"))
        return LogisticRegression(featuresCol="features", labelCol="y", family="binomial", maxIter=max_iter,
                                  regParam=reg).fit(labelled)

    with ThreadPool(parallelism) as pool:
        return dict(zip(tags, pool.map(fit, tags), strict=True))


def predict_multi_tag(models: dict[str, LogisticRegressionModel], rows: DataFrame, id_col: str,
                      features_col: str = "features") -> DataFrame:
    """(id, tag, probability) for every row and tag: each tag's own yes-probability. The rows pass
    through all models in one go."""
    scored = rows.select(id_col, array_to_vector(F.col(features_col).cast("array<double>")).alias("features"))
    chances = []
    for i, (tag, model) in enumerate(models.items()):
        only = model.copy().setProbabilityCol(f"chance_{i}").setRawPredictionCol("").setPredictionCol("")
        scored = only.transform(scored)
        chances.append(F.struct(F.lit(tag).alias("tag"), vector_to_array(f"chance_{i}")[1].alias("probability")))
    return scored.select(id_col, F.inline(F.array(*chances)))
