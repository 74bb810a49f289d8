"""Sentiment learned from star-rated reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import sentiment_label
from tagloom.functions.text import clean_language, normalized, words


def _with_words(docs: DataFrame) -> DataFrame:
    """Adds the distinct words, each marked with its language: a word may be kind in one and
    harsh in another."""
    language = F.coalesce(clean_language(F.col("language")), F.lit(""))
    marked = F.transform(F.array_distinct(words(normalized(F.col("text")))), lambda w: F.concat(language, F.lit(":"), w))
    return docs.withColumn("words", marked)


def rated(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a clear rating, as ``positive`` 1 (4 stars or more) or 0 (2 or less)."""
    clear = F.col("text").isNotNull() & ((F.col("stars") >= 4) | (F.col("stars") <= 2))
    return reviews.where(clear).withColumn("positive", (F.col("stars") >= 4).cast("double"))


def train_sentiment(examples: DataFrame, features: int = 1 << 16, penalty: float = 0.01) -> PipelineModel:
    """A saveable logistic model of ``positive`` over the words of ``text`` in its ``language``."""
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=features, binary=True)
    model = LogisticRegression(featuresCol="counts", labelCol="positive", regParam=penalty, maxIter=50)
    return Pipeline(stages=[counted, model]).fit(_with_words(examples).select("words", "positive"))


def score_sentiment(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``docs`` with non-null text, plus ``score`` (probability of positive) and ``sentiment``."""
    scored = model.transform(_with_words(docs.where(F.col("text").isNotNull())))
    score = vector_to_array("probability")[1]
    return scored.select(*docs.columns, score.alias("score")).withColumn("sentiment", sentiment_label(F.col("score")))
