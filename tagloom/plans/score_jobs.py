"""Jobs over stored image-model outputs and the models' label files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import format_percent as percent_text
from tagloom.functions.columns import round_probability as round_prob
from tagloom.functions.columns import top_value
from tagloom.operators import scores as SC
from tagloom.plans.common import output_dir, sub, tables, write_table


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each model's label file as indexed label rows."""
    (models,) = tables(spark, root, "model_labels")
    return SC.read_labels(models)


def label_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every probability of every stored output paired with its label."""
    scores, models = tables(spark, root, "image_scores", "model_labels")
    return SC.label_scores(scores.select("score_id", "model_version", "probs"), models)


def top_label(spark: SparkSession, root: str) -> DataFrame:
    """Index and value of the most probable label of every output (no label file needed)."""
    (scores,) = tables(spark, root, "image_scores")
    return SC.top_label(scores.select("score_id", "probs"))


def format_percent(spark: SparkSession, root: str) -> DataFrame:
    """The top probability of every output as percent text with two decimals."""
    (scores,) = tables(spark, root, "image_scores")
    return scores.select("score_id", percent_text(top_value(F.col("probs"))).alias("percent"))


def round_probability(spark: SparkSession, root: str) -> DataFrame:
    """Every stored probability rounded to eight decimals, ties to even."""
    (scores,) = tables(spark, root, "image_scores")
    exploded = scores.where(F.col("probs").isNotNull()).select("score_id", F.posexplode("probs").alias("label_idx", "p"))
    return exploded.select("score_id", F.col("label_idx").cast("int").alias("label_idx"),
                           round_prob(F.col("p")).alias("rounded"))


def image_label_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The named top label of every output with rounded probability and percent text."""
    scores, models = tables(spark, root, "image_scores", "model_labels")
    return SC.label_predictions(scores.select("score_id", "photo_id", "model_version", "probs"), models)


def prediction_confidence_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model version and predicted label, how confident the stored outputs are."""
    scores, models = tables(spark, root, "image_scores", "model_labels")
    return SC.confidence_report(scores.select("model_version", "probs"), models)


def tagger_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion table of stored predictions against human labels per model version."""
    scores, models = tables(spark, root, "image_scores", "model_labels")
    return SC.confusion(scores.select("model_version", "probs", "label"), models)


def default_model_version(spark: SparkSession, root: str) -> DataFrame:
    """The version each project scores with and its number of labels."""
    (models,) = tables(spark, root, "model_labels")
    return SC.default_versions(models)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of top prediction confidence per model version."""
    (scores,) = tables(spark, root, "image_scores")
    return SC.top_probability_quantiles(scores.select("model_version", "probs"))


def model_promotion(spark: SparkSession, root: str, out: str | None = None,
                    chosen: dict[str, str] | None = None) -> DataFrame:
    """Make the version that agrees best with people's labels each project's default, or the one
    that ``chosen`` names for it, and write the registry with the new flags."""
    scores, models = tables(spark, root, "image_scores", "model_labels")
    promoted = SC.promoted_versions(scores.select("model_version", "probs", "label"), models, chosen)
    path = sub(output_dir(spark, "model_promotion", out), "model_labels")
    write_table(promoted.select(*models.columns, "n_rated", "n_correct", "agreement"), path)
    return spark.read.parquet(path).select("project", "model_version", "n_rated", "n_correct", "agreement", "is_default")


def labelling_queue(spark: SparkSession, root: str) -> DataFrame:
    """Each project's unlabelled photos, those first of which its default model is least sure."""
    scores, models = tables(spark, root, "image_scores", "model_labels")
    return SC.labelling_queue(scores.drop("embedding"), models)
