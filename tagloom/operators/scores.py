"""Operators over stored model outputs: label files, top labels, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.columns import (format_percent, label_lines, round_probability, top_index, top_value,
                                       valid_probs)


def read_labels(models: DataFrame) -> DataFrame:
    """One row per label line of each model's label file: model_version, label_idx, label."""
    return models.select("model_version", F.posexplode(label_lines(F.col("label_file"))).alias("label_idx", "label")) \
        .select("model_version", F.col("label_idx").cast("int").alias("label_idx"), "label")


def label_lists(models: DataFrame) -> DataFrame:
    """model_version with its label list (index = probability position)."""
    return models.select("model_version", label_lines(F.col("label_file")).alias("labels"))


def label_scores(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Each probability paired with the label at its index (null past the end of the file)."""
    joined = scores.where(F.col("probs").isNotNull()).join(label_lists(models), "model_version", "inner")
    exploded = joined.select("score_id", "labels", F.posexplode("probs").alias("label_idx", "p"))
    return exploded.select("score_id", F.col("label_idx").cast("int").alias("label_idx"),
                           F.try_element_at("labels", F.col("label_idx") + 1).alias("label"),
                           round_probability(F.col("p")).alias("probability"))


def top_label(scores: DataFrame) -> DataFrame:
    """Index of the largest probability (lowest index on ties) and its value."""
    return scores.select("score_id", top_index(F.col("probs")).alias("label_idx"),
                         top_value(F.col("probs")).alias("top_probability"))


def label_predictions(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Named top label with rounded probability and percent text; nulls when the output does
    not fit the model's label file."""
    joined = scores.join(label_lists(models), "model_version", "left")
    usable = valid_probs(F.col("probs")) & F.col("labels").isNotNull() & (F.size("probs") == F.size("labels"))
    idx = F.when(usable, top_index(F.col("probs")))
    prob = F.when(usable, round_probability(top_value(F.col("probs"))))
    return joined.select("score_id", "photo_id", "model_version", idx.alias("label_idx"),
                         F.when(usable, F.element_at("labels", idx + 1)).alias("label"),
                         prob.alias("probability"), format_percent(prob).alias("percent"))


def confidence_report(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Per version and predicted label: rows, mean top probability and rows below one half.

    Rows whose output does not fit the label file are counted under a null label."""
    joined = scores.join(label_lists(models), "model_version", "left")
    usable = valid_probs(F.col("probs")) & F.col("labels").isNotNull() & (F.size("probs") == F.size("labels"))
    rows = joined.select("model_version", usable.alias("usable"),
                         F.when(usable, F.element_at("labels", top_index(F.col("probs")) + 1)).alias("label"),
                         F.when(usable, top_value(F.col("probs"))).alias("top"))
    agg = rows.groupBy("model_version", "usable", "label").agg(
        F.count("*").alias("n"), F.avg("top").alias("mean_top"),
        F.count(F.when(F.col("top") < 0.5, 1)).alias("n_below_half"))
    return agg.select("model_version", "label", "n",
                      F.when(F.col("usable"), F.col("mean_top")).alias("mean_top"),
                      F.when(F.col("usable"), F.col("n_below_half")).alias("n_below_half"))


def confusion(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Per version, human label and predicted label: the number of labelled, usable outputs."""
    joined = scores.where(F.col("label").isNotNull()).join(label_lists(models), "model_version", "inner")
    usable = valid_probs(F.col("probs")) & (F.size("probs") == F.size("labels"))
    rows = joined.where(usable).select("model_version", "label",
                                       F.element_at("labels", top_index(F.col("probs")) + 1).alias("predicted"))
    return rows.groupBy("model_version", "label", "predicted").agg(F.count("*").alias("n"))


def default_versions(models: DataFrame) -> DataFrame:
    """Per project the version it scores with and its number of labels."""
    w = Window.partitionBy("project").orderBy(F.col("is_default").desc(), F.col("trained_at").desc(),
                                              F.col("model_version").desc())
    best = models.withColumn("r", F.row_number().over(w)).where("r = 1")
    return best.select("project", "model_version", F.size(label_lines(F.col("label_file"))).cast("int").alias("n_labels"))


def top_probability_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per version, approximate 0.5/0.9/0.99 quantiles of the top probability.

    ``percentile_approx`` keeps a mergeable sketch per version (combined map-side) and returns
    values whose rank error is at most ``n / accuracy``.
    """
    tops = scores.where(valid_probs(F.col("probs"))).select("model_version", top_value(F.col("probs")).alias("top"))
    q = F.percentile_approx("top", [0.5, 0.9, 0.99], accuracy)
    return (tops.groupBy("model_version").agg(F.count("*").alias("n"), q.alias("q"))
            .select("model_version", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def fits_labels(probs: Column, labels: Column) -> Column:
    """Whether a model output holds one usable probability per line of its label file."""
    return F.coalesce(valid_probs(probs) & (F.size(probs) == F.size(labels)), F.lit(False))


def promoted_versions(scores: DataFrame, models: DataFrame, chosen: dict[str, str] | None = None) -> DataFrame:
    """The model registry with each version's agreement with people's labels, and as each project's
    default the version that agrees best (then the latest trained). ``chosen`` names a project's
    default instead. The result depends on no earlier default."""
    rated = (scores.where(F.col("label").isNotNull()).join(label_lists(models), "model_version")
             .where(fits_labels(F.col("probs"), F.col("labels"))))
    correct = F.element_at("labels", top_index(F.col("probs")) + 1) == F.col("label")
    counts = rated.groupBy("model_version").agg(F.count("*").alias("n_rated"), F.count_if(correct).alias("n_correct"))
    table = (models.join(counts, "model_version", "left").fillna(0, ["n_rated", "n_correct"])
             .withColumn("agreement", F.try_divide("n_correct", "n_rated")))
    wanted = F.lit(False)
    for project, version in (chosen or {}).items():
        wanted = wanted | ((F.col("project") == project) & (F.col("model_version") == version))
    best = Window.partitionBy("project").orderBy(wanted.desc(), F.col("agreement").desc_nulls_last(),
                                                 F.col("trained_at").desc(), F.col("model_version").desc())
    return table.withColumn("is_default", F.row_number().over(best) == 1)


def labelling_queue(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Each project's photos without a confirmed label, ranked by how little separates the two
    most probable labels of its default model.

    Ranks of a project of any size are counted in ranges of the margin: rows are ordered within
    ranges by many tasks, and the ranges' sizes are added up.
    """
    default = default_versions(models).select("project", "model_version").join(label_lists(models), "model_version")
    latest = (scores.join(default, "model_version").where(fits_labels(F.col("probs"), F.col("labels")))
              .groupBy("project", "photo_id")
              .agg(F.max_by(F.struct("probs", "labels"), F.struct("scored_at", "score_id")).alias("s")))
    labelled = (scores.where(F.col("label").isNotNull()).join(models.select("model_version", "project"), "model_version")
                .select("project", "photo_id").distinct())
    ordered = F.array_sort(F.transform("s.probs", lambda p, i: F.struct((-p.cast("double")).alias("p"), i.alias("i"))))
    first, second = F.col("o")[0], F.col("o")[1]
    open_photos = (latest.where(F.size("s.labels") >= 2).join(labelled, ["project", "photo_id"], "left_anti")
                   .withColumn("o", ordered)
                   .select("project", "photo_id", F.col("s.labels")[first["i"]].alias("first_label"),
                           F.col("s.labels")[second["i"]].alias("second_label"), (second["p"] - first["p"]).alias("margin"))
                   .withColumn("range", F.floor(F.col("margin") * 1000)))
    before = Window.partitionBy("project").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (open_photos.groupBy("project", "range").agg(F.count("*").alias("n"))
             .select("project", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("project", "range").orderBy("margin", "photo_id")
    return (open_photos.withColumn("place", F.row_number().over(within)).join(sizes, ["project", "range"])
            .select("project", "photo_id", (F.col("ahead") + F.col("place")).alias("rank"), "first_label", "second_label",
                    "margin"))
