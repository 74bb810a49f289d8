"""Jobs over typed home-automation commands: intents, entities and action frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import entities as EN
from tagloom.operators import intents as IN
from tagloom.operators import responses as R
from tagloom.plans.common import output_dir, sub, tables, write_table


def classify_intents(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled commands and give every command with text its top intent."""
    (utt,) = tables(spark, root, "utterances")
    model = IN.train_intents(utt)
    return IN.classify_intents(model, utt, "utterance_id")


def command_intents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Interpret the unlabelled commands; the model and the predictions are stored."""
    (utt,) = tables(spark, root, "utterances")
    out = output_dir(spark, "command_intents", out)
    IN.train_intents(utt).save(sub(out, "model"))
    model = IN.IntentModel.load(spark, sub(out, "model"))
    unlabelled = utt.where(F.col("intent").isNull())
    write_table(IN.classify_intents(model, unlabelled, "utterance_id"), sub(out, "intents"))
    return spark.read.parquet(sub(out, "intents")).select("utterance_id", "intent", "log_score")


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    """Device, operation and room mentions in every command, longest match first."""
    utt, lexicon = tables(spark, root, "utterances", "lexicon")
    return EN.extract_entities(utt, lexicon, "utterance_id")


def utterance_entities_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and mentioning commands per entity type and value."""
    utt, lexicon = tables(spark, root, "utterances", "lexicon")
    ents = EN.extract_entities(utt, lexicon, "utterance_id")
    return ents.groupBy("entity_type", "value").agg(F.count("*").alias("n_mentions"),
                                                      F.count_distinct("utterance_id").alias("n_utterances"))


def command_frames(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Action frames (intent, device, room) of the unlabelled commands, written as a table."""
    utt, lexicon = tables(spark, root, "utterances", "lexicon")
    model = IN.train_intents(utt)
    todo = utt.where(F.col("intent").isNull() & F.col("text").isNotNull())
    intents = IN.classify_intents(model, todo, "utterance_id")
    ents = EN.extract_entities(todo, lexicon, "utterance_id", kinds=("device", "room"))
    slots = ents.groupBy("utterance_id").agg(
        F.min_by("value", F.when(F.col("entity_type") == "device", F.col("position"))).alias("device"),
        F.min_by("value", F.when(F.col("entity_type") == "room", F.col("position"))).alias("room"))
    frames = intents.join(slots, "utterance_id", "left").select("utterance_id", "intent", "device", "room")
    out = output_dir(spark, "command_frames", out)
    write_table(frames, sub(out, "frames"))
    return spark.read.parquet(sub(out, "frames"))


def intent_response_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the local intent model agrees with intents a hosted service returned."""
    responses, utt = tables(spark, root, "service_responses", "utterances")
    service = R.intent_rows(responses).where(F.col("intent").isNotNull() & F.col("text").isNotNull())
    model = IN.train_intents(utt)
    local = IN.classify_intents(model, service, "response_id")
    return (service.select("response_id", F.col("intent").alias("service_intent"))
            .join(local.select("response_id", F.col("intent").alias("local_intent")), "response_id")
            .groupBy("service_intent", "local_intent").agg(F.count("*").alias("n")))


def suspect_intent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled commands whose label disagrees with the intent model trained on the whole
    labelled log: candidates for relabelling."""
    (utt,) = tables(spark, root, "utterances")
    labelled = utt.where(F.col("intent").isNotNull() & F.col("text").isNotNull())
    predicted = IN.classify_intents(IN.train_intents(labelled), labelled, "utterance_id")
    return (labelled.select("utterance_id", "text", "intent")
            .join(predicted.select("utterance_id", F.col("intent").alias("predicted"), "log_score"), "utterance_id")
            .where(F.col("predicted") != F.col("intent")))
