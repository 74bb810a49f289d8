"""Stored text- and intent-service responses: declared body schemas, parsing and flattening.

Bodies are parsed with ``from_json`` against one declared schema per shape; a body counts as
usable only when the response is a 200 and the body is a single JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import sentiment_label

ERRORS = "errors array<struct<id: string, message: string>>"
BODY_SCHEMAS = {
    "keyPhrases": f"documents array<struct<id: string, keyPhrases: array<string>>>, {ERRORS}",
    "sentiment": f"documents array<struct<id: string, score: double>>, {ERRORS}",
    "intent": "query string, topScoringIntent struct<intent: string, score: double>",
}


def is_json_object(body: Column) -> Column:
    """Whether ``body`` is exactly one JSON object; repeated keys and white space around it are fine."""
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    return F.coalesce(body.rlike(r"^\s*\{") & body.rlike(r"\}\s*\z") & (F.size(alone) == 1)
                      & F.get(alone, F.lit(0)).isNotNull(), F.lit(False))


def usable(responses: DataFrame) -> DataFrame:
    """Adds ``ok``: status 200 and a body that parses as one JSON object."""
    return responses.withColumn("ok", F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object(F.col("body")))


def parsed(responses: DataFrame, service: str) -> DataFrame:
    """Usable responses of one service with the body parsed as ``b``."""
    r = usable(responses.where(F.col("service") == service)).where("ok")
    return r.withColumn("b", F.from_json("body", BODY_SCHEMAS[service]))


def key_phrase_rows(responses: DataFrame) -> DataFrame:
    """One row per (response, document item, phrase index)."""
    docs = parsed(responses, "keyPhrases").select("response_id", F.posexplode("b.documents").alias("item", "d"))
    return docs.select("response_id", F.col("item").cast("int").alias("item"),
                       F.posexplode("d.keyPhrases").alias("phrase_idx", "phrase"), F.col("d.id").alias("doc_id")) \
        .select("response_id", "item", F.col("phrase_idx").cast("int").alias("phrase_idx"), "doc_id", "phrase")


def sentiment_rows(responses: DataFrame) -> DataFrame:
    """One row per document element of usable sentiment responses, with its label."""
    docs = parsed(responses, "sentiment").select("response_id", F.posexplode("b.documents").alias("item", "d"))
    return docs.select("response_id", F.col("item").cast("int").alias("item"), F.col("d.id").alias("doc_id"),
                       F.col("d.score").alias("score"), sentiment_label(F.col("d.score")).alias("sentiment"))


def intent_rows(responses: DataFrame) -> DataFrame:
    """Usable intent responses with the service's top intent and the text it was given."""
    r = parsed(responses, "intent")
    return r.select("response_id", F.coalesce("b.query", "request_key").alias("text"),
                    F.col("b.topScoringIntent.intent").alias("intent"),
                    F.col("b.topScoringIntent.score").alias("score"))


FLAT = ["response_id", "service", "kind", "item", "doc_id", "n_phrases", "score", "intent", "message"]


ITEM = ("array<struct<kind:string,item:int,doc_id:string,n_phrases:int,score:double,intent:string,message:string>>")


def _items(kind: str, elements: Column, **fields: str) -> Column:
    """Elements of a parsed list as result items: ``fields`` names the element's field per column."""
    def item(e: Column, i: Column) -> Column:
        values = {c: e[f] for c, f in fields.items()}
        if "n_phrases" in values:
            values["n_phrases"] = F.size(values["n_phrases"])
        columns = ("doc_id", "n_phrases", "score", "intent", "message")
        return F.struct(F.lit(kind).alias("kind"), i.alias("item"), *[values.get(c, F.lit(None)).alias(c) for c in columns])

    return F.coalesce(F.transform(elements, item).cast(ITEM), F.array().cast(ITEM))


def ingest(responses: DataFrame) -> DataFrame:
    """Typed rows of all usable responses and, with null items, the others to set aside.

    ``shape`` is ``keyPhrases``, ``sentiment``, ``intent`` or ``quarantine`` (non-200, unparsable
    or of an unknown service, with status and body). Each body is parsed once.
    """
    r = usable(responses)
    shape = F.when(F.col("ok") & F.col("service").isin(*BODY_SCHEMAS), F.col("service")).otherwise("quarantine")
    r = r.withColumn("shape", shape)
    for service, schema in BODY_SCHEMAS.items():
        r = r.withColumn(f"{service}_body", F.when(F.col("shape") == service, F.from_json("body", schema)))
    errors = {"doc_id": "id", "message": "message"}
    top = F.col("intent_body.topScoringIntent")
    items = (F.when(F.col("shape") == "keyPhrases", F.concat(
        _items("document", F.col("keyPhrases_body.documents"), doc_id="id", n_phrases="keyPhrases"),
        _items("error", F.col("keyPhrases_body.errors"), **errors)))
        .when(F.col("shape") == "sentiment", F.concat(
            _items("document", F.col("sentiment_body.documents"), doc_id="id", score="score"),
            _items("error", F.col("sentiment_body.errors"), **errors)))
        .when(F.col("shape") == "intent", _items("intent", F.array(top), score="score", intent="intent"))
        .otherwise(F.array(F.lit(None)).cast(ITEM)))
    aside = [F.when(F.col("shape") == "quarantine", F.col(c)).alias(c) for c in ("status", "received_at", "body")]
    return (r.select("response_id", "service", "shape", *aside, F.explode(items).alias("i"))
            .select("response_id", "service", "i.*", "status", "received_at", "body", "shape"))


def unpack_responses(df: DataFrame, json_col: str, shape: str) -> DataFrame:
    """Flatten stored JSON bodies of one shape: ``keyPhrases`` gives (item, phrase_idx, doc_id,
    phrase), ``sentiment`` gives (item, doc_id, score), ``intent`` gives (intent, score).
    Bodies that do not parse as a JSON object give no rows; other columns are kept."""
    keep = [c for c in df.columns if c != json_col]
    parsed = df.where(is_json_object(F.col(json_col))).withColumn("b", F.from_json(json_col, BODY_SCHEMAS[shape]))
    if shape == "intent":
        return parsed.select(*keep, F.col("b.topScoringIntent.intent").alias("intent"),
                             F.col("b.topScoringIntent.score").alias("score"))
    docs = parsed.select(*keep, F.posexplode("b.documents").alias("item", "d"))
    if shape == "sentiment":
        return docs.select(*keep, F.col("item").cast("int").alias("item"), F.col("d.id").alias("doc_id"),
                           F.col("d.score").alias("score"))
    return (docs.select(*keep, F.col("item").cast("int").alias("item"), F.col("d.id").alias("doc_id"),
                        F.posexplode("d.keyPhrases").alias("phrase_idx", "phrase"))
            .withColumn("phrase_idx", F.col("phrase_idx").cast("int")))
