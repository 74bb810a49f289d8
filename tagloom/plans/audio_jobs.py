"""Jobs over recorded command audio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import audio as AU
from tagloom.operators import intents as IN
from tagloom.plans.common import tables


def decode_audio(spark: SparkSession, root: str) -> DataFrame:
    """Format fields, frames, duration and PCM of every stored WAV clip, or its error."""
    (clips,) = tables(spark, root, "audio_clips")
    return AU.decode_audio(clips)


def audio_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per device: clips, decodable clips, their total duration and recognizer-ready clips."""
    (clips,) = tables(spark, root, "audio_clips")
    return AU.inventory(AU.decode_audio(clips, with_pcm=False), clips)


def stored_recognizer(spark: SparkSession, root: str):
    """The recognizer of the stored phrases (a short list, one per pitch)."""
    (phrases,) = tables(spark, root, "recognizer_phrases")
    return AU.pitch_recognizer({r.pitch_hz: r.phrase for r in phrases.collect()})


def transcribe(spark: SparkSession, root: str, make_recognizer=None) -> DataFrame:
    """Transcript and status of every stored clip, by the caller's recognizer or the stored one."""
    (clips,) = tables(spark, root, "audio_clips")
    return AU.transcribe(AU.decode_audio(clips), make_recognizer or stored_recognizer(spark, root))


def speech_to_intent(spark: SparkSession, root: str, make_recognizer=None) -> DataFrame:
    """The intent of every spoken command, by a model trained on the labelled typed ones."""
    clips, commands = tables(spark, root, "audio_clips", "utterances")
    return AU.speech_to_intent(clips, make_recognizer or stored_recognizer(spark, root), IN.train_intents(commands))
