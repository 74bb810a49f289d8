"""Recorded command audio: WAV decoding, batch transcription and speech-to-intent.

Clips are decoded inside ``mapInArrow`` by walking the RIFF chunks of each file; only the
format fields and the whole frames' PCM bytes come back. Transcription calls a recognizer
built once per partition by the caller's ``make_recognizer()``; failures become a status and
an error column instead of failing the job, so a retried task simply recomputes its rows.
"""

from __future__ import annotations

import struct
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PCM = 1
EXTENSIBLE = 0xFFFE
DECODED_SCHEMA = ("clip_id long, sample_rate int, channels int, sample_width int, n_frames long, "
                  "duration_ms long, pcm binary, error string")


class WavError(ValueError):
    pass


def parse_wav(content: bytes | None) -> dict:
    """Format fields and whole-frame PCM of a RIFF/WAVE PCM file; WavError when it is not one."""
    if content is None:
        raise WavError("null content")
    if len(content) == 0:
        raise WavError("empty content")
    if len(content) < 12 or content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise WavError("not a RIFF/WAVE file")
    fmt = None
    data = None
    pos = 12
    while pos + 8 <= len(content):
        cid = content[pos:pos + 4]
        size = struct.unpack_from("<I", content, pos + 4)[0]
        body = pos + 8
        if cid == b"fmt " and fmt is None:
            if size < 16 or body + 16 > len(content):
                raise WavError("short fmt chunk")
            tag, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", content, body)
            if tag == EXTENSIBLE and size >= 40 and body + 26 <= len(content):
                tag = struct.unpack_from("<H", content, body + 24)[0]
            fmt = (tag, channels, rate, bits)
        elif cid == b"data" and data is None:
            if body + size > len(content):
                raise WavError("fewer bytes than the data chunk declares")
            data = (body, size)
        pos = body + size + (size & 1)
    if fmt is None:
        raise WavError("no fmt chunk")
    if data is None:
        raise WavError("no data chunk")
    tag, channels, rate, bits = fmt
    if tag != PCM:
        raise WavError("not PCM")
    width = (bits + 7) // 8
    if channels <= 0 or width <= 0 or rate <= 0:
        raise WavError("invalid format fields")
    start, size = data
    frames = size // (channels * width)
    return {"sample_rate": rate, "channels": channels, "sample_width": width, "n_frames": frames,
            "duration_ms": frames * 1000 // rate, "pcm": content[start:start + frames * channels * width],
            "error": None}


def _arrow_schema(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(),
             "double": pa.float64(), "boolean": pa.bool_()}
    return pa.schema([(f.split(" ")[0], types[f.split(" ")[1]]) for f in schema.split(", ")])


def decode_audio(clips: DataFrame, id_col: str = "clip_id", content_col: str = "content",
                 with_pcm: bool = True) -> DataFrame:
    """One row per clip with format fields, frame count, duration, PCM and an error (or null).
    Without ``with_pcm`` the samples stay behind and ``pcm`` is null."""
    out_schema = _arrow_schema(DECODED_SCHEMA)
    empty = {"sample_rate": None, "channels": None, "sample_width": None, "n_frames": None, "duration_ms": None,
             "pcm": None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for cid, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                try:
                    rows.append({"clip_id": cid, **parse_wav(content), **({} if with_pcm else {"pcm": None})})
                except (WavError, struct.error) as e:
                    rows.append({"clip_id": cid, **empty, "error": str(e) or "invalid"})
            yield pa.RecordBatch.from_pylist(rows, schema=out_schema)

    return clips.select(F.col(id_col).alias("clip_id"), F.col(content_col).alias("content")).mapInArrow(
        run, DECODED_SCHEMA)


TRANSCRIPT_SCHEMA = "clip_id long, transcript string, status string, error string"
STATUSES = ("ok", "unclear", "request_error")


def transcribe(decoded: DataFrame, make_recognizer: Callable[[], Callable[[dict], tuple]]) -> DataFrame:
    """Transcript and status (``ok``, ``unclear``, ``request_error``) per decoded clip.

    ``make_recognizer()`` runs once per partition on the executor and returns a function of a
    clip dict (sample_rate, channels, sample_width, pcm) giving ``(status, transcript)``; an
    exception it raises becomes ``request_error`` with its message. Clips that failed to decode
    are ``request_error`` without calling the recognizer.
    """
    out_schema = _arrow_schema(TRANSCRIPT_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognize = make_recognizer()
        for batch in batches:
            rows = []
            for clip in batch.to_pylist():
                if clip["error"] is not None:
                    rows.append({"clip_id": clip["clip_id"], "transcript": None, "status": "request_error",
                                 "error": clip["error"]})
                    continue
                try:
                    status, text = recognize(clip)
                    if status not in STATUSES:
                        raise ValueError(f"unknown status {status!r}")
                    rows.append({"clip_id": clip["clip_id"], "transcript": text if status == "ok" else None,
                                 "status": status, "error": None})
                except Exception as e:  # the recognizer is the caller's code: report, never fail the task
                    rows.append({"clip_id": clip["clip_id"], "transcript": None, "status": "request_error",
                                 "error": f"{type(e).__name__}: {e}"})
            yield pa.RecordBatch.from_pylist(rows, schema=out_schema)

    cols = decoded.select("clip_id", "sample_rate", "channels", "sample_width", "pcm", "error")
    return cols.mapInArrow(run, TRANSCRIPT_SCHEMA)


SAMPLE_TYPES = {1: "u1", 2: "<i2", 4: "<i4"}
SEGMENT = 1 << 16


def main_pitch(clip: dict) -> float | None:
    """The frequency in Hz that holds most of a clip's energy; null for silence. The spectra of
    segments are added up, so a long recording takes no more memory than its samples."""
    if clip["sample_width"] not in SAMPLE_TYPES:
        raise ValueError(f"{clip['sample_width']} bytes per sample are not supported")
    frames = np.frombuffer(clip["pcm"], SAMPLE_TYPES[clip["sample_width"]]).reshape(-1, clip["channels"])
    power = np.zeros(SEGMENT + 1)
    for at in range(0, len(frames), SEGMENT):
        wave = frames[at:at + SEGMENT].mean(axis=1)
        power += np.abs(np.fft.rfft(wave - wave.mean(), 2 * SEGMENT)) ** 2
    loudest = int(power.argmax())
    return loudest * clip["sample_rate"] / (2 * SEGMENT) if power[loudest] > 1e-6 else None


def pitch_recognizer(phrases: dict[int, str], tolerance: float = 5.0) -> Callable[[], Callable[[dict], tuple]]:
    """A recognizer for devices that signal a command by a tone: ``phrases`` names the words that
    each pitch in Hz stands for. Silence, and tones further than ``tolerance`` from every known
    pitch, are ``unclear``."""
    def recognize(clip: dict) -> tuple[str, str | None]:
        pitch = main_pitch(clip)
        nearest = min(phrases, key=lambda known: abs(known - pitch), default=None) if pitch is not None else None
        if nearest is None or abs(nearest - pitch) > tolerance:
            return "unclear", None
        return "ok", phrases[nearest]

    return lambda: recognize


def speech_to_intent(clips: DataFrame, make_recognizer, model, id_col: str = "clip_id") -> DataFrame:
    """decode -> transcribe -> intent. A clip that fails transcription keeps its status and gets
    a null intent."""
    from tagloom.operators.intents import classify_intents
    transcripts = transcribe(decode_audio(clips, id_col), make_recognizer)
    ok = transcripts.where(F.col("status") == "ok")
    intents = classify_intents(model, ok, "clip_id", text_col="transcript")
    return transcripts.join(intents, "clip_id", "left").select(
        "clip_id", "transcript", "status", "error", "intent", "log_score")


def inventory(decoded: DataFrame, clips: DataFrame) -> DataFrame:
    """Per device: clips, decodable clips, their total duration and clips ready for recognition
    (mono, 16-bit, 8 or 16 kHz)."""
    d = clips.select("clip_id", "device").join(decoded.drop("pcm"), "clip_id", "left")
    valid = F.col("error").isNull()
    ready = valid & (F.col("channels") == 1) & (F.col("sample_width") == 2) & F.col("sample_rate").isin(8000, 16000)
    return d.groupBy("device").agg(
        F.count("*").alias("n_clips"), F.count(F.when(valid, 1)).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("duration_ms"))), F.lit(0)).cast("long").alias("total_ms"),
        F.count(F.when(ready, 1)).alias("n_mono16k_ready"))


def read_audio(spark, path: str, pattern: str = "*.wav") -> DataFrame:
    """Decode every WAV file under ``path``: one row per file with its ``path``, format fields,
    frames, duration, PCM and error. Files are keyed by a 64-bit hash of their path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    keyed = files.select(F.xxhash64("path").alias("clip_id"), "path", "content")
    decoded = decode_audio(keyed)
    return keyed.select("clip_id", "path").join(decoded, "clip_id").drop("clip_id")
