"""Commands signalled by tones, stored image models, and taggers learned from fetched images."""

import math
import os
import struct

import numpy as np
import pytest

from tagloom.operators.audio import pitch_recognizer
from tagloom.plans import audio_jobs


def tone(pitch, rate=8000, seconds=0.2, width=2, channels=1):
    """A made-up clip holding one tone, in the form in which recognizers get clips."""
    top, middle, code = {1: (100, 128, "B"), 2: (9000, 0, "h")}[width]
    values = [middle + round(top * math.sin(2 * math.pi * pitch * t / rate)) for t in range(int(rate * seconds))]
    return {"sample_rate": rate, "channels": channels, "sample_width": width,
            "pcm": b"".join(struct.pack(f"<{channels}{code}", *[v] * channels) for v in values)}


@pytest.mark.parametrize("form", [{}, {"rate": 44100}, {"width": 1}, {"channels": 2, "rate": 16000}, {"seconds": 20}])
def test_tones_are_recognized(form):
    recognize = pitch_recognizer({200: "lamp on", 217: "lamp off"})()
    assert recognize(tone(200, **form)) == ("ok", "lamp on")
    assert recognize(tone(216, **form)) == ("ok", "lamp off")
    assert recognize(tone(300, **form)) == ("unclear", None)
    assert recognize(tone(0, **form)) == ("unclear", None)


def test_odd_clips():
    assert pitch_recognizer({})()(tone(200)) == ("unclear", None)
    assert pitch_recognizer({200: "lamp on"})()({**tone(200), "pcm": b""}) == ("unclear", None)
    with pytest.raises(ValueError):
        pitch_recognizer({200: "lamp on"})()({**tone(200), "sample_width": 3})


def test_spoken_commands_get_intents(spark, sf001):
    rows = audio_jobs.speech_to_intent(spark, sf001).collect()
    phrases = {r.phrase for r in spark.read.parquet(os.path.join(sf001, "recognizer_phrases.parquet")).collect()}
    assert {r.transcript for r in rows if r.status == "ok"} <= phrases
    assert all((r.intent is None) == (r.status != "ok") for r in rows)
    told = [r for r in rows if r.status == "ok" and (" on" in r.transcript) != (" off" in r.transcript)]
    right = [r for r in told if r.intent == ("turn_on" if " on" in r.transcript else "turn_off")]
    assert len(right) >= 0.8 * len(told) > 0
