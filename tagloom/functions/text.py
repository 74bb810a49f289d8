"""Text normalisation and tokenisation shared by the text and command jobs.

Words are maximal runs of Unicode letters of the NFC-normalised, lower-cased text, so the
case and the accent encoding of the input do not matter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex for one word: a maximal run of Unicode letters.
WORD = r"\p{L}+"


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Spark has no built-in for it); Arrow-batched."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalized(text: Column) -> Column:
    """NFC-normalised, lower-cased text."""
    return F.lower(nfc(text))


def words(text: Column) -> Column:
    """Array of words of already normalised text."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)


def clean_language(lang: Column) -> Column:
    """Language code trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(lang))
