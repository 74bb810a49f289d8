"""Packing by power-of-two pieces: every training sequence holds text of one document only."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagloom.session import ship_package

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 1 << 20
# One space between two word characters always starts a new token, so text may be cut there.
CUT = re.compile(r"(?<=\w) (?=\w)")
# Runs so long that the fast encoder's splitting would be slow; such texts take the other encoder.
LONG_RUN = re.compile(r"\s{1000}|\S{20000}")
# Such a run fills ten (or 200) neighbours among every hundredth character, which is quick to rule out.
SAMPLED_RUN = re.compile(r"\s{10}|\S{200}")


def has_long_run(text: str) -> bool:
    return bool(SAMPLED_RUN.search(text[::100]) and LONG_RUN.search(text))


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary file's tokens as bytes. The file writes each byte as one printable
    character: printable Latin-1 bytes as themselves, the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}


class Encoder:
    """Token ids of a text under a byte-level BPE tokenizer file, as its own tokenizer gives them."""

    def __init__(self, definition: str) -> None:
        import tiktoken
        parsed = json.loads(definition)
        self.special = {t["content"] for t in parsed["added_tokens"]}
        ranks = byte_ranks({t: i for t, i in parsed["model"]["vocab"].items() if t not in self.special})
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.definition = definition

    @cached_property
    def whole(self):
        """The file's own tokenizer, loaded for the few texts that need it."""
        from tokenizers import Tokenizer
        return Tokenizer.from_str(self.definition)

    def __call__(self, text: str) -> np.ndarray:
        parts, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + SEGMENT) if len(text) - start > SEGMENT else None
            end = cut.start() if cut else len(text)
            part = text[start:end]
            slow = has_long_run(part) or any(token in part for token in self.special)
            ids = self.whole.encode(part, add_special_tokens=False).ids if slow else self.fast.encode_ordinary(part)
            parts.append(np.array(ids, dtype="<u4"))
            start = end
        return np.concatenate(parts) if parts else np.zeros(0, dtype="<u4")


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as whole ``longest`` pieces and the powers of two of the rest, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", longest: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Token sequences of ``docs``, one row per sequence, without padding.

    A document's tokens, ended by ``end_id``, are cut into pieces whose lengths are powers of two
    up to ``longest``. Every piece is a sequence of its own, and ``bucket`` (the length's
    logarithm) names the pieces that can share a batch; ``write_buckets`` stores them apart.

    Returns the other input columns and ``sequence_id``, ``bucket``, ``start`` (the document's
    tokens before the piece), ``length``, ``doc_tokens`` and ``token_ids`` (unsigned 32-bit
    little-endian integers); input columns with these names are replaced. Null text counts as
    empty: one sequence of one token. Repeated rows are packed each for itself. Rows never leave
    their partition, and a long text is encoded in segments of about a million characters.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    made = {"bucket": pa.int32(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
            "token_ids": pa.binary()}
    spark = docs.sparkSession
    ship_package(spark)
    lines = spark.read.text(tokenizer_file, wholetext=True).first()
    definition = spark.sparkContext.broadcast(lines[0])
    kept = [c for c in docs.columns if c not in {*made, "sequence_id", text}]
    source = docs.select(F.struct(*kept).alias("row") if kept else F.lit(None).cast("int").alias("row"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    budget = 1 << 22

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition.value)

        def flush(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = [batch.column(0).take(pa.array([p[0] for p in pieces], pa.int64()))]
            columns += [pa.array([p[i + 1] for p in pieces], kind) for i, kind in enumerate(made.values())]
            return pa.RecordBatch.from_arrays(columns, names=["row", *made])

        for batch in batches:
            pieces, held = [], 0
            for i, value in enumerate(batch.column(1)):
                ids = np.append(encode(value.as_py()), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    pieces.append((i, length.bit_length() - 1, start, length, len(ids),
                                   ids[start:start + length].tobytes()))
                    start += length
                    held += length
                    if held >= budget:
                        yield flush(batch)
                        pieces, held = [], 0
            if pieces:
                yield flush(batch)

    row_type = source.schema["row"].dataType.simpleString()
    packed = source.mapInArrow(pack, f"row {row_type}, bucket int, start long, length long, doc_tokens long, "
                                     "token_ids binary")
    return packed.select(*(["row.*"] if kept else []), F.monotonically_increasing_id().alias("sequence_id"), *made)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per bucket, so that a reader takes batches of one length."""
    sequences.write.partitionBy("bucket").parquet(path)
