"""Secrets in texts: fixed patterns, and others that a conditional random field tags by shape and neighbours."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagloom.session import ship_package

KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"\s?(?:[^\W_]+|[^\w\s]|_)")  # a word or a sign, with the white space just before it

OUTSIDE, BEGIN, INSIDE = range(3)
NEIGHBOURS = (-4, -3, -2, -1, 1, 2)
AROUND = 60
HELD_TOKENS = 200_000
SPANS = "array<struct<kind:string,start:int,end:int>>"
WINDOWS = "secret boolean, key long, traits array<string>, snippet string, starts array<int>, ends array<int>"


def pattern_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, start of the secret itself) of the fixed patterns' matches, in order."""
    found = [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    folded = text.lower()
    if any(word in folded for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def file_features(text: str) -> list[str]:
    """How much of a text is made of the signs of code and settings, and how long its lines are."""
    signs = sum(map(text.count, "={};:\"'_"))
    return [f"signs {(100 * signs // (len(text) + 1)).bit_length()}", f"lines {(len(text) // (text.count('\n') + 1)).bit_length()}"]


def token_shape(token: str) -> tuple[str, str, int, int, int]:
    """White space before a token, kinds of its characters, and bit lengths of its size, of the number
    of changes between kinds and of the number of different characters."""
    word = token.lstrip()
    gap = "joined" if token == word else "new line" if token[0] == "\n" else "spaced"
    if word.isalpha() and word.islower():
        return gap, "lower", len(word).bit_length(), 0, len(set(word)).bit_length()
    kinds = ["digit" if c.isdigit() else "upper" if c.isupper() else "lower" if c.isalpha() else "sign" for c in word]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    return gap, " ".join(sorted(set(kinds))), len(word).bit_length(), changes.bit_length(), len(set(word)).bit_length()


def shape_features(shape: tuple[str, str, int, int, int]) -> list[str]:
    gap, mix, size, changes, varied = shape
    return ["any", gap, mix, f"size {size}", f"{mix}, {size}", f"changes {changes}", f"varied {varied}"]


@dataclass
class SecretTagger:
    """A linear-chain conditional random field over tokens with states outside, begin and inside.

    ``weights`` gives each feature's score per state, ``moves`` that of each state after another.
    Text before the first and after the last token counts as outside.
    """

    weights: dict[str, tuple[float, float, float]]
    moves: np.ndarray

    def __post_init__(self) -> None:
        # The most that leaving the outside state at one token can gain through its two moves.
        m = self.moves
        self.slack = max(m[a, s] + m[s, b] - m[a, 0] - m[0, b] for a in range(3) for s in (1, 2) for b in range(3))
        self.words = {f.split(" ", 1)[1] for f in self.weights if f.startswith("-") or f[0].isdigit()}
        self.rows: dict[tuple, int] = {}
        self.table = np.zeros((1 + len(NEIGHBOURS), 64, 3), np.float32)

    def score(self, feature: str) -> tuple[float, float, float]:
        return self.weights.get(feature, (0.0, 0.0, 0.0))

    def row(self, token: str) -> int:
        """The place in ``table`` of a token's own scores and of those that it lends to each neighbour;
        tokens of one shape share it, unless they are words that matter to neighbours."""
        word = token.lstrip().lower()
        key = (token_shape(token), word if word in self.words else None)
        if key not in self.rows:
            n = self.rows[key] = len(self.rows)
            if n == self.table.shape[1]:
                self.table = np.concatenate([self.table, np.zeros_like(self.table)], axis=1)
            self.table[0, n] = np.sum([self.score(f) for f in shape_features(key[0])], axis=0)
            self.table[1:, n] = [self.score(f"{at} {word}") for at in NEIGHBOURS]
        return self.rows[key]

    def scores(self, rows: np.ndarray, traits: list[str]) -> np.ndarray:
        """Score of each state for consecutive tokens, given by their rows."""
        total = self.table[0].take(rows, axis=0)
        total += np.sum([self.score(f) for f in traits], axis=0).astype(np.float32)
        for at, lent in zip(NEIGHBOURS, self.table[1:], strict=True):
            if at < 0:
                total[-at:] += lent.take(rows[:at], axis=0)
            else:
                total[:-at] += lent.take(rows[at:], axis=0)
        return total

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best state sequence of consecutive tokens between outside ones (Viterbi)."""
        best, back = self.moves[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(0))
            best = ways.max(0) + row
        states = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return states[::-1]

    def secret_tokens(self, rows: np.ndarray, traits: list[str]) -> list[tuple[int, int]]:
        """First and last token of each secret in the best state sequence of the whole text.

        A token whose outside score leads by more than ``slack`` is outside in every best sequence, so
        only the runs of other tokens between these need decoding.
        """
        scores = self.scores(rows, traits)
        unsure = np.flatnonzero(scores[:, 0] - np.maximum(scores[:, 1], scores[:, 2]) <= self.slack)
        found: list[tuple[int, int]] = []
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else []:
            inside = False
            for at, state in zip(run.tolist(), self.decode(scores[run]), strict=True):
                if state == INSIDE and inside:
                    found[-1] = (found[-1][0], at)
                elif state != OUTSIDE:
                    found.append((at, at))
                inside = state != OUTSIDE
        return found


class Tokens(dict[str, int]):
    """The rows of known tokens; others are looked up once."""

    def __init__(self, tagger: SecretTagger) -> None:
        self.tagger = tagger

    def __missing__(self, token: str) -> int:
        row = self[token] = self.tagger.row(token)
        return row

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret in a text."""
        if len(self) > HELD_TOKENS:
            self.clear()
        tokens = TOKEN.findall(text)
        rows = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        found = self.tagger.secret_tokens(rows, file_features(text))
        if not found:
            return []
        places = [(m.end() - len(m[0].lstrip()), m.end()) for m in TOKEN.finditer(text)]
        return [(places[first][0], places[last][1]) for first, last in found]


def example_windows(most: int):
    """Per partition of texts, the ``most`` different windows with the smallest checksums around
    pattern secrets, and as many from anywhere in the texts."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bool, dict[int, tuple]] = {True: {}, False: {}}
        for batch in batches:
            for text in filter(None, batch.column(0).to_pylist()):
                secrets = [(start, end) for _, _, end, start in pattern_secrets(text)]
                anywhere = zlib.crc32(text.encode()) % len(text)
                for secret, at in [(True, start) for start, _ in secrets] + [(False, anywhere)]:
                    low, high = max(0, at - AROUND), at + 2 * AROUND
                    snippet = text[low:high]
                    key = zlib.crc32(snippet.encode())
                    if key not in kept[secret]:
                        inside = [(max(s, low) - low, min(e, high) - low) for s, e in secrets if s < high and e > low]
                        kept[secret][key] = (file_features(text), snippet, [s for s, _ in inside], [e for _, e in inside])
            for secret, found in kept.items():
                kept[secret] = {key: found[key] for key in sorted(found)[:most]}
        rows = [(secret, key, *window) for secret, found in kept.items() for key, window in found.items()]
        schema = pa.schema([("secret", pa.bool_()), ("key", pa.int64()), ("traits", pa.list_(pa.string())), ("snippet", pa.string()),
                            ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])
        yield pa.record_batch([list(c) for c in zip(*rows, strict=True)] or [[]] * 6, schema=schema)

    return windows


def fit(windows: list[tuple[list[str], str, list[int], list[int]]], steps: int = 60, rate: float = 0.15,
        penalty: float = 2e-3, least_uses: int = 3) -> SecretTagger:
    """Maximise the likelihood of the windows' states (file features, text, starts and ends of
    secrets), less a penalty on large weights, with Adam; features rarer than ``least_uses`` are left out."""
    texts, states = [], []
    for traits, text, starts, ends in windows:
        places = [(m.end() - len(m[0].lstrip()), m.end(), m[0]) for m in TOKEN.finditer(text)]
        words = [token.lstrip().lower() for _, _, token in places]
        texts.append([shape_features(token_shape(token)) + traits
                      + [f"{at} {words[i + at]}" for at in NEIGHBOURS if 0 <= i + at < len(words)]
                      for i, (_, _, token) in enumerate(places)])
        owner = [next((s for s, e in zip(starts, ends, strict=True) if s < end and start < e), None) for start, end, _ in places]
        states.append([OUTSIDE if own is None else INSIDE if i and owner[i - 1] == own else BEGIN for i, own in enumerate(owner)])
    uses = Counter(f for tokens in texts for features in tokens for f in features)
    number = {f: i for i, f in enumerate(sorted(f for f, n in uses.items() if n >= least_uses))}
    if not number:
        return SecretTagger({"any": (0.0, -50.0, -50.0)}, np.zeros((3, 3)))
    longest = max(map(len, texts))
    cells = [(w, t, number[f]) for w, tokens in enumerate(texts) for t, features in enumerate(tokens) for f in features if f in number]
    window, place, feature = np.array(cells).T
    cell, shape = place * len(texts) + window, (longest, len(texts), 3)  # neighbouring tokens in steps, texts side by side
    truth = np.zeros((longest + 1, len(texts)), np.int64)
    real = np.zeros((longest + 1, len(texts), 1), bool)
    for w, s in enumerate(states):
        truth[:len(s), w], real[:len(s), w] = s, True
    before = np.concatenate([np.zeros_like(truth[:1]), truth[:-1]])
    seen_moves = np.bincount((3 * before + truth).ravel(), minlength=9).reshape(3, 3).astype(float)

    weights = np.zeros((len(number) + 3, 3))  # the last three rows are the moves
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    scores = np.zeros((longest + 1, len(texts), 3))
    for step in range(1, steps + 1):
        moves = np.exp(weights[-3:])
        scores[:-1] = np.stack([np.bincount(cell, weights[feature, s], longest * len(texts)) for s in range(3)], -1).reshape(shape)
        likely = np.where(real, np.exp(scores - scores.max(2, keepdims=True)), [1.0, 0.0, 0.0])
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[0] = moves[OUTSIDE] * likely[0]
        for t in range(1, longest + 1):
            ahead[t] = (ahead[t - 1] / (ahead[t - 1] @ np.ones((3, 1)))) @ moves * likely[t]
            last = (likely[-t] * behind[-t]) @ moves.T
            behind[-t - 1] = last / (last @ np.ones((3, 1)))
        chance = ahead * behind
        chance /= chance.sum(2, keepdims=True)
        after = (likely * behind)[1:]
        weight = ahead[:-1] / ((ahead[:-1] @ moves) * after).sum(2, keepdims=True)
        pairs = moves * (weight.reshape(-1, 3).T @ after.reshape(-1, 3))
        pairs[OUTSIDE] += chance[0].sum(0)
        wrong = (chance - np.eye(3)[truth])[:-1].reshape(-1, 3)
        gradient = np.concatenate([np.stack([np.bincount(feature, wrong[cell, s], len(number)) for s in range(3)], -1),
                                   pairs - seen_moves]) / len(texts) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return SecretTagger({f: tuple(weights[i].tolist()) for f, i in number.items()}, weights[-3:].copy())


def train_tagger(docs: DataFrame, text: str = "text", max_windows: int = 500) -> SecretTagger:
    """Learn how secrets look and what stands around them from those that the fixed patterns find.

    Every text is searched. At most ``max_windows`` different windows of 180 characters around secrets
    and as many from anywhere, those with the smallest checksums, reach the driver.
    """
    ship_package(docs.sparkSession)
    windows = docs.select(F.col(text).cast("string")).mapInArrow(example_windows(max_windows), WINDOWS).dropDuplicates(["secret", "key"])
    drawn = [windows.filter(F.col("secret") == secret).orderBy("key").limit(max_windows) for secret in (True, False)]
    rows = sorted(drawn[0].unionByName(drawn[1]).collect(), key=lambda r: (r.secret, r.key))
    return fit([(r.traits, r.snippet, r.starts, r.ends) for r in rows] if any(r.secret for r in rows) else [])


def scan_column(tagger: SecretTagger, text: str) -> Column:
    """Struct of ``base`` and ``tagged`` spans of a text column."""
    weights, moves = tagger.weights, tagger.moves
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    held: list[Tokens] = []

    @F.arrow_udf(f"base {SPANS}, tagged {SPANS}")
    def scan(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Tokens(SecretTagger(weights, moves)))
        base, tagged = [], []
        for value in texts:
            content = value.as_py() or ""
            fixed = pattern_secrets(content)
            base.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end, _ in fixed])
            tagged.append([{"kind": "tagged", "start": start, "end": end} for start, end in held[0].secrets(content)
                           if not any(s < end and start < e for s, _, e, _ in fixed)])
        return pa.StructArray.from_arrays([pa.array(base, span), pa.array(tagged, span)], ["base", "tagged"])

    return scan(F.col(text))


def find_secrets(docs: DataFrame, text: str = "text", tagger: SecretTagger | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``tagged``: arrays of (kind, start, end), by start.

    ``base`` holds what the fixed patterns match: values assigned to a password, secret, token or API
    key (6 characters or more), access key ids (20) and hexadecimal strings (24). ``tagged`` holds
    further secrets, apart from these, that ``tagger`` finds; without one, it is learned from ``docs``
    (see ``train_tagger``). Positions count characters, ends exclusive.

    Texts are judged whole, one by one, without a shuffle, in time proportional to their length. Null
    text counts as empty, repeated rows come out alike, and input columns named ``base`` or ``tagged``
    are replaced. If no text holds a pattern's match, nothing can be learned and nothing is tagged.
    """
    ship_package(docs.sparkSession)
    found = docs.withColumn("base", scan_column(tagger or train_tagger(docs, text), text))
    return found.withColumns({"tagged": F.col("base.tagged"), "base": F.col("base.base")})
