"""A quality classifier without quality labels.

Several heuristic labellers each vote good, bad or nothing on a text.  Their votes
overlap and err in different ways.  Expectation-maximisation over the counts of all
vote patterns estimates how often each labeller is right, and with that the chance
that a text with a given pattern is good.  These posterior labels then train a linear
scorer on hashed n-grams of the text's shape, which judges every text, also those on
which the labellers keep silent.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.columns import drawn, utf8
from carryover.llm.linear import fit_logistic, ngram_buckets, sigmoid

BITS = 14
SIZES = (2, 4)
MAX_TRAINING_ROWS = 8_000
THRESHOLD = 0.5
EM_STEPS = 100

SILENT, GOOD, BAD = 0, 1, 2

_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_SYMBOL_AT_END = re.compile(rb"[#*$%&|!<>](?:\s|$)")
_SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@"
# Lower-case and non-ASCII letters, capitals and digits each become one character.
_SHAPE = bytes(ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90
               else ord("0") if 48 <= b <= 57 else b for b in range(256))
_BINS = 16


def _vote(value: float, good_to: float, bad_from: float) -> int:
    return GOOD if value <= good_to else BAD if value >= bad_from else SILENT


def measures(text: bytes, words: list[bytes]) -> tuple[float, ...]:
    """Shares from 0 to 1 that are low in running text."""
    n = len(words)
    letters = text.translate(None, _NO_LETTERS)
    same_as_before = sum(map(bytes.__eq__, words[1:], words))
    pairs = len(set(zip(words, words[1:])))
    sentences = [s for s in text.replace(b"\n", b".").split(b".") if len(s) > 20]
    return (
        min(1.0, (len(text) - len(text.translate(None, _SYMBOLS))) / n),
        min(1.0, (text.count(b"!") + text.count(b"|")) / n),
        len(_SYMBOL_AT_END.findall(text)) / n,
        1 - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / max(1, len(letters)),
        same_as_before / n,
        1 - pairs / max(1, n - 1) if n > 1 else 0.0,
        1 - len(set(sentences)) / len(sentences) if sentences else 0.0,
    )


# Up to the first share a labeller votes good, from the second on it votes bad.
LIMITS = ((0.05, 0.25), (0.03, 0.25), (0.05, 0.30), (0.15, 0.60), (0.03, 0.25), (0.25, 0.60), (0.10, 0.50))


def votes(text: bytes) -> int:
    """The votes of all labellers on one text as a number in base 3; a text without words gets none."""
    words = text.split()
    code = 0
    if words:
        for value, limits in zip(measures(text, words), LIMITS):
            code = 3 * code + _vote(value, *limits)
    return code


def unpack(codes: np.ndarray) -> np.ndarray:
    """One column of votes per labeller."""
    return np.stack([codes // 3 ** k % 3 for k in reversed(range(len(LIMITS)))], axis=1).astype(int)


def posteriors(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each vote pattern the chance that its texts are good, by expectation-maximisation.

    Labellers are taken as independent given the true class.  The start is each
    pattern's own balance of votes, which also fixes which class is "good".
    """
    table = unpack(codes)
    n_good, n_bad = (table == GOOD).sum(axis=1), (table == BAD).sum(axis=1)
    good = np.where(n_bad > 0, 0.1, (n_good + 1) / (n_good + 2))
    for _ in range(EM_STEPS):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for k in range(table.shape[1]):
            for vote in (SILENT, GOOD, BAD):
                chosen = table[:, k] == vote
                in_good = (counts[chosen] @ good[chosen] + 1) / (counts @ good + 3)
                in_bad = (counts[chosen] @ (1 - good[chosen]) + 1) / (counts @ (1 - good) + 3)
                log_odds = log_odds + chosen * np.log(in_good / in_bad)
        good = sigmoid(log_odds)
    return good


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the text's shape with the root of their share, and its measures in bins."""
    words = text.split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    buckets = ngram_buckets(np.frombuffer(b" ".join(words).translate(_SHAPE), np.uint8), SIZES, BITS)
    counts = np.bincount(buckets, minlength=1 << BITS)
    found = np.flatnonzero(counts)
    bins = [(1 << BITS) + k * _BINS + min(_BINS - 1, int(v * _BINS)) for k, v in enumerate(measures(text, words))]
    return (np.concatenate([found, bins]),
            np.concatenate([np.sqrt(counts[found] / max(1, len(buckets))), np.full(len(bins), 0.5)]))


def score(text: bytes, weights: np.ndarray, intercept: float) -> float:
    found, values = features(text)
    return float(sigmoid(weights[found] @ values + intercept))


def train(documents: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the scorer.

    Vote patterns are counted over all documents; there are at most 3**7 of them.
    The scorer is fitted on about ``max_rows`` texts, drawn by a hash of the text.
    """
    def vote_column(column: pa.Array) -> pa.Array:
        return pa.array([votes(t) for t in utf8(column)], pa.int32())

    text = F.col("text")
    pattern = F.arrow_udf(vote_column, "int")(text)
    patterns = documents.select(pattern.alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    codes = np.array([r["pattern"] for r in patterns], dtype=np.int64)
    counts = np.array([r["count"] for r in patterns], dtype=float)
    if not len(codes):
        return np.zeros((1 << BITS) + _BINS * len(LIMITS)), 0.0
    good = dict(zip(codes.tolist(), posteriors(codes, counts)))
    sample = [bytes(r.text) for r in documents.where(drawn(text, max_rows / counts.sum()) & text.isNotNull())
              .select(text.cast("binary").alias("text")).orderBy("text").limit(2 * max_rows).collect()]
    target = np.array([good[votes(t)] for t in sample])
    return fit_logistic([features(t) for t in sample], target, (1 << BITS) + _BINS * len(LIMITS), n_steps=200)


def quality(documents: DataFrame, text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The chance that each text is good, from 0 to 1; null and texts without words get 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(column: pa.Array) -> pa.Array:
        return pa.array([score(t, *shared.value) if t.strip() else 0.0 for t in utf8(column)], pa.float64())

    return F.arrow_udf(scores, "double")(text)


def good_documents(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    return documents.where(quality(documents, F.col("text"), train(documents)) >= threshold)
