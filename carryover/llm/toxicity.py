"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

For every hashed n-gram the ratio of its smoothed frequency in toxic and in other
documents is taken; its logarithm scales the feature "this n-gram occurs", and a
logistic model is fitted on the scaled features.  Rare but telling n-grams thus
weigh from the start, and n-grams that are common on both sides drop out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.columns import drawn, folded_words, held_out, utf8
from carryover.llm.linear import fit_logistic, ngram_buckets, sigmoid

SIZES = (3, 5, 7)
BITS = 18
MAX_FEATURES = 4_000
MIN_DOCUMENTS = 4
MAX_TRAINING_ROWS = 8_000
PENALTY = 1e-3
THRESHOLD = 0.3


@dataclass
class Model:
    weights: np.ndarray  # by hash bucket, already multiplied by the log-count ratio
    intercept: float

    def __post_init__(self):
        self.used = self.weights != 0


def features(text: bytes) -> np.ndarray:
    """Hash buckets of the n-grams of a text, with repeats; words are joined by single blanks."""
    line = np.frombuffer(b" " + b" ".join(folded_words(text)) + b" ", np.uint8)
    return ngram_buckets(line, SIZES, BITS)


def fit(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Learn from labelled texts; with no text of one class every score is that class's share."""
    n_buckets = 1 << BITS
    counts = np.zeros((2, n_buckets), np.float32)
    for text, label in zip(texts, toxic):
        seen = np.zeros(n_buckets, bool)
        seen[features(text)] = True
        counts[int(label)] += seen
    share = float(np.clip(toxic.mean() if len(texts) else 0.0, 1e-6, 1 - 1e-6))
    if len(np.unique(toxic)) < 2:
        return Model(np.zeros(n_buckets, np.float32), float(np.log(share / (1 - share))))
    other, marked = counts + 1.0
    ratio = np.log((marked / marked.sum()) / (other / other.sum()))
    ratio[counts.sum(axis=0) < MIN_DOCUMENTS] = 0
    chosen = np.argsort(-np.abs(ratio) * np.sqrt(counts.sum(axis=0)))[:MAX_FEATURES]
    chosen = chosen[ratio[chosen] != 0]
    number = np.full(n_buckets, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    rows = []
    for text in texts:
        found = np.unique(number[features(text)])
        found = found[found >= 0]
        rows.append((found, ratio[chosen[found]]))
    weights, intercept = fit_logistic(rows, toxic.astype(float), len(chosen), PENALTY)
    by_bucket = np.zeros(n_buckets, np.float32)
    by_bucket[chosen] = weights * ratio[chosen]
    return Model(by_bucket, intercept)


def score(text: bytes, model: Model) -> float:
    found = features(text)
    found = np.unique(found[model.used[found]])
    return float(sigmoid(model.weights[found].sum(dtype=np.float64) + model.intercept))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out quarter.

    The sample is drawn by a hash of the id, so it is the same on every run.  Rows
    without an id or a label are left out; an id labelled twice counts once, as
    toxic if any of its rows says so.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(usable.count(), max_rows)
    sample = usable.where(drawn(F.col("doc_id"), share))
    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").collect())
    return fit([bytes(r.text or b"") for r in rows], np.array([r.toxic for r in rows], dtype=np.int64))


def toxicity(documents: DataFrame, text: Column, model: Model) -> Column:
    """A score from 0 to 1 for each text; null and empty texts get the score of a text without n-grams."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(column: pa.Array) -> pa.Array:
        return pa.array([score(t, shared.value) for t in utf8(column)], pa.float64())

    return F.arrow_udf(scores, "double")(text)
