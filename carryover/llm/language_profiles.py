"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter run is the product of
its letters' vectors, each permuted by its place in the run, so that "abc" and "cba"
are unrelated.  The vectors of all runs of a language add up to its prototype, and a
text belongs to the language whose prototype has the highest cosine with the sum of
the text's own runs.

A text's vector is never built.  Its product with a prototype is the sum of the
products of its runs, which are tabled once per prototype; and as vectors of different
runs are nearly orthogonal, its length follows from the counts of the runs.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.columns import held_out

DIMENSIONS = 2048
LETTERS = 64  # slots: the blank, a to z, and the rest for all other letters
SEED = 11
UNKNOWN = "und"

RESULT_TYPE = "struct<lang:string, score:double>"

_NO_LETTER = re.compile(r"[\W\d_]+")
_A_TO_Z = 26


def runs(text: str) -> np.ndarray:
    """The number of every three-letter run of a text; words are parted by one blank."""
    line = _NO_LETTER.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, line)):  # signs such as a half or a circled one are no letters
        return np.empty(0, np.int32)
    codes = np.frombuffer(f" {line} ".encode("utf-32-le"), np.uint32).astype(np.int32)
    slots = np.where(codes == 32, 0, np.where((codes >= 97) & (codes <= 122), codes - 96,
                                              1 + _A_TO_Z + codes % (LETTERS - 1 - _A_TO_Z)))
    return (slots[:-2] * LETTERS + slots[1:-1]) * LETTERS + slots[2:]


def letter_vectors() -> np.ndarray:
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


def run_vectors(first: int, letters: np.ndarray) -> np.ndarray:
    """The vectors of all runs that begin with letter slot ``first``, in order of their numbers."""
    bound = np.roll(letters[first], 2) * np.roll(letters, 1, axis=1)
    return (bound[:, None, :] * letters[None, :, :]).reshape(-1, DIMENSIONS)


def cosine_table(counts: np.ndarray) -> np.ndarray:
    """For run counts by language: each run's product with the language's prototype of unit length."""
    letters = letter_vectors()
    shares = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    size = LETTERS * LETTERS
    used = [k for k in range(LETTERS) if shares[:, k * size:(k + 1) * size].any()]
    prototypes = sum(shares[:, k * size:(k + 1) * size].astype(np.float32) @ run_vectors(k, letters) for k in used)
    prototypes = prototypes / np.maximum(1e-9, np.linalg.norm(prototypes, axis=1, keepdims=True))
    return np.concatenate([run_vectors(k, letters) @ prototypes.T for k in range(LETTERS)])


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their table, from all documents with a language outside the held-out quarter.

    Each partition adds up its runs first, so what is shuffled and collected is at
    most one count per language and run, whatever the number of documents.
    """
    def count_runs(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                total = totals.setdefault(lang, np.zeros(LETTERS ** 3, np.int64))
                found, times = np.unique(runs(text), return_counts=True)
                total[found] += times
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                              "run": pa.array(found, pa.int32()),
                                              "n": pa.array(total[found], pa.int64())})

    rows = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counted = (rows.select("text", "lang").mapInArrow(count_runs, "lang string, run int, n bigint")
               .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), LETTERS ** 3))
    counts[[languages.index(lang) for lang in counted["lang"]], counted["run"].to_numpy(int)] = counted["n"]
    return languages, (cosine_table(counts) if languages else np.zeros((LETTERS ** 3, 0)))


def identify(text: str | None, languages: list[str], table: np.ndarray) -> tuple[str, float]:
    found = runs(text or "")
    if not len(found) or not languages:
        return UNKNOWN, 0.0
    totals = table[found].sum(axis=0, dtype=np.float64)
    best = int(totals.argmax())
    _, times = np.unique(found, return_counts=True)
    length = np.sqrt(DIMENSIONS * (times.astype(float) ** 2).sum())
    return languages[best], float(np.clip(totals[best] / length, 0, 1))


def language(documents: DataFrame, text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """The language of each text and its cosine; "und" with 0 for null and for texts without a letter."""
    shared = documents.sparkSession.sparkContext.broadcast((model[0], model[1].astype(np.float32)))

    def identified(column: pa.Array) -> pa.Array:
        found = [identify(t, *shared.value) for t in column.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return F.arrow_udf(identified, RESULT_TYPE)(text)
