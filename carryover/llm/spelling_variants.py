"""Group words that are spelling variants: one letter more, less or other, and far rarer.

A word is a point whose coordinates count its letters.  One edit moves a point by one letter
in, one letter out, or both, so the neighbours of a word lie in a small box around it.  Words
of each length have a k-d tree; a word searches the tree of its own length and that of the
next one, and skips branches that its box does not touch.  The order of the letters decides
about the few that are left.

The top of each tree deals the words out to tasks, in cells of about ``CELL_WORDS``; it is built
from a bounded sample, which decides only where a word is compared.  Each task grows the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.session import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
TIMES_AS_FREQUENT = 10
AXES = 32
CELL_WORDS = 10_000
LEAF_WORDS = 48
SAMPLE_WORDS = 100_000

_PLACED = "tree int, cell int, word string, n bigint, is_point boolean, plus tinyint, minus tinyint"
Tree = int | tuple  # a leaf's number, or (axis, limit, branch up to the limit, branch above it)


def words_in(text: Column, min_letters: int = MIN_LETTERS) -> Column:
    """The runs of Latin letters in a text that are long enough, with A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")),
                       lambda run: F.when(run == F.lower(run), run).otherwise(F.translate(run, upper, lower)))


def word_counts(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough among ``occurrences`` (word)."""
    return (occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Coordinates of words (one row of code points each, padded with 0): letters per class of letters."""
    classes = np.where(letters > 0, letters % AXES, AXES)
    return np.stack([(classes == axis).sum(axis=1) for axis in range(AXES)], axis=1).astype(np.int32)


def grow(points: np.ndarray, leaf: int, numbers: Iterator[int]) -> Tree:
    """A k-d tree over ``points`` with about ``leaf`` of them in each leaf."""
    if len(points) > leaf:
        axis = int(points.var(axis=0).argmax())
        values = points[:, axis]
        limit = int(np.median(values))
        limit -= int(limit >= values.max())
        below = values <= limit
        if below.any() and not below.all():
            return axis, limit, grow(points[below], leaf, numbers), grow(points[~below], leaf, numbers)
    return next(numbers)


def reached(tree: Tree, points: np.ndarray, plus: np.ndarray, minus: np.ndarray, rows: np.ndarray | None = None
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(leaf, rows, plus, minus): the rows of ``points`` whose boxes touch each leaf.

    A box allows ``plus`` letters more and ``minus`` fewer; what a row needed to get to a leaf is taken off.
    """
    rows = np.arange(len(points)) if rows is None else rows
    if isinstance(tree, int):
        yield tree, rows, plus, minus
        return
    axis, limit, low, high = tree
    values = points[rows, axis]
    down, up = np.maximum(values - limit, 0), np.maximum(limit + 1 - values, 0)
    for branch, fewer, more in ((low, down, 0), (high, 0, up)):
        fits = (minus >= fewer) & (plus >= more)
        if fits.any():
            yield from reached(branch, points, (plus - more)[fits], (minus - fewer)[fits], rows[fits])


def _letters(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"U{max(width, 1)}").view(np.uint32).reshape(len(words), -1)


def _signs(points: np.ndarray) -> np.ndarray:
    """Two bits per axis, for at least one and at least two letters; they differ in no more places than the points."""
    bits = np.concatenate([points > 0, points > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray, same_length: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one replaced letter, or by one more letter in ``longer``."""
    replaced = (shorter != longer).sum(axis=1) == 1
    front = np.pad(shorter[:, :-1] == longer[:, :-1], ((0, 0), (0, 1))).argmin(axis=1)
    back = np.pad((shorter[:, :-1] == longer[:, 1:])[:, ::-1], ((0, 0), (0, 1))).argmin(axis=1)
    return np.where(same_length, replaced, front + back >= longer.shape[1] - 1)


def _cell_pairs(key: tuple, rows: pa.Table) -> pa.Table:
    """Near words among the points of one cell and the words that search it: (word, near, near_n)."""
    length = key[0].as_py()
    is_point = rows["is_point"].to_numpy()
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    letters = _letters(words, length)
    points = letter_counts(letters)
    signs = _signs(points)
    own, asking = np.flatnonzero(is_point), np.flatnonzero(~is_point)
    plus, minus = rows["plus"].to_numpy()[asking], rows["minus"].to_numpy()[asking]
    same_length = (letters[:, -1] > 0) | (length == 0)
    tree = grow(points[own], LEAF_WORDS, count())
    none = np.zeros(len(own), np.int8)
    members = {leaf: own[found] for leaf, found, _, _ in reached(tree, points[own], none, none)}
    found = []
    for leaf, at, _, _ in reached(tree, points[asking], plus, minus):
        here, there = members[leaf], asking[at]
        for start in range(0, len(there), 20_000):
            part = there[start:start + 20_000]
            distance = np.bitwise_count(signs[part][:, None] ^ signs[here][None, :])
            a, b = np.nonzero(distance <= 1 + same_length[part][:, None])
            a, b = part[a], here[b]
            near = one_edit_apart(letters[a], letters[b], same_length[a])
            found.append((a[near], b[near]))
    a, b = (np.concatenate(side) if found else np.empty(0, np.int64) for side in (zip(*found) if found else ((), ())))
    back = ~same_length[a]  # a pair of one length comes up from both sides, one of two lengths only here
    word, near = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    names = pa.array(words, pa.string())
    return pa.table({"word": names.take(pa.array(word)), "near": names.take(pa.array(near)), "near_n": pa.array(n[near], pa.int64())})


def _tops(words: DataFrame, cell_words: int) -> dict[int, Tree]:
    """The top of the tree for each word length, from the numbers of words and a bounded sample."""
    sizes = {r["length"]: r["words"] for r in
             words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    crowded = {length for length, size in sizes.items() if size > cell_words}
    tops: dict[int, Tree] = dict.fromkeys(sizes, 0)
    if crowded:
        every = max(1, sum(sizes[length] for length in crowded) // SAMPLE_WORDS)
        sample = words.where(F.length("word").isin(*crowded) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0))
        drawn: dict[int, list[str]] = {}
        for row in sample.select("word").limit(2 * SAMPLE_WORDS).collect():
            drawn.setdefault(len(row["word"]), []).append(row["word"])
        for length, some in drawn.items():
            tops[length] = grow(letter_counts(_letters(some, length)), max(16, cell_words // every), count())
    return tops


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, near, near_n): all words of ``words`` (word, n) that are one edit apart, from both sides."""
    tops = _tops(words, cell_words)

    def place(batches):
        for batch in batches:
            names = np.array(batch["word"].to_pylist(), dtype=object)
            n = batch["n"].to_numpy()
            lengths = np.fromiter(map(len, names), np.int64, len(names))
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(_letters(names[rows].tolist(), length))
                # As a point of its own tree, and asking for words with a letter replaced and with one more.
                for tree, is_point, plus, minus in ((length, True, 0, 0), (length, False, 1, 1), (length + 1, False, 1, 0)):
                    if tree not in tops:
                        continue
                    budget = np.full(len(rows), plus, np.int8), np.full(len(rows), minus, np.int8)
                    for cell, at, more, fewer in reached(tops[tree], points, *budget):
                        size = len(at)
                        yield pa.RecordBatch.from_pydict({
                            "tree": np.full(size, tree, np.int32), "cell": np.full(size, cell, np.int32),
                            "word": pa.array(names[rows[at]], pa.string()), "n": n[rows[at]],
                            "is_point": np.full(size, is_point), "plus": more.astype(np.int8), "minus": fewer.astype(np.int8)})

    placed = words.select("word", "n").mapInArrow(place, _PLACED)
    return placed.groupBy("tree", "cell").applyInArrow(_cell_pairs, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, times: int = TIMES_AS_FREQUENT, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n).

    ``word`` must be filled and unique.  The form of a word is the most frequent word one edit away, if it is at
    least ``times`` as frequent (ties: the first in code-point order), else NULL.  The root is where
    following the forms ends, the word itself if it has none.
    """
    words = materialize(words.select("word", "n"), "spelling-words")
    near = near_words(words, cell_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"))
    found = materialize(found, "spelling-forms")

    # Each form is many times as frequent as its variant, so chains are short; every round doubles the reach.
    steps = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(steps.join(further, "root", "left"), "spelling-roots")
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
