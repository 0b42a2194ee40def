"""Phrases whose words occur together more often than chance, per language.

Every word starts one window of up to five words that ends with its piece of text.  Only
these longest windows are counted; ROLLUP over their word columns then sums them up to
the counts of all shorter phrases, since every phrase is the beginning of some window.

Most windows end early.  First, pairs of neighbouring words are counted in hash slots, then
threes whose pairs may be frequent.  What falls into a slot with fewer than ``MIN_COUNT``
occurrences is surely rare, and so is every phrase that holds it, so windows stop there.
This only leaves out phrases that are too rare to be reported.  There is a slot for every few
words up to ``MOST_SLOTS``; beyond that, fewer windows end early, and the result stays the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.session import materialize

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
FEWEST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 29  # one bit each is sent to every task
CHUNK_BYTES = 4 << 20
TOP_GROUPS = 16

WORDS = [f"word{i + 1}" for i in range(LONGEST)]
_BREAK = b"."
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
_EXACT = "decimal(38,0)"


class _Ids(dict):
    """Numbers for the words of one chunk, given on first sight; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """(language, word ids in text order, words by id) for texts of one language, a few megabytes at a time."""
    waiting, size = defaultdict(list), defaultdict(int)

    def chunk(lang: str):
        ids = _Ids({_BREAK: 0})
        tokens = _BREAK.join(waiting.pop(lang)).translate(_FOLD).replace(_BREAK, b" . ").split()
        size.pop(lang)
        numbers = np.fromiter(map(ids.__getitem__, tokens), np.int32, len(tokens))
        return lang, np.append(numbers, np.zeros(LONGEST, np.int32)), list(ids)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
            value = text.as_py()
            if value:
                waiting[lang].append(value)
                size[lang] += len(value)
                if size[lang] >= CHUNK_BYTES:
                    yield chunk(lang)
    for lang in list(waiting):
        yield chunk(lang)


def _codes(lang: str, ids: np.ndarray, words: list[bytes]) -> np.ndarray:
    """A hash of each word in text order, different per language."""
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    return known[ids] ^ np.uint64(xxhash.xxh3_64_intdigest(lang))


def _slots(codes: np.ndarray, length: int, slots: int) -> np.ndarray:
    """The slot of the ``length`` words from each place on."""
    key = np.zeros(len(codes) - length + 1, np.uint64)
    for i in range(length):
        key = (key ^ codes[i:i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return (key & np.uint64(slots - 1)).astype(np.int64)


def _may_be_frequent(ids: np.ndarray, codes: np.ndarray, known: list[np.ndarray]) -> list[np.ndarray]:
    """For phrases of one, two … words: whether the phrase from each place on may be frequent.

    ``known`` holds a bit per slot for phrases of two words, three words and so on.
    """
    levels = [ids > 0]
    for length, bits in enumerate(known, 2):
        both = levels[-1][:-1] & levels[-1][1:]
        at = np.flatnonzero(both)
        slot = _slots(codes, length, 64 * len(bits))[at]
        both[at] = (bits[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) > 0
        levels.append(both)
    return levels


def _different(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a table of word ids and how often each stands there.

    Rows are sorted by a hash.  Should two hashes agree, a row may come back in parts.
    """
    key = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        key = (key ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    rows = rows[np.argsort(key)]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[first], np.diff(np.append(first, len(rows)))


def _slot_number(texts: DataFrame) -> int:
    """A power of two that gives a slot to every few words, within fixed bounds."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(1 << (size // 32).bit_length(), FEWEST_SLOTS), MOST_SLOTS)


def frequent_slots(texts: DataFrame, known: list[np.ndarray], min_count: int, slots: int) -> np.ndarray:
    """One bit per slot: whether the phrases that fall into it occur ``min_count`` times or more together.

    The phrases are one word longer than those that ``known`` tells about.
    """
    length = len(known) + 2

    def count(batches):
        for lang, ids, words in _chunks(batches):
            codes = _codes(lang, ids, words)
            shorter = _may_be_frequent(ids, codes, known)[-1]
            slot, n = np.unique(_slots(codes, length, slots)[shorter[:-1] & shorter[1:]], return_counts=True)
            yield pa.RecordBatch.from_pydict({"slot": slot.astype(np.int32), "n": n.astype(np.int64)})

    counted = texts.mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    bit = F.expr("shiftleft(1L, slot & 63)")
    packed = counted.where(F.col("n") >= min_count).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(bit).alias("bits")).toArrow()  # at most a 64th of the slots
    bits = np.zeros(slots // 64, np.uint64)
    bits[packed["at"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
    return bits


def longest_windows(texts: DataFrame, known: list[np.ndarray]) -> DataFrame:
    """(lang, word1 … word5, n): the window that starts at each word, counted per chunk of text.

    A window ends with its piece or before the first surely rare phrase; the columns after its end are NULL.
    """
    def windows(batches):
        for lang, ids, words in _chunks(batches):
            levels = _may_be_frequent(ids, _codes(lang, ids, words), known)
            size = len(ids) - LONGEST
            table = np.zeros((size, LONGEST), np.int32)
            inside = np.ones(size, bool)
            for i in range(LONGEST):
                # The word goes on with the window if the longest phrase known about that ends with it does.
                length = min(i + 1, len(levels))
                first = i + 1 - length
                inside &= levels[length - 1][first:first + size]
                table[:, i] = np.where(inside, ids[i:i + size], 0)
            rows, n = _different(table[table[:, 0] > 0])
            names = pa.array(words, pa.binary()).cast(pa.string())
            for at in range(0, len(rows), 100_000):
                part = rows[at:at + 100_000]
                columns = [names.take(pa.array(c, mask=c == 0)) for c in part.T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), *columns, pa.array(n[at:at + 100_000], pa.int64())],
                    names=["lang", *WORDS, "n"])

    return texts.mapInArrow(windows, "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n bigint")


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT, slots: int | None = None) -> DataFrame:
    """(lang, length, phrase, n) of all phrases with ``min_count`` occurrences or more, and all words of a language as length 0."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    slots = slots or _slot_number(texts)
    known: list[np.ndarray] = []
    for _ in range(2):
        known.append(frequent_slots(texts, known, min_count, slots))
    summed = longest_windows(texts, known).rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed_over"))
    length = F.lit(LONGEST) - F.bit_count("summed_over").cast("int")
    # A padded window also comes up at lengths beyond its end; only its own words make a phrase.
    phrase = F.concat_ws(" ", *WORDS)
    n_words = F.when(phrase == "", 0).otherwise(sum(F.col(w).isNotNull().cast("int") for w in WORDS))
    return (summed.where(F.col("lang").isNotNull()).select("lang", length.alias("length"), phrase.alias("phrase"), "n",
                                                           n_words.alias("_words"))
            .where((F.col("length") == F.col("_words")) & ((F.col("length") == 0) | (F.col("n") >= min_count)))
            .drop("_words"))


def _part(first: int | Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(documents: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, slots: int | None = None
                 ) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much they exceed chance.

    ``documents`` has the columns text and lang; others are ignored.  A NULL lang counts as
    ``und``, a NULL or empty text has no words, repeated rows count each time.  A phrase is
    cut into two parts where that makes it least surprising; the score compares its count
    a with the counts l and r of these parts among all n words: 1000·a·n / (l·r), rounded
    down.  Phrases that occur only inside one longer phrase are left out.
    """
    counts = materialize(phrase_counts(documents, min_count, slots), "phrase-counts")
    phrases = counts.where(F.col("length") > 1).withColumnRenamed("n", "a")
    totals = counts.where(F.col("length") == 0).select("lang", "n")
    parts = counts.where(F.col("length") > 0).select("lang", "phrase", F.col("n"))
    # Any longer phrase that always comes with this one is, or holds, one that is a single word longer.
    longer = phrases.where(F.col("length") > 2).select("lang", "a", F.explode(F.array(
        _part(1, F.col("length") - 1), _part(2, F.col("length") - 1))).alias("phrase")).distinct()
    kept = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"),
        _part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as {_EXACT})" for c in "anlr"}
    score = F.expr(f"(cast(1000 as {_EXACT}) * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    least = F.min(F.struct("score", "cut", "l", "r", "n")).alias("least")
    scored = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a").agg(least).select(
        "lang", "phrase", "a", "least.l", "least.r", "least.n", "least.score")

    # The best of several groups first, so that no task has to sort a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
