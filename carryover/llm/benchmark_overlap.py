"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are compared by their words: runs of ASCII letters, digits and non-ASCII
characters, with A-Z lower-cased.  Every ten consecutive words of an item are a
pattern, as is the whole of a shorter item.  The automaton reads each document
once, whatever the number of patterns, and its hits are mapped back to words and
to character offsets of the original text.

Each distinct word of the items is written as two letters and all other words as one further
pair, so a pattern has at most twenty letters.  First and second letters differ, so that
patterns are only found at word starts.  One letter a word would need less memory, but the
automaton searches the children of a state one by one.

Items are few beside a corpus, but nothing promises it.  Their size is measured
first; above ``MAX_SHARD_BYTES`` they are split into shards and the documents
pass through one automaton after the other, so that memory stays bounded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.columns import folded_words, utf8

WINDOW = 10
MAX_SHARD_BYTES = 1 << 20

FOUND_TYPE = "struct<n_words:bigint, runs:array<struct<first:int,last:int>>, items:array<string>>"

_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FIRST_LETTERS = 256
_OTHER_WORD = "\0\0"


@dataclass
class Passages:
    """An automaton over the windows of items, and the two letters that stand for each of their words."""

    automaton: ahocorasick.Automaton
    letters: dict[bytes, str]


_built: dict[str, Passages | None] = {}


def _letter_pair(number: int) -> str:
    return chr(1 + number % _FIRST_LETTERS) + chr(1 + _FIRST_LETTERS + number // _FIRST_LETTERS)


def build_automaton(items: list[tuple[str | None, bytes]]) -> Passages | None:
    """The automaton over all windows of (item_id, text) pairs, or None if there is no window."""
    automaton = ahocorasick.Automaton()
    letters: dict[bytes, str] = {}
    for item_id, text in items:
        words = folded_words(text)
        line = "".join([letters.get(word) or letters.setdefault(word, _letter_pair(len(letters))) for word in words])
        size = min(WINDOW, len(words))
        own = (size, frozenset(() if item_id is None else (item_id,)))  # shared by all windows that only this item has
        for start in range(len(words) - size + 1 if size else 0):
            pattern = line[2 * start:2 * (start + size)]
            known = automaton.get(pattern, None)
            if known is None:
                automaton.add_word(pattern, own)
            elif not own[1] <= known[1]:
                if isinstance(known[1], frozenset):
                    known = (size, set(known[1]))
                    automaton.add_word(pattern, known)
                known[1].add(item_id)
    if not len(automaton):
        return None
    automaton.make_automaton()
    return Passages(automaton, letters)


def scan(text: bytes, passages: Passages | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Word count, merged runs of hit words (first and last index) and the items found."""
    words = folded_words(text)
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    if passages is None or not words:
        return len(words), runs, items
    letters = passages.letters
    for end, (size, ids) in passages.automaton.iter("".join([letters.get(word, _OTHER_WORD) for word in words])):
        last = end // 2
        runs.append((last - size + 1, last))
        items |= ids
    return len(words), merge(runs), items


def merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def item_shards(benchmark: DataFrame, max_bytes: int = MAX_SHARD_BYTES):
    """Yield the distinct (item_id, text) rows in lists of about ``max_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    items = items.where(F.col("text").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = -(-total // max_bytes) or 1
    shard = F.pmod(F.xxhash64("item", "text"), F.lit(n_shards))
    for k in range(n_shards):
        yield [(r.item, bytes(r.text)) for r in items.where(shard == k).collect()]


def find_overlap(documents: DataFrame, benchmark: DataFrame, text: Column) -> Column:
    """A struct column for ``documents``: n_words, runs of hit words and the sorted item ids found.

    Null and empty texts have no words and no hits; an empty benchmark hits
    nothing.  Repeated items count once.  An item without an id still marks its
    words.  Other columns of either table are not looked at.
    """
    found = None
    for items in item_shards(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(items)
        found = _scan_with(shared, f"{shared._jbroadcast.id()}")(text, *([found] if found is not None else []))
    return found


def _scan_with(shared, key: str):
    def passages():
        if key not in _built:
            _built.clear()
            _built[key] = build_automaton(shared.value)
        return _built[key]

    def arrays(rows) -> pa.Array:
        return pa.array([{"n_words": n, "runs": [{"first": a, "last": b} for a, b in runs], "items": sorted(items)}
                         for n, runs, items in rows],
                        pa.struct({"n_words": pa.int64(),
                                   "runs": pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})),
                                   "items": pa.list_(pa.string())}))

    def first_shard(text: pa.Array) -> pa.Array:
        return arrays(scan(t, passages()) for t in utf8(text))

    def next_shard(text: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for t, before in zip(utf8(text), earlier.to_pylist()):
            n, runs, items = scan(t, passages())
            rows.append((n, merge(runs + [(r["first"], r["last"]) for r in before["runs"]]),
                         items | set(before["items"])))
        return arrays(rows)

    def call(text: Column, *earlier: Column) -> Column:
        function = F.arrow_udf(next_shard if earlier else first_shard, FOUND_TYPE)
        return function(text, *earlier)

    return call


def hit_offsets(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (end exclusive) in the original text of runs of hit words."""
    spans = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    return [(spans[first][0], spans[last][1]) for first, last in runs]


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold any benchmark window; all columns and other rows stay."""
    found = find_overlap(documents, benchmark, F.col("text"))
    return documents.where(F.size(found["runs"]) == 0)
