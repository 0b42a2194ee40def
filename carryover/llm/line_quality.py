"""Line-first cleaning: judge each line, remove the failures, then judge what is left of the document.

A line is removed if it is a menu (words separated by bars), has no sentence
punctuation, as titles and menu entries have none, is loaded with symbols, shouts, or
repeats an earlier line.  Of a line with a licence or site notice, only the sentences
that carry the notice are removed.
A document is rejected if too much of its text is in removed lines, or if it
fails the counts that hold for a whole text: too few words, or too many words in
five-word windows that the text repeats.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.llm.columns import struct, utf8

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.20
REPEAT_WINDOW = 5
MAX_LOST_SHARE = 0.50
MAX_SYMBOL_SHARE = 0.10
MIN_BARS = 3
MIN_SHOUTED_WORDS = 5

# Phrases of licence headers, cookie notices and navigation, matched in lower case.
NOTICE = re.compile(
    rb"licensed under|all rights reserved|copyright \(c\)|terms of (use|service)|privacy policy|accept cookies|"
    rb"cookie settings|javascript is disabled|click here|skip to content|back to top|sign up for|log ?in to|"
    rb"subscribe to our|share (this|on)")

# Marks that end a sentence in one script or another.  Thai, Lao, Khmer and Burmese text needs none.
SENTENCE_MARK = re.compile("[.!?\u2026\u3002\uff01\uff1f\uff0e\uff61\u061f\u06d4\u0964\u0965\u0589\u1362\u1367"
                           "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")
_SENTENCE_GAP = re.compile(rb"(?:(?<=[.!?])|(?<=[.!?][\"')]))[ \t]+|(?<=\xe3\x80\x82)")

ASSESSMENT_TYPE = ("struct<n_words:bigint, word_chars:bigint, n_symbols:bigint, n_dup_lines:bigint, "
                   "n_repeat_words:bigint, lost_chars:bigint, clean_text:string>")

_SPACE = b"\t\n\x0b\x0c\r "
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))


def characters(text: bytes) -> int:
    """Code points in UTF-8 text."""
    return len(text.translate(None, _CONTINUATION)) if not text.isascii() else len(text)


def repeated_words(parts: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more, its first occurrence included."""
    windows = list(zip(*(parts[i:] for i in range(REPEAT_WINDOW))))
    seen: set = set()
    twice: set = set()
    if len(set(windows)) == len(windows):
        return 0
    for window in windows:
        (twice if window in seen else seen).add(window)
    covered = covered_to = 0
    for start, window in enumerate(windows):
        if window in twice:
            covered += start + REPEAT_WINDOW - max(start, covered_to)
            covered_to = start + REPEAT_WINDOW
    return covered


def fails(line: bytes, parts: list[bytes]) -> bool:
    """Whether a line with words is a menu, symbol noise, shouting or no sentence."""
    size = sum(map(len, parts))
    n_symbols = len(line) - len(line.translate(None, _SYMBOLS))
    if line.count(b"|") >= MIN_BARS or n_symbols > MAX_SYMBOL_SHARE * size:
        return True
    if len(parts) >= MIN_SHOUTED_WORDS and line.isupper():
        return True
    return b"." not in line and SENTENCE_MARK.search(line.decode()) is None


def without_notices(line: bytes) -> bytes:
    """The line without the sentences that carry a notice."""
    if not NOTICE.search(line.lower()):
        return line
    return b" ".join(s for s in _SENTENCE_GAP.split(line) if not NOTICE.search(s.lower()))


def assess(text: bytes) -> tuple[int, int, int, int, int, int, bytes]:
    """The fields of ``ASSESSMENT_TYPE`` for one text."""
    parts = text.split()
    earlier: set[bytes] = set()
    kept, n_repeats, lost = [], 0, 0
    for line in text.split(b"\n"):
        line_parts = line.split()
        if not line_parts:
            kept.append(line)
        elif line in earlier:
            n_repeats += 1
            lost += characters(b"".join(line_parts))
        else:
            earlier.add(line)
            rest = b"" if fails(line, line_parts) else without_notices(line)
            if rest is not line:
                lost += characters(b"".join(line_parts)) - characters(b"".join(rest.split()))
            if rest:
                kept.append(rest)
    return (len(parts), characters(text.translate(None, _SPACE)), len(text) - len(text.translate(None, _SYMBOLS)),
            n_repeats, repeated_words(parts), lost, b"\n".join(kept))


def line_assessment(text: Column) -> Column:
    """Counts of a text and of its removed lines, and the text that is left.

    Null counts as an empty text: no words, nothing removed, an empty result.
    """
    return F.arrow_udf(_assess_column, ASSESSMENT_TYPE)(text)


def _assess_column(text: pa.Array) -> pa.Array:
    columns = list(zip(*map(assess, utf8(text)))) or [()] * 7
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars")
    return struct(**{n: pa.array(c, pa.int64()) for n, c in zip(names, columns)},
                  clean_text=pa.array(columns[6], pa.binary()).cast(pa.string()))


def fails_counts(found: Column) -> Column:
    """Whether a document fails the counts over its whole text."""
    return ((found["n_words"] < MIN_WORDS)
            | (100 * found["n_repeat_words"] > int(100 * MAX_REPEATED_SHARE) * found["n_words"]))


def is_kept(found: Column) -> Column:
    """Whether a document passes: the whole-text counts hold and its lines lost no more than the limit."""
    return ~fails_counts(found) & (found["lost_chars"] <= MAX_LOST_SHARE * found["word_chars"])
