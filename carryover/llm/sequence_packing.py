"""Pack tokenised documents into training sequences, in order, at well-chosen cuts.

Documents are laid end to end and cut into sequences of at most ``WINDOW`` tokens.
Dynamic programming chooses the cuts: it minimises the padding of all sequences plus a
penalty for every cut inside a document, small after a sentence and larger inside one.
The best sequence before each possible cut is kept in a monotone queue, so the work is
linear in the number of possible cuts.

Sequences are padded to the full window unless their length is a power of two.  The last
sequence of a partition would be mostly padding, so it is split into powers of two.

Each partition is packed by itself, in blocks of bounded size; nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_OF_DOCUMENT = 1
SENTENCE_CUT = 1.0
WORD_CUT = 6.0
WORD_CUT_EVERY = 64
BLOCK_TOKENS = 1 << 18
BATCH_ROWS = 20_000
KNOWN_WORDS = 600_000
SEEN_SLOTS = 1 << 22
IDLE_SECONDS = 2.0

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")

_SENTENCE_END = re.compile(r"[.!?]+(?:</w>)?")
# Characters that str.split takes for white space and tokenizers do not.
_PUNCTUATION = ".,;:!?&#$%*"
_PLAIN_LETTERS_END = "\u0250"  # Latin letters below have one form and one lower case
_NOT_BLANK = "\x1c\x1d\x1e\x1f"


class _Parts(dict):
    """Token ids (as bytes) of word parts, filled on first use.

    Lower-case Latin letters pass the tokenizer's normaliser unchanged and are one
    piece for its model, so they skip the slow general path.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            ids = [token.id for token in self.model.tokenize(part)]
        elif part.isalpha():
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
            ids = [token.id for piece, _ in pieces for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self[part] = found = array("I", ids).tobytes()
        return found


class _Words(dict):
    """Token ids (as bytes) of words, put together from their letters and their punctuation.

    Most different words come up only once, so a word is remembered when it comes up again.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.parts = _Parts(tokenizer)
        self.before: dict[str, bytes] = {}
        self.seen = bytearray(SEEN_SLOTS)

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        if found is None:
            found = self.look_up(word)
            slot = hash(word) & (SEEN_SLOTS - 1)
            if not self.seen[slot]:
                self.seen[slot] = 1
                return found
        self[word] = found
        return found

    def look_up(self, word: str) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        plain = letters.lower()
        # Some letters turn into a letter and a mark in lower case; such words go to the tokenizer whole.
        if not (letters.isalpha() and plain.isalpha() and (letters.isascii() or max(letters) < _PLAIN_LETTERS_END)):
            return array("I", self.parts.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return self.parts[plain] + (self.parts[word[len(letters):]] if len(letters) < len(word) else b"")

    def trim(self, most: int) -> None:
        """Forget the words that have not come up since the last time."""
        if len(self) > most:
            self.before = dict(self)
            self.clear()
            self.seen = bytearray(SEEN_SLOTS)
        if len(self.parts) > most // 4:  # they also hold the parts of words that came up once
            self.parts.clear()


class WordEncoder:
    """Token ids of texts, with a memory for words.

    A lower-casing tokenizer that drops white space gives each word the same ids
    wherever it stands, so known words need no second look.  Whether a tokenizer is of
    that kind is tried on a few words; any other gets whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)
        trial = " One two.\nTWO \u00c9t\u00e9, two 3 "
        self.by_word = self._whole(trial) == b"".join(map(self.words.__getitem__, trial.split()))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values(), default=0) + 2, bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if _SENTENCE_END.fullmatch(token)]] = True

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens."""
        if not self.by_word or any(c in text for c in _NOT_BLANK):
            return np.frombuffer(self._whole(text), np.uint32)
        self.words.trim(KNOWN_WORDS)
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), np.uint32)


class _SharedEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones.

    Workers live on and serve other jobs, so it is dropped once no task has used it for a while.
    """

    def __init__(self):
        self.path, self.encoder, self.timer = None, None, None

    def take(self, path: str) -> WordEncoder:
        if self.timer:
            self.timer.cancel()
        encoder = self.encoder
        if encoder is None or path != self.path:
            encoder = WordEncoder(path)
            self.path, self.encoder = path, encoder
        return encoder

    def release(self) -> None:
        self.timer = Timer(IDLE_SECONDS, self.drop)
        self.timer.daemon = True
        self.timer.start()

    def drop(self) -> None:
        self.encoder = None


_shared = _SharedEncoder()


@contextmanager
def shared_encoder(path: str) -> Iterator[WordEncoder]:
    """The worker's encoder, for the time of one task."""
    try:
        yield _shared.take(path)
    finally:
        _shared.release()


def possible_cuts(document_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, in order, with their penalties."""
    ends = np.union1d(document_ends, sentence_ends)
    gaps = np.diff(ends, prepend=0)
    inside = [np.arange(end - gap + WORD_CUT_EVERY, end, WORD_CUT_EVERY)
              for end, gap in zip(ends[gaps > WORD_CUT_EVERY].tolist(), gaps[gaps > WORD_CUT_EVERY].tolist())]
    places = np.concatenate([ends, *inside])
    penalties = np.full(len(places), WORD_CUT)
    penalties[:len(ends)] = np.where(document_ends[np.searchsorted(document_ends, ends)] == ends, 0.0, SENTENCE_CUT)
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """The ends of the sequences with the least padding and penalties; the last place is always one.

    Places must be no more than ``window`` apart.
    """
    at, before = [0, *places.tolist()], [0] * (len(places) + 1)
    penalty = [0.0, *penalties.tolist()]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # cost plus position, rising; and the place
    for j in range(1, len(at)):
        position = at[j]
        while at[queue[0][1]] < position - window:
            queue.popleft()
        best, before[j] = queue[0]
        value = best + window + penalty[j]  # cost up to here, plus this position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = before[j]
    return chosen[::-1]


def powers_of_two(length: int) -> list[int]:
    """The ends of pieces of falling powers of two that make up ``length``."""
    ends, total = [], 0
    for bit in reversed(range(length.bit_length())):
        if length >> bit & 1:
            total += 1 << bit
            ends.append(total)
    return ends


class _Packer:
    """Packs the documents of one partition, block by block."""

    def __init__(self, encoder: WordEncoder, window: int, first_sequence: int):
        self.encoder, self.window, self.sequence = encoder, window, first_sequence
        self.documents: list[tuple[int | None, int, int, np.ndarray]] = []  # id, tokens, start, ids from there
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
        self.documents.append((doc_id, len(ids), 0, ids))
        self.n_tokens += len(ids)

    def pack(self, is_last: bool) -> pa.Table | None:
        """The pieces of all finished sequences; the unfinished last one waits for more, unless this is the end."""
        if not self.documents:
            return None
        stream = np.concatenate([d[3] for d in self.documents])
        ends = np.cumsum([len(d[3]) for d in self.documents])
        sentence_ends = np.flatnonzero(self.encoder.ends_sentence[stream]) + 1
        cuts = choose_cuts(*possible_cuts(ends, sentence_ends), self.window)
        done = cuts[-2] if len(cuts) > 1 else 0
        if is_last:
            if cuts[-1] - done < self.window:
                cuts = cuts[:-1] + [done + end for end in powers_of_two(cuts[-1] - done)]
            done = cuts[-1]
        else:
            cuts = cuts[:-1]
        table = self._pieces(stream, ends, np.array(cuts, np.int64), done) if done else None
        self.sequence += len(cuts)
        first = int(np.searchsorted(ends, done, "right"))
        rest = self.documents[first:]
        if rest:
            doc_id, n, start, ids = rest[0]
            skip = len(ids) - int(ends[first] - done)
            rest[0] = (doc_id, n, start + skip, ids[skip:])
        self.documents, self.n_tokens = rest, int(ends[-1]) - done
        return table

    def _pieces(self, stream: np.ndarray, ends: np.ndarray, cuts: np.ndarray, done: int) -> pa.Table:
        stops = np.union1d(cuts, ends[ends < done])
        starts = np.concatenate([[0], stops[:-1]])
        document = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right")
        begins = np.concatenate([[0], cuts])[sequence]
        document_begins = np.concatenate([[0], ends])[document]
        skipped = np.array([d[2] for d in self.documents])[document]
        offsets = np.append(starts * 4, done * 4).astype(np.int32)
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(stream)])
        return pa.table({
            "doc_id": pa.array([self.documents[d][0] for d in document], pa.int64()),
            "start": starts - document_begins + skipped, "length": stops - starts, "ids": ids,
            "doc_tokens": pa.array([self.documents[d][1] for d in document], pa.int64()),
            "sequence_id": self.sequence + sequence, "offset": starts - begins})


def pack_sequences(documents: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers.  Every
    document ends with one extra token, also when its text is null or empty, so each
    document, repeated rows included, has a piece.  The file must lie where every
    executor can read it.  Sequence numbers are unique and rise with the partition.
    """
    def pack(batches):
        with shared_encoder(tokenizer_file) as encoder:
            packer = _Packer(encoder, window, TaskContext.get().partitionId() << 33)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    packer.add(doc_id, packer.encoder.encode(text.as_py() or ""))
                    if packer.n_tokens >= BLOCK_TOKENS and (table := packer.pack(is_last=False)):
                        yield from table.to_batches(BATCH_ROWS)
            if table := packer.pack(is_last=True):
                yield from table.to_batches(BATCH_ROWS)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)
