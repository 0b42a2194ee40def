"""Small helpers that the corpus operators share: text columns inside Arrow functions, and draws by id."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


# ASCII letters in lower case, digits and the bytes of non-ASCII characters stay; all else separates.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_FOLD).split()


def struct(**columns: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that is never learned from: crc32 of the id as text, mod 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drawn(key: Column, share: float) -> Column:
    """True for about ``share`` of the keys, the same on every run; any share above 0 draws some of enough keys."""
    return F.xxhash64(key) <= F.lit(int(min(share, 1.0) * 2 ** 64) - 2 ** 63 - 1)
