"""Column functions for text: widths in UTF-16 units, contact names, name keys.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units, as a database NVARCHAR counts it.

    A character outside the Basic Multilingual Plane (an emoji) counts 2.
    NULL stays NULL.
    """
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def contact_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL.

    Nothing is trimmed or folded.  ``concat`` (not ``concat_ws``) gives the NULL
    rule, and an empty string joins like any other value.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def name_key(c: Column | str) -> Column:
    """A name with surrounding white space removed and lower-cased.

    Inner blanks and accents are kept.  White space here means spaces, tabs and
    line breaks (and other Unicode white space) at either end.
    """
    stripped = F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(stripped)


def digits_text(c: Column | str) -> Column:
    """An integer key in plain decimal digits."""
    return _col(c).cast("string")
