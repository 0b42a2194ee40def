"""Positions of pattern matches as DataFrame expressions.

Spark's regular-expression functions return what matched, not where.  Splitting the
text at the same pattern gives the lengths of the gaps, and the two together give the
position of every match in code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str | Column],
                 hints: dict[str, str] | None = None) -> DataFrame:
    """Add one array column of ``SPAN`` per pattern: its leftmost matches that do not overlap.

    ``hints`` may name a fixed string without which a pattern cannot match; texts
    that lack it are not searched.  Texts are searched once, and split only if
    something matched.
    """
    none = F.array().cast("array<string>")

    def values(name: str, pattern) -> Column:
        found = F.regexp_extract_all(F.col(text), _pattern(pattern), F.lit(0))
        hint = (hints or {}).get(name)
        return F.when(F.contains(F.col(text), F.lit(hint)), found).otherwise(none) if hint else found

    rows = rows.withColumns({name: values(name, p) for name, p in patterns.items()})
    return rows.withColumns({
        name: F.when(F.size(name) > 0, _located(F.split(F.col(text), _pattern(p), -1), F.col(name)))
        .otherwise(F.array().cast(f"array<{SPAN}>")) for name, p in patterns.items()})


def _pattern(pattern: str | Column) -> Column:
    return F.lit(pattern) if isinstance(pattern, str) else pattern


def _located(gaps: Column, values: Column) -> Column:
    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(found: Column, pair: Column) -> Column:
        begin = found["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, add, lambda found: found["spans"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; spans need the fields kind, start and end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def tagged(kinds: dict[str, Column], by_start: bool) -> Column:
    """One array of (kind, start, end) from an array per kind, by start first or by kind first."""
    def of(rank: int, kind: str, spans: Column) -> Column:
        def fields(s: Column) -> list[Column]:
            order = [s["start"].alias("start"), F.lit(rank).alias("rank")]
            return [*(order if by_start else reversed(order)), s["end"].alias("end"), F.lit(kind).alias("kind")]
        return F.transform(spans, lambda s: F.struct(*fields(s)))

    return F.array_sort(F.concat(*[of(rank, kind, spans) for rank, (kind, spans) in enumerate(kinds.items())]))


def replaced(text: Column, spans: Column, placeholder) -> Column:
    """The text with every span replaced; ``spans`` are sorted by start and may overlap.

    ``placeholder`` gives the replacement for a span.  Of spans that overlap, the
    first one's replacement stands for all.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        parts = F.when(span["start"] >= done["at"],
                       F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                                                       placeholder(span)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, add,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    )).otherwise(text)


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
