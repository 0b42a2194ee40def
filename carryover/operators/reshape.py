"""Reshaping rows to a target schema: mapping, casting, defaults, widths, paging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.sources.schemas import WIDTH_METADATA_KEY


def map_columns(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Select target columns from expressions or source column names, in mapping order."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(target)
                       for target, src in mapping.items()])


def fill_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Add the schema's columns that ``df`` lacks, with their default or NULL.

    A column that ``df`` supplies keeps its values, NULLs included.
    """
    defaults = defaults or {}
    present = {c.lower() for c in df.columns}
    out = df
    for field in schema.fields:
        if field.name.lower() not in present:
            out = out.withColumn(field.name, F.lit(defaults.get(field.name)).cast(field.dataType))
    return out


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and cast them to the schema's types, in schema order.

    With ANSI mode on, a value that does not fit its type raises instead of
    turning NULL.  Column metadata (such as a widened width) is re-attached.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                       for f in schema.fields])


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Fill missing columns and cast to ``schema``."""
    return cast_to_schema(fill_defaults(df, schema, defaults), schema)


def widen_schema(schema: T.StructType, widths: dict[str, int],
                 current: dict[str, int] | None = None) -> T.StructType:
    """Record new string widths in column metadata; a width may only grow."""
    current = current or {}
    fields = []
    for f in schema.fields:
        if f.name in widths:
            new = widths[f.name]
            old = current.get(f.name, (f.metadata or {}).get(WIDTH_METADATA_KEY))
            if old is not None and new < old:
                raise ValueError(f"refusing to narrow {f.name} from {old} to {new}")
            f = T.StructField(f.name, f.dataType, f.nullable, {**(f.metadata or {}), WIDTH_METADATA_KEY: new})
        fields.append(f)
    return T.StructType(fields)


def widen_columns(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Attach widened widths to ``df``'s columns; values do not change."""
    return cast_to_schema(df, widen_schema(df.schema, widths))


def drop_lineage(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove helper columns that hold source keys."""
    return df.drop(*columns)


def page_rows(df: DataFrame, order_by: list[str], size: int, pages: int) -> DataFrame:
    """The first ``pages`` pages of ``size`` rows in the given total order.

    Adds ``page`` (0-based) and ``row_in_page`` (1-based).  Only the first
    ``size * pages`` rows are ever sorted in one place (a top-k), so the cost is
    bounded by the page count, not the table.
    """
    limit = size * pages
    head = df.orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.orderBy(*order_by)) - 1
    return (head.withColumn("_pos", position)
            .select((F.col("_pos") / size).cast("int").alias("page"),
                    ((F.col("_pos") % size) + 1).cast("int").alias("row_in_page"), *df.columns))
