"""Relational databases as source and target, through Spark's JDBC data source.

Reads split a table into key ranges that are fetched in parallel, one task
per range.  Ranges come from explicit cut values (for example the approximate
quantiles a profile run computed) as ``predicates``, so uneven key gaps do not
produce uneven tasks; without cuts, Spark's stride split over the key's minimum
and maximum is used.  Every range is closed on one side and open on the other,
and a last predicate takes NULL keys, so no row is read twice or lost.

Appends write only new rows with batched inserts; widened string columns are
declared with ``createTableColumnTypes`` when the job creates a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carryover.sources.schemas import WIDENED_COLUMNS

FETCH_SIZE = 10_000
BATCH_SIZE = 10_000


def range_predicates(key: str, cuts: list) -> list[str]:
    """WHERE clauses covering every value of ``key`` once, split at ``cuts``."""
    cuts = sorted(set(cuts))
    if not cuts:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    preds = [f"{key} <= {cuts[0]}"]
    preds += [f"{key} > {lo} AND {key} <= {hi}" for lo, hi in zip(cuts, cuts[1:])]
    preds += [f"{key} > {cuts[-1]}", f"{key} IS NULL"]
    return preds


def read_table(spark: SparkSession, url: str, table: str, key: str, schema: T.StructType,
               properties: dict[str, str], cuts: list | None = None, partitions: int = 64) -> DataFrame:
    """Read a whole table in parallel key ranges, with the declared column types.

    Timestamps are read without a zone (``preferTimestampNTZ``), decimals keep
    their declared precision, and the source is only read.
    """
    props = {"fetchsize": str(FETCH_SIZE), "preferTimestampNTZ": "true",
             "customSchema": ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields),
             **properties}
    columns = ", ".join(f.name for f in schema.fields)
    query = f"(SELECT {columns} FROM {table}) src"
    if cuts is not None:
        df = spark.read.jdbc(url, query, predicates=range_predicates(key, cuts), properties=props)
    else:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                                 properties=props | {"customSchema": "lo BIGINT, hi BIGINT"}).first()
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, query, properties=props)
        else:
            df = spark.read.jdbc(url, query, column=key, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def column_types(table: str, schema: T.StructType) -> str:
    """``createTableColumnTypes`` text that declares the widened widths of ``table``."""
    widths = {column: width for t, column, width in WIDENED_COLUMNS if t == table}
    return ", ".join(f"{name} VARCHAR({width})" for name, width in widths.items() if name in schema.names)


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], target: str | None = None
                ) -> None:
    """Append ``df`` to a database table with batched inserts, one writer per partition."""
    props = {"batchsize": str(BATCH_SIZE), **properties}
    types = column_types(target or table, df.schema)
    writer = df.write.mode("append")
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=props)
