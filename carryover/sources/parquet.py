"""Parquet extracts of the source and target databases.

Each table is one Parquet file or folder named after the table inside a folder.
Reads use the declared schema, so Spark prunes columns and pushes filters into
the scan and never infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carryover.sources.schemas import EXISTING_SCHEMAS, SOURCE_SCHEMAS
from carryover.session import join_path


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with a schema, columns are bound by name (ignoring case)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_found_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The schema as stored in the file, with no declared schema applied."""
    return spark.read.parquet(table_path(folder, name)).schema


def read_source(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight source tables with their declared schemas."""
    return {name: read_table(spark, folder, name, schema) for name, schema in SOURCE_SCHEMAS.items()}


def read_existing(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rows already in the target, one DataFrame per existing table."""
    return {name: read_table(spark, folder, name, schema) for name, schema in EXISTING_SCHEMAS.items()}
