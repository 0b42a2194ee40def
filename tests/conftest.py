"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from carryover.session import build_session

TABLES = ("music_genre", "music_artist", "music_album", "music_track", "music_employee", "music_customer",
          "music_invoice", "music_invoice_line", "trade_employees", "trade_customers", "trade_orders",
          "trade_suppliers")


def read_frame(path: str):
    """A Parquet file as pandas with Arrow types, so nullable integers stay integers."""
    import pandas as pd
    import pyarrow.parquet as pq
    return pq.read_table(path).to_pandas(types_mapper=pd.ArrowDtype)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                              "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carryover-test-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


class Near(float):
    """A float that equals another within a small relative tolerance, as sums may be added up in any order."""

    def __eq__(self, other):
        return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    __hash__ = None

    def __repr__(self):
        return f"{float(self):.6g}"


def normalize(value):
    if isinstance(value, float):
        return Near(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    result = con.execute(sql)
    names = [d[0].lower() for d in result.description]
    index = [names.index(c.lower()) for c in columns]
    return sorted((tuple(normalize(r[i]) for i in index) for r in result.fetchall()), key=repr)
