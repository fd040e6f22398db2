"""Compare a Spark DataFrame with a DuckDB query result as multisets.

Timestamps are compared as epoch microseconds, dates as ISO text, doubles
with a relative tolerance (the engines sum in different orders) and NaN
equal to NaN.
"""

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, TimestampType

TABLES = ("watchlist", "bar_history", "tick_topic", "bronze_ticks", "silver_ticks")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(f"SELECT * FROM ({sql})")
    cols = rel.columns
    types = [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        q = f'"{c}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, BinaryType):
            c = c.cast("string")
        exprs.append(c.alias(f.name))
    return df.columns, [tuple(r) for r in df.select(*exprs).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    return v


def assert_same_rows(df: DataFrame, sql: str, folder: str, columns: list[str] | None = None) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    if columns is not None:
        assert s_cols == columns, (s_cols, columns)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    sc = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    dc = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = sc - dc
    only_duck = dc - sc
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} vs {len(d_rows)} rows; spark only {list(only_spark.items())[:5]}; "
        f"duckdb only {list(only_duck.items())[:5]}"
    )
    return len(s_rows)
