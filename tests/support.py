"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal
from importlib import resources

import duckdb
from pyspark.sql import DataFrame

from pennant.schemas import SETTINGS, TABLES


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def norm(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duck_result(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in [*TABLES, *SETTINGS]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    names, expected = duck_result(sql, tables_dir)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
