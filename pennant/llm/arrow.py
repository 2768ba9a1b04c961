"""Small helpers for Python steps that stream Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 2_000_000


def small(df: DataFrame, rows: int) -> DataFrame:
    """`df` marked for broadcast if its `rows` short rows are few enough, else as it is."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def unused(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores in front as it takes to differ from the columns of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def of_text(text: Column, schema: str, function: Callable) -> Column:
    """A struct column of `schema`, computed by `function(text or "") -> tuple` for each row.

    Only the text goes through Python; the row's other columns stay where they are.
    """
    names = StructType.fromDDL(schema).names

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(t or "") for t in texts], columns=names)

    run.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    # Not deterministic for the optimiser, which would else compute it once more for each filter.
    return F.pandas_udf(run, schema).asNondeterministic()(text)


def declared(df: DataFrame, columns: tuple[str, ...]) -> str:
    """The columns as the end of a schema string, with a leading comma each."""
    return "".join(f", `{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def map_rows(df: DataFrame, schema: str, function: Callable, size: int = 512) -> DataFrame:
    """Apply `function(*columns) -> columns` to slices of `size` rows; columns are Python lists."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                out = function(*(c.to_pylist() for c in batch.slice(start, size).columns))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, keys: list[str], order: list[str], schema: str, function: Callable) -> DataFrame:
    """Apply `function(key, rows) -> rows` to the rows of each key; rows are lists of tuples.

    The rows are dealt out and sorted by key, and each task streams through its groups, so many
    small groups cost little. The caller bounds the size of a group.
    """
    width, columns = len(keys), [*keys, *[c for c in df.columns if c not in keys]]
    target = to_arrow_schema(StructType.fromDDL(schema))

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(target)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group, out = None, [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:width] != key:
                    if group:
                        out += function(key, group)
                    key, group = row[:width], []
                group.append(row[width:])
                if len(out) > 4096:
                    yield packed(out)
                    out = []
        if group:
            out += function(key, group)
        yield packed(out)

    dealt = df.select(*columns).repartition(*keys).sortWithinPartitions(*keys, *order)
    return dealt.mapInArrow(run, schema)
