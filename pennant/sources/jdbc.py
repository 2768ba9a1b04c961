"""Reading a score table from a relational database over JDBC, in parallel range splits.

The read is split on a numeric column into `num_partitions` ranges, each fetched by its own
task; rows whose split column is NULL go to the first range, so every row is read exactly
once. Column types are fixed by the declared schema (JDBC `customSchema`) and checked again
after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant import schemas


def custom_schema(schema: T.StructType) -> str:
    """The JDBC `customSchema` text of a declared schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


# Session settings that start so are passed to every database read, such as spark.pennant.jdbc.user.
PROPERTIES = "spark.pennant.jdbc."


def connection_properties(spark: SparkSession) -> dict[str, str]:
    """Connection properties from the session's settings."""
    return {key.removeprefix(PROPERTIES): value for key, value in dict(spark.conf.getAll).items() if key.startswith(PROPERTIES)}


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of `column`, computed by the database in one small query."""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", **properties)
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return 0, 0
    return int(lo), int(hi)


def jdbc_options(
    url: str,
    table: str,
    schema: T.StructType,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    fetch_size: int = 10000,
    properties: dict | None = None,
) -> dict[str, str]:
    """Reader options for a range-split read of `table`."""
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(max(upper, lower + 1)),
        "numPartitions": str(max(1, num_partitions)),
        "fetchsize": str(fetch_size),
        "customSchema": custom_schema(schema),
        "preferTimestampNTZ": "true",
        **(properties or {}),
    }


def declared_names(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename columns to the declared names they match without regard to case: some databases
    report unquoted names in upper case."""
    names = {f.name.lower(): f.name for f in schema.fields}
    return df.toDF(*[names.get(c.lower(), c) for c in df.columns])


def _declared(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    df = declared_names(df, schema)
    schemas.check_schema(df.schema, schema, table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str = "matchup_scoring_period_player",
    schema: T.StructType = schemas.PLAYER_SCORE,
    column: str | None = "team_id",
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read `table` with its declared schema, split on `column` into range partitions.

    The default split column is team_id: team ids are spread over a wide range and each team
    holds a bounded roster, while splitting on league_id would put the largest league into
    one task. Without a column, one task reads the table. `properties` (user, password, ...) go before
    those of the session, see `connection_properties`.
    """
    props = {**connection_properties(spark), **(properties or {})}
    if column is None:
        plain = {"url": url, "dbtable": table, "customSchema": custom_schema(schema), "preferTimestampNTZ": "true", **props}
        return _declared(spark.read.format("jdbc").options(**plain).load(), schema, table)
    lower, upper = bounds if bounds is not None else split_bounds(spark, url, table, column, props)
    df = spark.read.format("jdbc").options(
        **jdbc_options(url, table, schema, column, lower, upper, num_partitions, properties=props)
    ).load()
    return _declared(df, schema, table)
