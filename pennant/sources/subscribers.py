"""Subscriber intake: conform submitted rows to the subscriber table.

A row is rejected when its address is NULL, empty or longer than 255 characters; rejected
rows go to a quarantine with the reason. Columns absent from the submission get their
defaults (active 1, test 0, both timestamps the load time); explicit NULLs stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import config, schemas

# Values of flag columns absent from a submission.
DEFAULT_FLAGS = {"is_active": 1, "is_test_email": 0}


def _with_defaults(raw: DataFrame, load_time) -> DataFrame:
    out = raw
    present = set(raw.columns)
    for name in ("email", "is_active", "is_test_email", "added_at", "modified_at"):
        if name in present:
            continue
        if name == "email":
            out = out.withColumn(name, F.lit(None).cast("string"))
        elif name in DEFAULT_FLAGS:
            out = out.withColumn(name, F.lit(DEFAULT_FLAGS[name]).cast("int"))
        else:
            out = out.withColumn(name, load_time)
    return out


def rejection_reason(email: F.Column, max_length: int = config.MAX_EMAIL_LENGTH) -> F.Column:
    """Why an address is refused, or NULL when it is accepted."""
    return (
        F.when(email.isNull(), F.lit("email missing"))
        .when(email == "", F.lit("email empty"))
        .when(F.length(email) > max_length, F.lit(f"email longer than {max_length} characters"))
    )


def conform_subscribers(raw: DataFrame, load_time: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split submitted rows into (accepted, rejected).

    accepted has the five subscriber columns with their declared types, one row per accepted
    input row, unchanged (no trimming or case change, repeats kept). rejected has the same
    columns plus `reason`.
    """
    stamp = load_time if load_time is not None else F.localtimestamp()
    full = _with_defaults(raw, stamp)
    typed = full.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.EMAIL_LIST.fields]
    ).withColumn("reason", rejection_reason(F.col("email")))
    accepted = typed.where(F.col("reason").isNull()).drop("reason")
    rejected = typed.where(F.col("reason").isNotNull())
    return accepted, rejected


def enforce_subscriber_rules(accepted: DataFrame) -> DataFrame:
    """Fail the write if any row breaks the table rules (address present, at most 255)."""
    bad = rejection_reason(F.col("email"))
    return accepted.withColumn(
        "email", F.when(bad.isNull(), F.col("email")).otherwise(F.raise_error(F.concat(F.lit("subscriber rule: "), bad)))
    )


def write_subscribers(accepted: DataFrame, rejected: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the conformed table (rules enforced row by row) and the quarantine."""
    enforce_subscriber_rules(accepted).write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
