"""HTML text as column expressions, and ordered folds of fragments into documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    """HTML-escape text: & < > " ' become entities; NULL becomes empty text."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def tag(name: str, inner: Column) -> Column:
    """`<name>inner</name>`."""
    return F.concat(F.lit(f"<{name}>"), inner, F.lit(f"</{name}>"))


def cells(kind: str, values: Sequence[Column]) -> Column:
    """One table row of `kind` ('td' or 'th') cells from already-rendered texts."""
    return F.concat(F.lit("<tr>"), *[tag(kind, v) for v in values], F.lit("</tr>"))


def _fold_expr(order: Column, text: Column, sep: str) -> Column:
    pieces = F.sort_array(F.collect_list(F.struct(order.alias("o"), text.alias("t"))))
    return F.array_join(F.transform(pieces, lambda x: x["t"]), sep)


def ordered_fold(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    out_col: str,
    sep: str = "",
    chunk_width: int | None = None,
) -> DataFrame:
    """Concatenate `text_col` per `keys` in `order_col` order, one row per group.

    `order_col` should be unique within a group. With `chunk_width`, `order_col` must be
    integral and the fold runs in two levels: first per run of `chunk_width` consecutive order
    values, then over the chunks. No task then sorts more than one chunk's rows, which keeps a
    very large group (one league with a tenth of all teams) from landing on a single task.
    """
    if chunk_width is None:
        return df.groupBy(*keys).agg(_fold_expr(F.col(order_col), F.col(text_col), sep).alias(out_col))
    chunk = F.floor(F.col(order_col) / F.lit(chunk_width)).alias("_chunk")
    partial = df.groupBy(*keys, chunk).agg(
        _fold_expr(F.col(order_col), F.col(text_col), sep).alias("_text")
    )
    return partial.groupBy(*keys).agg(_fold_expr(F.col("_chunk"), F.col("_text"), sep).alias(out_col))
