"""The skew-safe rank and ordinal helpers agree with plain windows on random groups, and the
text helpers format as the recap prints."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from pennant.functions import columns as C
from pennant.functions import html as H
from pennant.operators.ranking import ordinal_desc, rank_ascending


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    return [
        (rnd.randint(1, 3), i, None if rnd.random() < 0.1 else float(rnd.randint(-5, 5)), rnd.randint(0, 6))
        for i in range(n)
    ]


def test_rank_matches_window_rank(spark):
    df = spark.createDataFrame(_random_rows(1), "g int, id long, v double, w int")
    got = rank_ascending(df, ["g"], "v", "r", "n").select("id", "r", "n")
    ref = df.select(
        "id",
        F.rank().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())).alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
    )
    assert sorted(got.collect()) == sorted(ref.collect())


def test_ordinal_matches_row_number(spark):
    df = spark.createDataFrame(_random_rows(2), "g int, id long, v double, w int")
    got = ordinal_desc(df, ["g"], "w", "id", "o", bucket_width=16).select("id", "o")
    ref = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(F.col("w").desc(), "id")).alias("o"))
    assert sorted(got.collect()) == sorted(ref.collect())


def test_number_and_line_format(spark):
    rows = spark.createDataFrame(
        [(Decimal("12.50"),), (Decimal("-3.00"),), (Decimal("0.00"),), (None,), (Decimal("100.00"),), (Decimal("-0.25"),)],
        "p decimal(22,2)",
    )
    got = [r[0] for r in rows.select(C.plain_number(F.col("p"))).collect()]
    assert got == ["12.5", "-3", "0", "", "100", "-0.25"]
    line = rows.limit(1).select(C.player_line(F.lit("Ann Lee"), F.col("p"))).first()[0]
    assert line == "Ann Lee (12.5 pts)"


def test_escape(spark):
    # made-up text with every character that must be escaped
    df = spark.createDataFrame([("A&B <x> \"q\" 'a'",), (None,)], "s string")
    assert [r[0] for r in df.select(H.escape(F.col("s"))).collect()] == [
        "A&amp;B &lt;x&gt; &quot;q&quot; &#39;a&#39;",
        "",
    ]


def test_two_level_fold_keeps_order(spark):
    df = spark.createDataFrame([(1, i, f"<{i}>") for i in range(50)], "g int, o int, t string")
    one = H.ordered_fold(df, ["g"], "o", "t", "out").first().out
    two = H.ordered_fold(df, ["g"], "o", "t", "out", chunk_width=7).first().out
    assert one == two == "".join(f"<{i}>" for i in range(50))


def test_salted_join_equals_plain_join(spark):
    from pennant.operators.skew import salted_join

    large = spark.createDataFrame(_random_rows(3, 600), "g int, id long, v double, w int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "g int, label string")
    for how in ("inner", "left", "left_semi"):
        salted = salted_join(large, small, ["g"], how)
        plain = large.join(small, ["g"], how)
        assert sorted(salted.select(*plain.columns).collect()) == sorted(plain.collect()), how
