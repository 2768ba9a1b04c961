"""A kept copy of made-up tables follows its source; connection settings reach database reads."""

import datetime
import os

from pyspark.sql.readwriter import DataFrameReader

from pennant import schemas
from pennant.sources import copies, jdbc
from pennant.sources.tables import SPLIT_COLUMNS, read_table
from tests.builders import daily_team, write_tables


def rows(table):
    return sorted(map(str, table.collect()))


def on(day, row):
    return (*row[:-1], datetime.datetime(2026, 4, day))


def test_copy_follows_its_source(spark, scratch):
    first, later = on(1, daily_team(1, 1, 1, 1, 5)), on(2, daily_team(1, 1, 1, 2, 6))
    fixed = {"team": [(1, "A"), (2, None)], "email_list": [("a@x", 1, None, None, None)] * 3}
    old = write_tables(spark, os.path.join(scratch, "old"), team_score=[first, first, later, on(13, daily_team(2, 1, 3, 1, 1))], **fixed)
    new = write_tables(spark, os.path.join(scratch, "new"), team_score=[first, later, on(2, daily_team(1, 1, 1, 2, None)), on(24, daily_team(4, 1, 9, 1, 1))], **fixed)
    target = os.path.join(scratch, "copy")

    def refresh(source):
        found = {tuple(r) for r in copies.refresh_copy(spark, source, target).collect()}
        for name in schemas.TABLES:
            assert rows(read_table(spark, f"copy:{target}", name)) == rows(read_table(spark, source, name)), name
        return found

    scores = "matchup_scoring_period_team"
    assert refresh(old) == {("team", None, 2, 0), ("email_list", None, 3, 0), (scores, 1, 3, 0), (scores, 2, 1, 0)}
    assert refresh(old) == set()
    assert refresh(new) == {(scores, 1, 1, 1), (scores, 2, 0, 1), (scores, 4, 1, 0)}
    assert sorted(os.listdir(f"{target}/version=00000003")) == [f"{scores}.parquet", "parts.parquet"]
    # A refresh that stopped before its manifest: the copy is as before.
    os.makedirs(f"{target}/version=00000004/{scores}.parquet")
    assert rows(read_table(spark, f"copy:{target}", scores)) == rows(read_table(spark, new, scores))
    assert refresh(old) == {(scores, 1, 1, 1), (scores, 2, 1, 0), (scores, 4, 0, 1)}


def test_values_that_change_places_with_a_null_are_changes(spark, scratch):
    """Day 5 without a slot becomes slot 5 without a day."""
    at = datetime.datetime(2026, 4, 1)
    old = write_tables(spark, os.path.join(scratch, "old"), player_score=[(1, 1, 1, 1, 5, None, "daily", None, at)])
    new = write_tables(spark, os.path.join(scratch, "new"), player_score=[(1, 1, 1, 1, None, 5, "daily", None, at)])
    copies.refresh_copy(spark, old, f"{scratch}/copy")
    found = [tuple(r) for r in copies.refresh_copy(spark, new, f"{scratch}/copy").collect()]
    assert found == [("matchup_scoring_period_player", 1, 1, 1)]


def test_rows_are_compared_without_moving_them_whole(spark, small_dir):
    table = read_table(spark, small_dir, "matchup_scoring_period_team")
    changes = copies.row_changes(table, table.where("points > 0"), "scores")
    plan = changes._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [step for step in plan if "Aggregate" in step and "loaded_at" in step]
    assert sum(r.rows_added for r in changes.collect()) == table.where("points > 0 IS NOT TRUE").count()


def test_connection_settings_reach_every_read(spark, monkeypatch):
    given, table = [], {}
    monkeypatch.setattr(DataFrameReader, "options", lambda self, **o: given.append(o) or self)
    monkeypatch.setattr(DataFrameReader, "load", lambda self: table["bounds"] if "AS lo" in given[-1]["dbtable"] else table["rows"])
    table["bounds"] = spark.createDataFrame([(1, 9)], "lo long, hi long")
    spark.conf.set(f"{jdbc.PROPERTIES}user", "reader")
    spark.conf.set(f"{jdbc.PROPERTIES}password", "made up for this test")
    try:
        for name, declared in (schemas.TABLES | schemas.SETTINGS).items():
            table["rows"] = spark.createDataFrame([], declared)
            given.clear()
            assert read_table(spark, "jdbc:some:database", name).columns == declared.names
            assert len(given) == (2 if name in SPLIT_COLUMNS else 1)
            assert all((o["user"], o["password"]) == ("reader", "made up for this test") for o in given)
    finally:
        spark.conf.unset(f"{jdbc.PROPERTIES}user")
        spark.conf.unset(f"{jdbc.PROPERTIES}password")
