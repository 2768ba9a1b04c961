"""Table loading, schema checks, stored queries and the JDBC read options."""

from __future__ import annotations

import pytest

from pennant import jobs, schemas
from pennant.sources import jdbc, snapshot
from pennant.sources.snapshot import snapshot_folder
from pennant.sources.stored_queries import run_named_query, stored_names
from pennant.sources.versions import latest_version
from pennant.sources.tables import load_tables, read_table
from tests.builders import write_tables
from tests.support import spark_rows


def test_declared_schema_on_load(spark, small_dir):
    for name, declared in schemas.TABLES.items():
        df = read_table(spark, small_dir, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in declared.fields]


def test_schema_mismatch_is_refused(spark, scratch):
    spark.createDataFrame([(1, "x")], "team_id string, team_name string").write.parquet(f"{scratch}/team.parquet")
    with pytest.raises(schemas.SchemaMismatch):
        read_table(spark, scratch, "team")


def test_league_restriction_reaches_the_scan(spark, medium_dir):
    t = load_tables(spark, medium_dir, league_ids=[24601])
    plan = t.player_score._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "league_id" in plan.split("PushedFilters")[1][:200]


def test_jdbc_scan_without_database_reads_the_stored_copy(spark, small_dir):
    df = jobs.jdbc_scan(spark, small_dir)
    assert df.count() == spark.read.parquet(f"{small_dir}/matchup_scoring_period_player.parquet").count()
    assert df.schema == read_table(spark, small_dir, "matchup_scoring_period_player").schema


def test_jdbc_options():
    opts = jdbc.jdbc_options("jdbc:x", "t", schemas.PLAYER_SCORE, "team_id", 10, 10, 8)
    assert opts["partitionColumn"] == "team_id" and opts["numPartitions"] == "8"
    assert int(opts["upperBound"]) > int(opts["lowerBound"])
    assert opts["customSchema"].startswith("league_id BIGINT, matchup_id BIGINT")
    assert "points DECIMAL(12,2)" in opts["customSchema"]


STORED_JOBS = {
    "current_week": jobs.current_week,
    "luck_chart": jobs.luck_standings,
    "matchup": jobs.week_matchups,
    "player_weekly_performance": jobs.player_weekly,
    "team_weekly_performance": jobs.team_daily,
}


@pytest.mark.parametrize("name", STORED_JOBS)
def test_stored_queries_match_the_jobs(spark, odd_dir, name):
    assert stored_names() == sorted(STORED_JOBS)
    stored = jobs.named_query(spark, odd_dir, name)
    direct = STORED_JOBS[name](spark, odd_dir)
    assert sorted(spark_rows(stored), key=repr) == sorted(spark_rows(direct.select(*stored.columns)), key=repr)


def test_stored_query_binds_parameters(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    games = run_named_query(spark, t, "matchup", league_ids=[24601], week=3).collect()
    assert games and {(r.league_id, r.matchup_period_id) for r in games} == {(24601, 3)}


def test_stored_query_batch_counts_the_rows_of_every_query(spark, odd_dir, scratch):
    counts = jobs.stored_query_batch(spark, odd_dir, target=scratch).collect()
    leagues = {r.league_id for r in jobs.current_week(spark, odd_dir).collect() if r.week_num is not None}
    assert {(r.query_name, r.league_id) for r in counts} == {(n, x) for n in STORED_JOBS for x in leagues}
    folder = latest_version(spark, scratch, "row_counts")
    stored = spark.read.parquet(f"{folder}/matchup.parquet")
    assert sum(r.num_rows for r in counts if r.query_name == "matchup") == stored.count()


def test_snapshot_replaces_the_copy_and_feeds_the_analyses(spark, odd_dir, scratch):
    first = spark_rows(jobs.database_snapshot(spark, odd_dir, scratch))
    assert spark_rows(jobs.database_snapshot(spark, odd_dir, scratch)) == first
    assert [r[0] for r in first] == list(schemas.TABLES)
    for name, rows, distinct in first:
        source = read_table(spark, odd_dir, name)
        assert (rows, distinct) == (source.count(), source.distinct().count())
    copy = snapshot_folder(spark, scratch)
    assert copy.endswith("version=00000002")
    assert sorted(spark_rows(jobs.luck_standings(spark, copy)), key=repr) == sorted(spark_rows(jobs.luck_standings(spark, odd_dir)), key=repr)


def test_larger_tables_are_counted_by_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(snapshot, "TASK_ROWS", 1000, raising=False)
    table = read_table(spark, small_dir, "matchup_scoring_period_player")
    counts = snapshot._row_counts(table, "scores")
    first = counts._jdf.queryExecution().sparkPlan().toString().split("hashpartitioning(")[1].split("), ")[0]
    assert int(first.rsplit(", ", 1)[1]) > table.count() / 1000
    assert spark_rows(counts) == [("scores", table.count(), table.distinct().count())]


def test_empty_and_upper_case_tables_are_copied(spark, scratch):
    write_tables(spark, f"{scratch}/in", player=[(1, None, "A"), (1, None, "A")])
    teams = spark.createDataFrame([(7, "x")], "TEAM_ID long, TEAM_NAME string")
    teams.write.mode("overwrite").parquet(f"{scratch}/in/team.parquet")
    counts = {r[0]: r[1:] for r in spark_rows(jobs.database_snapshot(spark, f"{scratch}/in", f"{scratch}/out"))}
    assert counts["team"] == (1, 1) and counts["player"] == (2, 1) and counts["matchup"] == (0, 0)
    assert spark.read.parquet(f"{snapshot_folder(spark, scratch + '/out')}/team.parquet").columns == ["team_id", "team_name"]
