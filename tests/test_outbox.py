"""The outbox keeps every league's messages; weeks without results; long weeks; texts; JDBC names."""

from __future__ import annotations

import os

import pytest

from pennant import config, jobs, schemas
from pennant.operators import standings
from pennant.plans import report
from pennant.sources import jdbc
from pennant.sources.tables import load_tables
from tests.builders import daily_player, daily_team, weekly, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two made-up leagues: league 1 has complete weeks 1 to 3, week 3 (15 days long) without
    weekly rows; league 2 has week 1 only."""
    team_score, player_score, matchup = [], [], []
    for league, game, sides, days in ((1, 1, (1, 2), 7), (1, 2, (1, 2), 7), (1, 3, (1, 2), 15), (2, 1, (3, 4), 7)):
        matchup.append((league, game, game, *sides))
        for team in sides:
            first = 20 * game
            team_score += [daily_team(league, game, team, first + d, d + team) for d in range(days) if (team, d) != (2, 14)]
            if game < 3:
                team_score.append(weekly(league, game, team, 10 * team))
            player_score += [daily_player(league, game, team, 100 + team, first, 0, 3), daily_player(league, game, team, 110 + team, first, 13, 2.5)]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("leagues")), team=[(i, f"Team {i}") for i in range(1, 5)],
        player=[(i, "P", f"Player{i}") for i in range(100, 120)], matchup=matchup, team_score=team_score,
        player_score=player_score, email_list=[("t@example.com", 1, 1, None, None)],
    )


def stored(spark, outbox):
    return {(r.league_id, r.week_num): r.html for r in report.stored_messages(spark, outbox).collect()}


def test_runs_keep_other_leagues_messages(spark, folder, scratch):
    every = {(1, 1), (1, 2), (1, 3), (2, 1)}
    outbox = os.path.join(scratch, "outbox")
    written = jobs.weekly_report(spark, folder, outbox=outbox)
    assert {(r.league_id, r.week_num) for r in written.collect()} == set(stored(spark, outbox)) == {(1, 3), (2, 1)}
    # week 1 has a partition already, with league 2 only: the backfill adds league 1
    assert set(stored(spark, outbox)) < every
    assert report.run_backfill(spark, load_tables(spark, folder), outbox) == [1, 2]
    assert set(stored(spark, outbox)) == every
    jobs.weekly_report(spark, folder, league_ids=[2], outbox=outbox)
    jobs.weekly_report(spark, folder, week=1, outbox=outbox)
    assert set(stored(spark, outbox)) == every
    assert report.stored_messages(spark, outbox).count() == 4


def test_stopped_write_loses_no_message(spark, folder, scratch, monkeypatch):
    outbox = os.path.join(scratch, "outbox")
    jobs.report_backfill(spark, folder, outbox=outbox)
    before, replace = stored(spark, outbox), report._replace_weeks

    def stop(spark, staged, outbox_path):
        # A stop halfway: the partition of week 1 is gone but for the message written anew.
        new = spark.read.schema(report.OUTBOX_SCHEMA).parquet(f"{staged}/{report.NEW}")
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_num").parquet(outbox_path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(report, "_replace_weeks", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.weekly_report(spark, folder, league_ids=[2], outbox=outbox)
    assert set(stored(spark, outbox)) == set(before) - {(1, 1)}
    monkeypatch.setattr(report, "_replace_weeks", replace)
    assert report.finish_stopped_writes(spark, outbox) == 1
    assert stored(spark, outbox).keys() == before.keys() and stored(spark, outbox)[1, 1] == before[1, 1]
    assert report.finish_stopped_writes(spark, outbox) == 0


def test_backfill_again_shows_corrected_scores(spark, folder, scratch):
    outbox, corrected = os.path.join(scratch, "outbox"), os.path.join(scratch, "tables")
    jobs.report_backfill(spark, folder, outbox=outbox)
    for name in schemas.TABLES:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "matchup_scoring_period_team":
            table = table.withColumn("points", -table["points"])
        table.write.parquet(f"{corrected}/{name}.parquet")
    assert "<td>0-1-0</td><td>0-1-0</td>" in stored(spark, outbox)[2, 1]
    first = stored(spark, outbox)[2, 1]
    jobs.report_backfill(spark, corrected, outbox=outbox, resume=True)
    assert stored(spark, outbox)[2, 1] == first
    jobs.report_backfill(spark, corrected, outbox=outbox)
    again = stored(spark, outbox)
    assert len(again) == 4 and again[2, 1] != first


def test_backfill_shows_the_last_standings_before_a_week_without_results(spark, folder):
    pages = {(r.league_id, r.week_num): r.html for r in jobs.report_backfill(spark, folder).collect()}
    assert "<td>2-0-0</td>" in pages[1, 2] and "<td>2-0-0</td>" in pages[1, 3]
    assert "<td>1-0-0</td>" in pages[1, 1] and "<td>2-0-0</td>" not in pages[1, 1]


def test_week_of_more_than_fourteen_days(spark, folder):
    cells = {(r.team_id, r.place): (r.label, r.points) for r in jobs.box_score_display(spark, folder, league_ids=[1]).collect()}
    assert len(cells) == 2 * 18
    assert cells[1, 15][0] == "Day 15" and cells[1, 15][1] == 15
    assert cells[2, 15] == ("Day 15", None)
    assert [cells[2, i][0] for i in (16, 17, 18)] == ["Total", "Offense", "Pitching"] and cells[2, 16][1] == 5.5


def test_html_box_score(spark, folder):
    html = jobs.matchup_summary(spark, folder, league_ids=[1]).first()["html"]
    assert "Day 15</th>" in html and "Day 16" not in html
    assert "<td>5.5</td>" in html and "<td></td>" in html


def test_week_applies_to_leagues_with_a_complete_week(spark, folder):
    t = load_tables(spark, folder)
    weeks = jobs.weeks.report_weeks(t.team_score.where("league_id = 1 OR scoring_period_id < 22"), t.matchup, None, 2)
    assert [tuple(r) for r in weeks.collect()] == [(1, 2)]


def test_texts_reach_the_message(spark, folder):
    texts = config.Texts("S{week}", "H {week} {x}", "Hi <b>,", "Intro {week}{week}")
    row = jobs.weekly_report(spark, folder, league_ids=[2], texts=texts).first()
    assert row.subject == "S1"
    assert "<h1>H 1 {x}</h1><p>Hi &lt;b&gt;,</p><p>Intro 11</p>" in row.html
    assert {tuple(r) for r in jobs.message_texts(spark, folder).select("league_id", "introduction").collect()} == {
        (1, "Week 3 is over & 3 weeks are played."), (2, "Week 1 is over & 1 weeks are played.")
    }


def test_subscriber_conform_stores_table_and_quarantine(spark, odd_dir, scratch):
    accepted = jobs.subscriber_conform(spark, odd_dir, target=scratch)
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine.parquet"))
    assert rejected.where("reason IS NULL").count() == 0 and rejected.count() > 0
    assert accepted.count() + rejected.count() == spark.read.parquet(f"{odd_dir}/email_list.parquet").count()


def test_database_names_in_upper_case(spark):
    table = spark.createDataFrame([], schemas.PLAYER_SCORE)
    upper = table.toDF(*[c.upper() for c in table.columns])
    found = jdbc.declared_names(upper, schemas.PLAYER_SCORE)
    schemas.check_schema(found.schema, schemas.PLAYER_SCORE, "player scores")
    assert found.columns == table.columns


def test_outcomes_do_not_read_the_tables_again(spark, folder):
    t = load_tables(spark, folder)
    plan = standings.luck_standings(standings.season_outcomes(t.team_score, t.matchup, t.team))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
