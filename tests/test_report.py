"""The recap message: section order, escaping, matching by id, the outbox and the backfill."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pennant import jobs
from pennant.plans import report
from pennant.sources.tables import load_tables
from tests.builders import daily_player, daily_team, write_tables

# Made-up league for the test: team names carry HTML characters, two teams share a name.
TEAMS = [(1, "A&B <x>"), (2, "Twins"), (3, "Twins"), (4, "No Arms"), (21, "Other 1"), (22, "Other 2")]
PLAYERS = [(i, "P", f"Player{i}") for i in range(100, 140)]


def _league_tables(spark, folder):
    matchup = [(1, 10, 1, 1, 2), (1, 11, 1, 3, 4), (2, 10, 1, 21, 22)]
    team_score, player_score = [], []
    for league, game, sides in ((1, 10, (1, 2)), (1, 11, (3, 4)), (2, 10, (21, 22))):
        for t in sides:
            team_score += [daily_team(league, game, t, d, t) for d in range(1, 8)]
            team_score.append((league, game, t, None, "weekly", None, team_score[0][-1]))
            hitter, pitcher = 100 + t, 120 + t if t <= 20 else 100 + t % 20 + 10
            player_score.append(daily_player(league, game, t, hitter, 1, 0, t * 1.5))
            if t != 4:
                player_score.append(daily_player(league, game, t, pitcher, 1, 13, t))
    write_tables(
        spark, folder, team=TEAMS, player=PLAYERS, matchup=matchup, team_score=team_score,
        player_score=player_score, email_list=[("t@example.com", 1, 1, None, None)],
    )
    return folder


def test_report_sections_in_order_and_escaped(spark, scratch):
    folder = _league_tables(spark, scratch)
    rows = {r.league_id: r for r in jobs.weekly_report(spark, folder).collect()}
    assert set(rows) == {1, 2}
    html = rows[1].html
    assert rows[1].subject == "Week 1 Fantasy Recap" and rows[1].recipients == "t@example.com"
    order = [html.index(x) for x in ("<h1>Week 1 Summary", "<p>", "<table><tr><th>Team Name", "<h2>A&amp;B &lt;x&gt; vs Twins</h2>", "<h2>Twins vs No Arms</h2>")]
    assert order == sorted(order)
    assert "A&B <x>" not in html
    # the two teams named Twins keep their own players
    first, second = html.index("<h2>A&amp;B"), html.index("<h2>Twins vs No Arms")
    assert "Player102" in html[first:second] and "Player103" in html[second:]
    # the team without pitchers keeps its hitters but has no pitcher list and no box row
    no_arms = html[html.index("No Arms</div>"):]
    assert "Top Hitters:" in no_arms and "Top Pitchers:" not in no_arms
    # league 2 shows its own game only
    assert "Other 1 vs Other 2" in rows[2].html and "Twins" not in rows[2].html


def test_luck_table_is_the_html_table(spark, scratch):
    folder = _league_tables(spark, scratch)
    tables = {r.league_id: r.html for r in jobs.html_table(spark, folder).collect()}
    pages = {r.league_id: r.html for r in jobs.weekly_report(spark, folder).collect()}
    for league, table in tables.items():
        assert table.startswith("<table><tr><th>Team Name</th>") and table in pages[league]


def test_outbox_rerun_replaces_only_its_week(spark, scratch, odd_dir):
    t = load_tables(spark, odd_dir)
    outbox = os.path.join(scratch, "outbox")
    reports = report.weekly_reports(t)
    report.write_outbox(reports, outbox)
    report.write_outbox(reports, outbox)
    stored = spark.read.parquet(outbox)
    assert stored.count() == reports.count()
    older = report.backfill_reports(t, only_weeks=[3])
    report.write_outbox(older, outbox)
    assert spark.read.parquet(outbox).count() == reports.count() + older.count()


def test_backfill_resumes_without_duplicates(spark, scratch, small_dir):
    t = load_tables(spark, small_dir)
    outbox = os.path.join(scratch, "history")
    expected = report.backfill_reports(t).count()
    first_weeks = sorted({r.week_num for r in report.backfill_reports(t).select("week_num").distinct().collect()})[:2]
    # a run stopped after two weeks: only those partitions are committed
    for w in first_weeks:
        report.backfill_reports(t, only_weeks=[w]).drop("week_num").write.mode("overwrite").parquet(f"{outbox}/week_num={w}")
    written = report.run_backfill(spark, t, outbox)
    assert first_weeks[0] not in written and first_weeks[1] not in written
    assert spark.read.parquet(outbox).count() == expected
    assert report.run_backfill(spark, t, outbox) == []
    report.run_backfill(spark, t, outbox, resume=False)
    assert spark.read.parquet(outbox).count() == expected


def test_backfill_chart_counts_weeks_up_to_its_own(spark, small_dir):
    by_week = jobs.luck_standings_by_week(spark, small_dir)
    last = by_week.groupBy("league_id").agg(F.max("through_week").alias("w"))
    final = by_week.join(last, ["league_id"]).where(F.col("through_week") == F.col("w")).drop("through_week", "w")
    season = jobs.luck_standings(spark, small_dir).drop("team_name")
    assert sorted(final.select(*season.columns).collect()) == sorted(season.collect())


def test_outbox_round_trip(spark, scratch, small_dir):
    stored = jobs.report_outbox(spark, small_dir, outbox=os.path.join(scratch, "box"))
    built = jobs.weekly_report(spark, small_dir)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, built.select(*stored.columns).collect()))


def test_display_labels(spark, small_dir):
    shown = jobs.display_projection(spark, small_dir)
    assert shown.columns == ["league_id", "standing", "Team Name", "Actual Record", "Adjusted Record", "Luck Points"]
