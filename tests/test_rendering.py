"""HTML pieces of the recap against the same text built in plain Python from the collected
datasets, and the approximate median against its rank bound."""

from __future__ import annotations

import html
import math
from decimal import Decimal

from pyspark.sql import functions as F

from pennant import jobs


def esc(text):
    return "" if text is None else html.escape(str(text), quote=True).replace("&#x27;", "&#39;")


def num(value):
    if value is None:
        return ""
    text = f"{Decimal(value):.2f}"
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_text_blocks(spark, odd_dir):
    got = {(r.league_id, r.kind, r.matchup_id): r.html for r in jobs.html_text_blocks(spark, odd_dir).collect()}
    want = {}
    for r in jobs.report_titles(spark, odd_dir).collect():
        want[(r.league_id, "title", None)] = f"<h1>{r.heading}</h1>"
    for g in jobs.week_matchups(spark, odd_dir).collect():
        want[(g.league_id, "matchup", g.matchup_id)] = f"<h2>{esc(g.home_team_name)} vs {esc(g.away_team_name)}</h2>"
    assert got == want


def test_luck_tables(spark, odd_dir):
    got = {r.league_id: r.html for r in jobs.html_table(spark, odd_dir).collect()}
    rows = sorted(jobs.luck_chart(spark, odd_dir).collect(), key=lambda r: (r.league_id, r.standing))
    want = {}
    for r in rows:
        want.setdefault(
            r.league_id,
            "<table><tr><th>Team Name</th><th>Actual Record</th><th>Adjusted Record</th><th>Luck Points</th></tr>",
        )
        want[r.league_id] += (
            f"<tr><td>{esc(r.team_name)}</td><td>{r.actual_record}</td><td>{r.adjusted_record}</td>"
            f"<td>{r.luck_points}</td></tr>"
        )
    assert got == {k: v + "</table>" for k, v in want.items()}


def test_performer_blocks(spark, odd_dir):
    got = {(r.league_id, r.team_id): r.html for r in jobs.performer_blocks(spark, odd_dir).collect()}
    top = sorted(jobs.top_performers(spark, odd_dir).collect(), key=lambda r: r.rank)
    worst = {(r.league_id, r.team_id): r for r in jobs.worst_performers(spark, odd_dir).collect()}
    names = {(r.league_id, r.team_id): r.team_name for r in jobs.player_weekly(spark, odd_dir).collect()}
    want = {}
    for key, team_name in names.items():
        parts = [f"<div class='team-header'>{esc(team_name)}</div>"]
        for position, title in (("hitter", "Top Hitters:"), ("pitcher", "Top Pitchers:")):
            lines = [
                esc(f"{r.player_name} ({num(r.point_total)} pts)")
                for r in top
                if (r.league_id, r.team_id) == key and r.position == position
            ]
            if lines:
                parts.append(f"<p><b>{title}</b><br>" + "<br>".join(lines) + "</p>")
        w = worst[key]
        parts.append(f"<p><b>Bum of the Week:</b><br>{esc(f'{w.player_name} ({num(w.point_total)} pts)')}</p>")
        want[key] = "".join(parts)
    assert got == want


def test_approx_median_within_rank_bound(spark, medium_dir):
    approx = {(r.league_id, r.week_num): r for r in jobs.approx_weekly_median(spark, medium_dir).collect()}
    scores = jobs.weekly_scoreboard(spark, medium_dir).where(F.col("points").isNotNull())
    groups = {}
    for r in scores.select("league_id", "week_num", "points").collect():
        groups.setdefault((r.league_id, r.week_num), []).append(float(r.points))
    for key, values in groups.items():
        n = len(values)
        v = approx[key].approx_median
        bound = math.ceil(n / 2) + math.ceil(0.01 * n)
        assert approx[key].num_scores == n
        assert sum(x < v for x in values) <= bound and sum(x > v for x in values) <= bound
