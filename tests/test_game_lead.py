"""The live scoreboard against a plain recomputation, with late rows, corrections and a restart."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

from pennant import jobs
from pennant.sources.tables import load_tables
from pennant.streaming import game_lead
from tests.builders import LOADED, daily_player, pts, teams, write_tables


def scoreboard(spark, tables_dir) -> set[tuple]:
    """Every game's row, worked out in plain Python from the clean player scores."""
    scores = defaultdict(list)
    for r in jobs.player_score_conform(spark, tables_dir).collect():
        if r.lineup_slot_id not in (None, 16, 17):
            scores[r.league_id, r.matchup_id].append((r.scoring_period_id, r.team_id, r.points or 0))
    rows = set()
    for g in spark.read.parquet(f"{tables_dir}/matchup.parquet").collect():
        own = [s for s in scores[g.league_id, g.matchup_id] if s[1] in (g.home_team_id, g.away_team_id)]
        if g.away_team_id is None or not own:
            continue
        leaders, home, away = [], 0, 0
        for day in sorted({s[0] for s in own}):
            home += sum(p for d, t, p in own if d == day and t == g.home_team_id)
            away += sum(p for d, t, p in own if d == day and t == g.away_team_id)
            if home != away:
                leaders.append(g.home_team_id if home > away else g.away_team_id)
        leader = None if home == away else leaders[-1]
        changes = sum(a != b for a, b in zip(leaders, leaders[1:]))
        rows.add((g.league_id, g.matchup_period_id, g.matchup_id, g.home_team_id, g.away_team_id, home, away, leader, changes))
    return rows


def test_scoreboard_equals_a_plain_recomputation(spark, odd_dir):
    rows = [tuple(r) for r in jobs.live_game_lead(spark, odd_dir).collect()]
    assert rows and len(rows) == len(set(rows)) and set(rows) == scoreboard(spark, odd_dir)


def test_arrival_order_and_restarts_do_not_matter(spark, odd_dir, scratch):
    t = load_tables(spark, odd_dir)
    source, checkpoint, output = (os.path.join(scratch, x) for x in ("in", "ck", "out"))
    for part in t.player_score.randomSplit([0.2, 0.5, 0.3], seed=3):
        part.coalesce(2).write.mode("append").parquet(source)
        query = game_lead.start_live_game_lead(spark, source, t.matchup, t.team, t.player, checkpoint, output, max_files=1)
        query.awaitTermination()
    assert {tuple(r) for r in game_lead.live_game_lead(spark, output).collect()} == scoreboard(spark, odd_dir)


def test_a_late_correction_rewrites_the_lead_changes(spark, scratch):
    # Day 1: home leads, day 2: away, day 3: home again. The correction takes away's day 2.
    scores = [daily_player(1, 1, 10, 1, 1, 0, 3), daily_player(1, 1, 20, 2, 2, 0, 5), daily_player(1, 1, 10, 1, 3, 0, 4)]
    bench = [daily_player(1, 2, 30, 3, 1, 0, 2)]
    tables = write_tables(
        spark,
        f"{scratch}/in",
        team=[*teams("A", start=10), *teams("B", start=20), *teams("C", start=30), *teams("D", start=40)],
        player=[(i, "P", "Q") for i in (1, 2, 3)],
        matchup=[(1, 1, 1, 10, 20), (1, 2, 1, 30, 40), (1, 3, 1, 20, None)],
        player_score=[*scores, *bench],
    )
    run = f"{scratch}/run"
    source = f"{tables}/matchup_scoring_period_player.parquet"

    def board():
        found = jobs.live_game_lead(spark, tables, source=source, run_folder=run).collect()
        return {r.matchup_id: (r.home_points, r.away_points, r.leader_team_id, r.lead_changes) for r in found}

    assert board() == {1: (pts(7), pts(5), 10, 2), 2: (pts(2), pts(0), 30, 0)}
    later = LOADED + datetime.timedelta(days=9)
    fixed = [(*daily_player(1, 1, 20, 2, 2, 0, 1)[:-1], later), (*daily_player(1, 2, 30, 3, 1, 16, 2)[:-1], later)]
    spark.createDataFrame(fixed, spark.read.parquet(source).schema).coalesce(1).write.mode("append").parquet(source)
    assert board() == {1: (pts(7), pts(1), 10, 0)}  # the other game's only scorer was benched
