"""Laws of the results and checks of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pennant import jobs
from tests.support import spark_rows

PLANNED = [
    "luck_standings", "luck_chart", "weekly_outcomes", "player_weekly", "team_scoring", "top_performers",
    "worst_performers", "daily_pivot", "week_matchups", "recipient_list", "unmatched_references",
    "schedule_check", "performer_blocks", "html_table",
]


def test_total_is_offense_plus_pitching(spark, medium_dir):
    bad = jobs.team_scoring(spark, medium_dir).where(F.col("total") != F.col("offense") + F.col("pitching"))
    assert bad.count() == 0


def test_position_totals_add_up_to_team_totals(spark, medium_dir):
    by_pos = jobs.position_totals(spark, medium_dir).groupBy("league_id", "team_id").agg(F.sum("point_total").alias("s"))
    totals = jobs.team_totals(spark, medium_dir)
    joined = totals.join(by_pos, ["league_id", "team_id"], "full_outer")
    assert joined.where(~F.col("total").eqNullSafe(F.col("s"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(jobs.luck_chart(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = spark_rows(jobs.luck_chart(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(one) == sorted(seven)


def test_one_league_alone_equals_its_share_of_all(spark, medium_dir):
    alone = jobs.luck_standings(spark, medium_dir, league_ids=[24601])
    share = jobs.luck_standings(spark, medium_dir).where(F.col("league_id") == 24601)
    assert sorted(spark_rows(alone)) == sorted(spark_rows(share)) and alone.count() > 0


def test_wins_equal_losses_on_a_clean_schedule(spark, scratch):
    import random

    from tests.builders import weekly, write_tables

    rnd = random.Random(7)
    team, matchup, scores = [], [], []
    for league, n in ((1, 8), (2, 7), (3, 10)):
        ids = [league * 100 + i for i in range(n)]
        team += [(t, f"T{t}") for t in ids]
        for week in range(1, 5):
            order = ids[:]
            rnd.shuffle(order)
            for g in range(0, n, 2):
                home, away = order[g], order[g + 1] if g + 1 < n else None
                game = week * 100 + g
                matchup.append((league, game, week, home, away))
                for side in (home, away):
                    if side is not None:
                        scores.append(weekly(league, game, side, rnd.choice([None, 50, 60, 60.5, 70, 80])))
    folder = write_tables(spark, scratch, team=team, matchup=matchup, team_score=scores)
    out = (
        jobs.weekly_outcomes(spark, folder)
        .groupBy("league_id", "week_num")
        .agg(F.sum("wins").alias("w"), F.sum("losses").alias("l"), F.sum("ties").alias("t"))
        .collect()
    )
    assert len(out) == 12
    assert all(r.w == r.l and r.t % 2 == 0 for r in out)


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_and_is_compiled(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in final or "*(" in final
    if name != "recipient_list":
        # no window or aggregate gathers all rows into one partition; the recipient string's
        # last step joins one text per range and is the only single-partition step
        assert "SinglePartition" not in final


def test_reference_check_reads_each_score_table_once(spark, small_dir):
    plan = jobs.unmatched_references(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum("lineup_slot_id" in line for line in relations) == 1
    assert sum("scoring_period_id" in line and "lineup_slot_id" not in line for line in relations) == 1


def test_season_totals_do_not_copy_rows_for_their_counts(spark, small_dir):
    assert "Expand" not in jobs.season_player_totals(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
