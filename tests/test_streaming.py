"""Streaming jobs end equal to their batch counterparts, whatever the arrival order, with late
rows, and across a stop and restart on the same checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from pennant import jobs
from tests.support import spark_rows


def _split_into_files(table_path: str, folder: str, parts: int) -> list[str]:
    """Write the table's rows into `parts` files in shuffled order; the last file holds the
    earliest-loaded rows, so they arrive late."""
    table = pq.read_table(table_path)
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    late = order[: table.num_rows // 10]
    rest = order[table.num_rows // 10 :]
    chunks = [rest[i::parts - 1] for i in range(parts - 1)] + [late]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for n, idx in enumerate(chunks):
        path = os.path.join(folder, f"part-{n:03d}.parquet")
        pq.write_table(table.take(sorted(idx)), path)
        paths.append(path)
    return paths


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_stream_luck_standings_equals_batch(spark, odd_dir, scratch):
    src = os.path.join(scratch, "in")
    _split_into_files(f"{odd_dir}/matchup_scoring_period_team.parquet", src, 4)
    from pennant.streaming import jobs as streams
    from pennant.sources.tables import load_tables

    t = load_tables(spark, odd_dir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streams.start_luck_standings(spark, src, t.matchup, t.team, ck, out, max_files=1).awaitTermination()
    _same(streams.luck_standings(spark, out), jobs.luck_standings(spark, odd_dir))


def test_a_batch_logs_only_the_weeks_it_touches(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    from pennant.sources.tables import load_tables
    from pennant.streaming import jobs as streams

    t = load_tables(spark, odd_dir)
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    games = t.matchup.select("league_id", "matchup_id", "matchup_period_id")
    for early in (True, False):
        part = games.where((F.col("matchup_period_id") < 5) == early)
        t.team_score.join(part, ["league_id", "matchup_id"], "left_semi").select(*t.team_score.columns).coalesce(1).write.mode("append").parquet(src)
        streams.start_luck_standings(spark, src, t.matchup, t.team, os.path.join(scratch, "ck"), out).awaitTermination()
    log = spark.read.parquet(f"{out}/week_results").groupBy("batch_id").agg(F.min("week_num"), F.max("week_num")).orderBy("batch_id")
    (_, _, early_last), (_, later_first, _) = log.collect()
    assert early_last < 5 <= later_first
    _same(streams.luck_standings(spark, out), jobs.luck_standings(spark, odd_dir))


def test_stream_restart_resumes_without_double_counting(spark, odd_dir, scratch):
    from pennant.sources.tables import load_tables
    from pennant.streaming import jobs as streams

    staging = os.path.join(scratch, "staging")
    paths = _split_into_files(f"{odd_dir}/matchup_scoring_period_team.parquet", staging, 4)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    t = load_tables(spark, odd_dir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    streams.start_current_week(spark, src, t.matchup, ck, out, max_files=1).awaitTermination()
    streams.start_luck_standings(spark, src, t.matchup, t.team, ck + "2", out + "2", max_files=1).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    # the same checkpoints again: only the new files are read
    streams.start_current_week(spark, src, t.matchup, ck, out, max_files=1).awaitTermination()
    streams.start_luck_standings(spark, src, t.matchup, t.team, ck + "2", out + "2", max_files=1).awaitTermination()
    _same(streams.current_week(spark, out), jobs.current_week(spark, odd_dir))
    _same(streams.luck_standings(spark, out + "2"), jobs.luck_standings(spark, odd_dir))


def test_live_points_equal_batch_sums(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    src = os.path.join(scratch, "in")
    _split_into_files(f"{odd_dir}/matchup_scoring_period_player.parquet", src, 3)
    live = jobs.live_team_week_points(spark, odd_dir, source=src, run_folder=os.path.join(scratch, "run"))
    batch = (
        jobs.player_point_sums(spark, odd_dir)
        .groupBy("league_id", "team_id", "week_num")
        .agg(F.sum("point_total").cast("decimal(22,2)").alias("points"))
    )
    _same(live.select(*batch.columns), batch)


def test_entry_streams_read_the_table_file(spark, small_dir, scratch):
    got = jobs.stream_current_week(spark, small_dir, run_folder=os.path.join(scratch, "run"))
    _same(got, jobs.current_week(spark, small_dir))


def test_live_points_restart(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    from pennant.sources.tables import load_tables
    from pennant.streaming import jobs as streams

    paths = _split_into_files(f"{odd_dir}/matchup_scoring_period_player.parquet", os.path.join(scratch, "staging"), 3)
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    t = load_tables(spark, odd_dir)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    os.link(paths[0], os.path.join(src, os.path.basename(paths[0])))
    streams.start_live_team_week_points(spark, src, t.matchup, ck, out).awaitTermination()
    for p in paths[1:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    streams.start_live_team_week_points(spark, src, t.matchup, ck, out).awaitTermination()
    batch = (
        jobs.player_point_sums(spark, odd_dir)
        .groupBy("league_id", "team_id", "week_num")
        .agg(F.sum("point_total").cast("decimal(22,2)").alias("points"))
    )
    _same(streams.live_team_week_points(spark, out).select(*batch.columns), batch)
