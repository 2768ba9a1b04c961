"""One function per analysis: read the tables under `tables_dir` and return the result.

Each takes a SparkSession and the folder holding the six tables (`<name>.parquet`), plus the
analysis' own parameters, and returns a DataFrame. Those that store intermediate results, write
an outbox or run a stream start jobs when called.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators import advice, boxscore, corrections, filters, forecast, history, joins, lineups, market, players, playoffs
from pennant.operators import quality, ratings, rosters, standings, subscribers, trades, weeks
from pennant.plans import render, report
from pennant.plans.bundle import bundle_rows, season_chart, weekly_data
from pennant.session import materialize, new_run_folder
from pennant.sources import jdbc, stored_queries
from pennant.sources.copies import refresh_copy
from pennant.sources.snapshot import take_snapshot
from pennant.sources.subscribers import conform_subscribers, write_subscribers
from pennant.sources.tables import Tables, load_tables, read_table
from pennant.sources.versions import new_version
from pennant.streaming import game_lead
from pennant.streaming import jobs as streams

Leagues = Sequence[int] | None


def _tables(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> Tables:
    return load_tables(spark, tables_dir, league_ids=league_ids)


def _report_weeks(t: Tables, week: int | None = None, min_days: int = config.MIN_DAYS) -> DataFrame:
    return weeks.report_weeks(t.team_score, t.matchup, None, week, min_days)


# Weeks -------------------------------------------------------------------------------------


def week_day_counts(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Distinct scoring days per league-week."""
    t = _tables(spark, tables_dir, league_ids)
    return weeks.week_day_counts(t.team_score, t.matchup)


def latest_complete_week(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, min_days: int = config.MIN_DAYS
) -> DataFrame:
    """Per league the largest week with at least `min_days` days, with its day count."""
    t = _tables(spark, tables_dir, league_ids)
    return weeks.latest_complete_week(weeks.week_day_counts(t.team_score, t.matchup), min_days)


def current_week(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, min_days: int = config.MIN_DAYS
) -> DataFrame:
    """Each league's latest complete week (NULL when none)."""
    t = _tables(spark, tables_dir, league_ids)
    return weeks.current_week(t.team_score, t.matchup, None, min_days)


# Standings ---------------------------------------------------------------------------------


def _scoreboard(t: Tables) -> DataFrame:
    return standings.weekly_scoreboard(t.team_score, t.matchup, t.team)


def _outcomes(t: Tables) -> DataFrame:
    return standings.season_outcomes(t.team_score, t.matchup, t.team)


def weekly_scoreboard(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Weekly team scores with the league-week median, distance from it and opponent."""
    return _scoreboard(_tables(spark, tables_dir, league_ids)).drop("median_exact")


def weekly_median(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Exact median weekly score per league-week."""
    t = _tables(spark, tables_dir, league_ids)
    med = standings.weekly_median(standings.weekly_rows(t.team_score, t.matchup, t.team))
    return med.select(
        "league_id", "week_num", "num_scores", F.col("median_exact").cast("double").alias("median_points")
    )


def approx_weekly_median(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate median weekly score per league-week from a mergeable quantile sketch.

    The sketch keeps a bounded summary per group, so a league of any size costs the same
    memory; with the default accuracy the rank error is at most 1/10,000 of the count.
    """
    t = _tables(spark, tables_dir, league_ids)
    rows = standings.weekly_rows(t.team_score, t.matchup, t.team)
    return rows.groupBy("league_id", "week_num").agg(
        F.count("points").alias("num_scores"),
        F.percentile_approx(F.col("points").cast("double"), 0.5, accuracy).alias("approx_median"),
    )


def median_distance(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Signed distance of each weekly score from its league-week median."""
    return _scoreboard(_tables(spark, tables_dir, league_ids)).select(
        "league_id", "week_num", "team_id", "points", "median_points", "distance_from_median"
    )


def median_flags(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Above, below or at the weekly median, for every scoreboard row."""
    flagged = standings.median_flags(_scoreboard(_tables(spark, tables_dir, league_ids)))
    return flagged.select(
        "league_id", "week_num", "team_id", "points", "median_points", "luck_wins", "luck_losses", "luck_ties"
    )


def opponent_self_join(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Each weekly score paired with its opponent's weekly score."""
    pairs = standings.opponent_pairs(_scoreboard(_tables(spark, tables_dir, league_ids)))
    return pairs.select("league_id", "week_num", "team_id", "points", "opponent_team_id", "opponent_points")


def weekly_outcomes(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Rank, field size and outcome flags of each paired team-week."""
    return _outcomes(_tables(spark, tables_dir, league_ids)).select(
        "league_id",
        "team_id",
        "team_name",
        "week_num",
        "week_rank",
        "num_teams",
        *standings.FLAG_COLUMNS,
    )


def head_to_head_flags(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Win, loss and tie flags against the opponent's weekly score."""
    return _outcomes(_tables(spark, tables_dir, league_ids)).select(
        "league_id", "week_num", "team_id", "points", "opponent_points", "wins", "losses", "ties"
    )


def weekly_rank(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Rank of each paired team-week by distance from the median, lowest first."""
    return _outcomes(_tables(spark, tables_dir, league_ids)).select(
        "league_id", "week_num", "team_id", "distance_from_median", "week_rank"
    )


def weekly_field_size(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Number of paired team rows per league-week."""
    return _outcomes(_tables(spark, tables_dir, league_ids)).groupBy("league_id", "week_num").agg(
        F.count(F.lit(1)).alias("num_teams")
    )


def half_field(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Field size and its lower half per league-week."""
    return weekly_field_size(spark, tables_dir, league_ids).withColumn(
        "half_field", F.floor(F.col("num_teams") / F.lit(2))
    )


def luck_points(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Luck points of each paired team-week."""
    return standings.with_luck_points(_outcomes(_tables(spark, tables_dir, league_ids))).select(
        "league_id", "week_num", "team_id", "week_rank", "num_teams", "wins", "losses", "luck_pts"
    )


def luck_standings(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Season records and luck score per team."""
    return standings.luck_standings(_outcomes(_tables(spark, tables_dir, league_ids)))


def _season_standings(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    # One row per team, read twice by the ordering: computed once into the checkpoint folder.
    return materialize(luck_standings(spark, tables_dir, league_ids))


def season_records(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Season flag sums, luck points and outcome rows counted per team."""
    return standings.season_records(_outcomes(_tables(spark, tables_dir, league_ids)))


def luck_standings_by_week(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Standings as they stood after each week."""
    return standings.luck_standings_by_week(_outcomes(_tables(spark, tables_dir, league_ids)))


def standings_order(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Place of each team within its league by wins."""
    ordered = standings.standings_order(_season_standings(spark, tables_dir, league_ids))
    return ordered.select("league_id", "team_id", "wins", "standing")


def record_string(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Actual and adjusted records as W-L-T text."""
    chart = standings.luck_chart(_season_standings(spark, tables_dir, league_ids))
    return chart.select("league_id", "team_id", "actual_record", "adjusted_record")


def weekly_high_low(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Highest and lowest weekly score of each league-week with their teams."""
    return standings.weekly_high_low(_scoreboard(_tables(spark, tables_dir, league_ids)))


def head_to_head_records(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Season record of each team against each opponent it played."""
    return standings.head_to_head_records(_outcomes(_tables(spark, tables_dir, league_ids)))


def win_streaks(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Current and longest win and loss streaks per team."""
    return standings.win_streaks(_outcomes(_tables(spark, tables_dir, league_ids)))


def luck_chart(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Standings as shown in the recap, in standing order."""
    return standings.luck_chart(_season_standings(spark, tables_dir, league_ids))


# Schedule ----------------------------------------------------------------------------------


def resolve_opponent(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Each team's opponent in every scheduled game."""
    return joins.resolve_opponent(_tables(spark, tables_dir, league_ids).matchup)


def home_away_join(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Every scheduled game with both team names."""
    t = _tables(spark, tables_dir, league_ids)
    return joins.home_away_join(t.matchup, t.team)


def week_matchups(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """The chosen week's games with names (default: each league's current week)."""
    t = _tables(spark, tables_dir, league_ids)
    return joins.week_matchups(t.matchup, t.team, _report_weeks(t, week))


# Player rows -------------------------------------------------------------------------------


def grain_filter(spark: SparkSession, tables_dir: str, grain: str = config.WEEKLY) -> DataFrame:
    """Team score rows of one grain."""
    return filters.grain_filter(read_table(spark, tables_dir, "matchup_scoring_period_team"), grain)


def active_lineup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player score rows in scoring slots."""
    return filters.active_lineup(read_table(spark, tables_dir, "matchup_scoring_period_player"))


def classify_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player score rows labelled hitter or pitcher."""
    return filters.classify_position(read_table(spark, tables_dir, "matchup_scoring_period_player"))


def scope_filter(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Player score rows of the chosen leagues' chosen week."""
    t = _tables(spark, tables_dir, league_ids)
    return filters.scope_filter(t.player_score, t.matchup, _report_weeks(t, week))


def fact_matchup_join(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Player score rows with their game's week and pairing."""
    t = _tables(spark, tables_dir, league_ids)
    return joins.fact_matchup_join(t.player_score, t.matchup)


def dimension_join(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Player score rows with team and player names."""
    t = _tables(spark, tables_dir, league_ids)
    return joins.dimension_join(t.player_score, t.team, t.player)


def player_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of every player."""
    p = read_table(spark, tables_dir, "player")
    return p.select("player_id", C.player_name(F.col("first_name"), F.col("last_name")).alias("player_name"))


def player_point_sums(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Weekly active points per team, player and position, all weeks."""
    t = _tables(spark, tables_dir, league_ids)
    return players.player_point_sums(t.player_score, t.matchup)


def season_player_totals(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Season active points per team, player and position with days and weeks played."""
    t = _tables(spark, tables_dir, league_ids)
    return players.season_player_totals(t.player_score, t.matchup)


def bench_points(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Active, bench and injured-list points per team-week."""
    t = _tables(spark, tables_dir, league_ids)
    return players.bench_points(t.player_score, t.matchup)


def two_way_players(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Players in both a hitting and a pitching slot for one team in one week."""
    return players.two_way_players(player_point_sums(spark, tables_dir, league_ids))


def _player_weekly(t: Tables, week_rows: DataFrame) -> DataFrame:
    return players.player_weekly(t.player_score, t.matchup, t.team, t.player, week_rows)


def player_weekly(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Weekly points of active players in the chosen week (default: current week)."""
    t = _tables(spark, tables_dir, league_ids)
    return _player_weekly(t, _report_weeks(t, week))


def top_performers(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None, k: int = config.TOP_K
) -> DataFrame:
    """Each team's k best hitters and pitchers of the chosen week."""
    return players.top_performers(player_weekly(spark, tables_dir, league_ids, week), k)


def worst_performers(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Each team's lowest-scoring active player of the chosen week."""
    return players.worst_performers(player_weekly(spark, tables_dir, league_ids, week))


def team_totals(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None) -> DataFrame:
    """Each team's active points of the chosen week."""
    return players.team_totals(player_weekly(spark, tables_dir, league_ids, week))


def position_totals(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Each team's points of the chosen week by position."""
    return players.position_totals(player_weekly(spark, tables_dir, league_ids, week))


# Box scores --------------------------------------------------------------------------------


def day_ordinal(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Daily team rows numbered within every week of the season."""
    t = _tables(spark, tables_dir, league_ids)
    return boxscore.day_ordinal(t.team_score, t.matchup, t.team).select(
        "league_id", "week_num", "team_id", "scoring_period_id", "day_of_week", "points"
    )


def team_daily(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None) -> DataFrame:
    """A team's points by day of the chosen week."""
    t = _tables(spark, tables_dir, league_ids)
    return boxscore.team_daily(t.team_score, t.matchup, t.team, _report_weeks(t, week))


def daily_pivot(
    spark: SparkSession,
    tables_dir: str,
    league_ids: Leagues = None,
    week: int | None = None,
    days: int = config.DAY_COLUMNS,
) -> DataFrame:
    """Wide table of each team's points by day of the chosen week."""
    return boxscore.daily_pivot(team_daily(spark, tables_dir, league_ids, week), days)


def _box_inputs(t: Tables, week: int | None) -> tuple[DataFrame, DataFrame]:
    chosen = _report_weeks(t, week)
    return boxscore.team_daily(t.team_score, t.matchup, t.team, chosen), _player_weekly(t, chosen)


def scoring_merge(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Total, offense and pitching of teams with day rows and both positions."""
    daily, weekly = _box_inputs(_tables(spark, tables_dir, league_ids), week)
    return boxscore.scoring_merge(daily, weekly)


def team_scoring(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Box score per team for the chosen week."""
    daily, weekly = _box_inputs(_tables(spark, tables_dir, league_ids), week)
    return boxscore.team_scoring(daily, weekly)


# Data quality ------------------------------------------------------------------------------


def team_daily_reconciliation(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Team-days whose daily score differs from the sum of the active players' points."""
    t = _tables(spark, tables_dir, league_ids)
    return quality.team_daily_reconciliation(t.team_score, t.player_score)


def weekly_total_reconciliation(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Team-weeks whose weekly total row differs from the sum of the daily rows."""
    t = _tables(spark, tables_dir, league_ids)
    return quality.weekly_total_reconciliation(t.team_score, t.matchup)


def schedule_check(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Per league-week schedule health."""
    return quality.schedule_check(_tables(spark, tables_dir, league_ids).matchup)


def unmatched_references(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Ids without a matching team, player or game row, with citing row counts."""
    t = _tables(spark, tables_dir, league_ids)
    return quality.unmatched_references(t.matchup, t.team, t.player, t.team_score, t.player_score)


# Subscribers -------------------------------------------------------------------------------


def active_subscribers(spark: SparkSession, tables_dir: str, is_test: bool = False) -> DataFrame:
    """Subscriber rows that receive the recap."""
    return subscribers.active_subscribers(read_table(spark, tables_dir, "email_list"), is_test)


def recipient_list(spark: SparkSession, tables_dir: str, is_test: bool = False) -> DataFrame:
    """The recipient string: active addresses sorted and joined with ';'."""
    return subscribers.recipient_list(read_table(spark, tables_dir, "email_list"), is_test)


def subscriber_conform(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the submitted list's accepted rows to `<target>/email_list.parquet` and the rejected ones with their
    reason to `<target>/quarantine.parquet`; return the stored table. Without `target`, a fresh
    folder under the checkpoint root is used."""
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/email_list.parquet")
    folder = target or new_run_folder(spark, "subscribers")
    write_subscribers(*conform_subscribers(raw), f"{folder}/email_list.parquet", f"{folder}/quarantine.parquet")
    return spark.read.parquet(f"{folder}/email_list.parquet")


# Recap rendering ---------------------------------------------------------------------------


def _week_data(spark: SparkSession, tables_dir: str, league_ids: Leagues, week: int | None, chart: bool = False):
    """The week's datasets; the luck chart only if asked for."""
    t = _tables(spark, tables_dir, league_ids)
    chosen = materialize(_report_weeks(t, week))
    return weekly_data(t, chosen, season_chart(t, chosen) if chart else None)


def weekly_bundle(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Per team of each league's current week: standings, box-score totals and performers."""
    return bundle_rows(_week_data(spark, tables_dir, league_ids, week, chart=True))


def report_titles(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None) -> DataFrame:
    """Subject and heading of each league's recap."""
    t = _tables(spark, tables_dir, league_ids)
    return render.report_titles(_report_weeks(t, week))


def html_text_blocks(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Title block per league and 'home vs away' heading per game of the week."""
    t = _tables(spark, tables_dir, league_ids)
    chosen = _report_weeks(t, week)
    blocks = render.html_text_blocks(render.report_titles(chosen), joins.week_matchups(t.matchup, t.team, chosen))
    return blocks.select("league_id", "kind", "matchup_id", "html")


def html_table(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Each league's luck chart as an HTML table."""
    return render.luck_table(luck_chart(spark, tables_dir, league_ids), ("league_id",))


def performer_blocks(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Per team, the HTML block of its top hitters, top pitchers and worst player."""
    data = _week_data(spark, tables_dir, league_ids, week)
    return render.performer_blocks(data.top, data.worst).select("league_id", "team_id", "html")


def player_line(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None) -> DataFrame:
    """Text line 'Name (12.5 pts)' for every player of the week."""
    weekly = player_weekly(spark, tables_dir, league_ids, week)
    return weekly.select(
        "league_id", "team_id", "player_id", "position", C.player_line(F.col("player_name"), F.col("point_total")).alias("line")
    )


def matchup_box_join(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Per game and side of the week, that team's box-score row."""
    data = _week_data(spark, tables_dir, league_ids, week)
    return render.matchup_box_join(data.games, data.scoring).drop("side_order")


def matchup_performer_join(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Per game and side of the week, that team's performers."""
    data = _week_data(spark, tables_dir, league_ids, week)
    return render.matchup_performer_join(data.games, data.top, data.worst)


def matchup_summary(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """One recap section per game of the week."""
    data = _week_data(spark, tables_dir, league_ids, week)
    blocks = render.performer_blocks(data.top, data.worst)
    return render.matchup_summary(data.games, data.scoring, blocks)


def report_document(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """The styled HTML page of each league's recap."""
    return report.documents(_week_data(spark, tables_dir, league_ids, week, chart=True)).select("league_id", "week_num", "html")


def weekly_report(
    spark: SparkSession,
    tables_dir: str,
    league_ids: Leagues = None,
    week: int | None = None,
    sender: str = config.DEFAULT_SENDER,
    is_test: bool = True,
    outbox: str | None = None,
    texts: config.Texts = config.TEXTS,
) -> DataFrame:
    """Write the recap message of every league with a complete week to the outbox; return these
    messages as stored. Without `outbox`, a fresh folder under the checkpoint root is used."""
    target = outbox or new_run_folder(spark, "weekly_report")
    written = report.write_outbox(report.weekly_reports(_tables(spark, tables_dir, league_ids), week, sender, is_test, texts=texts), target)
    return report.stored_messages(spark, target).join(written, ["league_id", "week_num"], "left_semi")


def report_backfill(
    spark: SparkSession,
    tables_dir: str,
    league_ids: Leagues = None,
    sender: str = config.DEFAULT_SENDER,
    is_test: bool = True,
    outbox: str | None = None,
    texts: config.Texts = config.TEXTS,
    resume: bool = False,
) -> DataFrame:
    """Fill the outbox with the recap of every complete week of every league and return it as
    stored. A rerun replaces every message, so corrected scores reach all of them; with `resume`, it writes
    only those that a stopped run left out. Without `outbox`, a fresh folder under the checkpoint
    root is used."""
    target = outbox or new_run_folder(spark, "report_backfill")
    report.run_backfill(spark, _tables(spark, tables_dir, league_ids), target, sender, is_test, resume, texts=texts)
    return report.stored_messages(spark, target)


def message_texts(
    spark: SparkSession,
    tables_dir: str,
    subject: str = "Results of week {week}",
    heading: str = "Week {week}: every game",
    greeting: str = "Hello {all},",
    introduction: str = "Week {week} is over & {week} weeks are played.",
) -> DataFrame:
    """Each league's recap texts, filled from the texts given here."""
    texts = config.Texts(subject, heading, greeting, introduction)
    return render.message_texts(_report_weeks(_tables(spark, tables_dir)), texts)


# Sources -----------------------------------------------------------------------------------


def jdbc_scan(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """The player score table read with its declared schema.

    With `url`, it is read from that database in parallel range splits; without, from the
    stored copy `<tables_dir>/matchup_scoring_period_player.parquet`, split by Parquet blocks.
    """
    if url is not None:
        return jdbc.jdbc_scan(spark, url, num_partitions=num_partitions, properties=properties)
    return read_table(spark, tables_dir, "matchup_scoring_period_player")


def named_query(
    spark: SparkSession,
    tables_dir: str,
    name: str = "matchup",
    league_ids: Leagues = None,
    week: int | None = None,
) -> DataFrame:
    """Run a stored query by name with bound league and week parameters."""
    return stored_queries.run_named_query(spark, _tables(spark, tables_dir), name, league_ids, week)


def stored_query_batch(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, target: str | None = None) -> DataFrame:
    """Run and store every stored query for each league's current week; return the row counts.
    Without `target`, a fresh folder under the checkpoint root is used."""
    t = _tables(spark, tables_dir, league_ids)
    return stored_queries.run_all(spark, t, weeks.current_week(t.team_score, t.matchup), target or new_run_folder(spark, "stored_queries"))


def database_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy the source tables (a folder or a `jdbc:` url) and return how many rows arrived.
    Without `target`, a fresh folder under the checkpoint root is used."""
    return take_snapshot(spark, tables_dir, target or new_run_folder(spark, "snapshot"))


def snapshot_refresh(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Bring the copy under `target` up to date with the source tables (a folder or a `jdbc:` url) and return how
    many rows of which leagues changed. Analyses read it as `copy:<target>`."""
    return refresh_copy(spark, tables_dir, target)


# Corrections -------------------------------------------------------------------------------


def player_score_conform(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, target: str | None = None) -> DataFrame:
    """Write the clean player score table, partitioned by week, and the unusable rows with their
    reason; return the clean table as stored. Each run writes a new version under `target` (by
    default a fresh folder under the checkpoint root)."""
    t = _tables(spark, tables_dir, league_ids)
    folder = new_version(spark, target or new_run_folder(spark, "player_scores"))
    checked = corrections.check_player_scores(t.player_score, t.matchup, t.team, t.player)
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/rejected.parquet")
    clean = corrections.latest_versions(checked)
    clean.repartition("week_num", F.pmod(F.xxhash64("team_id"), F.lit(64))).write.partitionBy("week_num").parquet(f"{folder}/player_score.parquet")
    return spark.read.schema(clean.schema).parquet(f"{folder}/player_score.parquet").select(*clean.columns)


def restated_results(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Games whose winner changes once scores are summed from the clean player scores."""
    t = _tables(spark, tables_dir, league_ids)
    clean = corrections.latest_versions(corrections.check_player_scores(t.player_score, t.matchup, t.team, t.player))
    return corrections.restated_results(clean, t.team_score, t.matchup, weeks.current_week(t.team_score, t.matchup))


# Season outlook ----------------------------------------------------------------------------


def expected_wins(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Wins each team would expect against an average opponent, next to its actual wins."""
    return standings.expected_wins(_outcomes(_tables(spark, tables_dir, league_ids)))


def _race(t: Tables) -> tuple[DataFrame, DataFrame]:
    settings = materialize(playoffs.race_settings(t.league, weeks.current_week(t.team_score, t.matchup)))
    return playoffs.playoff_picture(_outcomes(t), settings), settings


def playoff_picture(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Standing, games back of the last playoff place and weeks left of each team."""
    return _race(_tables(spark, tables_dir, league_ids))[0]


def playoff_odds(spark: SparkSession, tables_dir: str, league_ids: Leagues = None, runs: int = playoffs.RUNS) -> DataFrame:
    """Each team's chance of reaching the playoffs, from simulated remaining games."""
    t = _tables(spark, tables_dir, league_ids)
    picture, settings = _race(t)
    scores = standings.weekly_rows(t.team_score, t.matchup, t.team).select("league_id", "team_id", "week_num", "points")
    return playoffs.playoff_odds(picture, scores, t.matchup, settings, runs)


def score_forecast(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Forecast mean daily points of every team for the coming week and for past ones."""
    t = _tables(spark, tables_dir, league_ids)
    return forecast.score_forecast(t.team_score, t.matchup, _report_weeks(t))


def optimal_lineup_gap(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Points an ideal lineup would have scored, next to those of the actual one."""
    t = _tables(spark, tables_dir, league_ids)
    return lineups.optimal_lineup_gap(t.player_score, t.matchup, t.lineup_slot, t.eligibility)


def lineup_advice(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Whom each team should start in the coming week, and what earlier advice was worth."""
    t = _tables(spark, tables_dir, league_ids)
    return advice.lineup_advice(t.player_score, t.matchup, t.lineup_slot, t.eligibility, _report_weeks(t))


def player_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of leagues that roster and start each player, week by week."""
    t = _tables(spark, tables_dir)
    return market.player_ownership(materialize(market.league_player_weeks(t.player_score, t.matchup)))


def free_agents(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Each league's k best players of its current week that are on none of its rosters."""
    t = _tables(spark, tables_dir)
    rostered = materialize(market.league_player_weeks(t.player_score, t.matchup))
    return market.free_agents(rostered, t.player, _report_weeks(t), k)


def roster_moves(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Every player added, dropped or traded over the season."""
    return rosters.roster_moves(materialize(rosters.roster_changes(_tables(spark, tables_dir, league_ids).player_score)))


def standings_as_of(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """The luck standings as they were known on any past day."""
    t = _tables(spark, tables_dir, league_ids)
    return history.standings_as_of(t.team_score, t.matchup, t.team)


def team_ratings(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """Strength of each team by whom it beat and lost to, and that of its opponents."""
    t = _tables(spark, tables_dir, league_ids)
    return ratings.team_ratings(materialize(ratings.played_games(t.team_score, t.matchup, weeks.current_week(t.team_score, t.matchup))))


def trade_suggestions(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """For each two teams of a league, the swap of one player each that helps both most."""
    t = _tables(spark, tables_dir, league_ids)
    return trades.trade_suggestions(t.player_score, t.matchup, t.lineup_slot, t.eligibility, _report_weeks(t))


# Streams -----------------------------------------------------------------------------------


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch: a folder as is, or a single file as a glob
    that matches only that file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _stream_run(spark: SparkSession, purpose: str, run_folder: str | None) -> tuple[str, str]:
    run = run_folder or new_run_folder(spark, purpose)
    return f"{run}/checkpoint", f"{run}/output"


def stream_luck_standings(
    spark: SparkSession, tables_dir: str, source: str | None = None, run_folder: str | None = None
) -> DataFrame:
    """Stream the team score rows through the standings job until all have arrived; return
    the standings table it keeps."""
    t = _tables(spark, tables_dir)
    src = source or stream_path(spark, f"{tables_dir.rstrip('/')}/matchup_scoring_period_team.parquet")
    checkpoint, output = _stream_run(spark, "stream_luck_standings", run_folder)
    streams.start_luck_standings(spark, src, t.matchup, t.team, checkpoint, output).awaitTermination()
    return streams.luck_standings(spark, output)


def stream_current_week(
    spark: SparkSession, tables_dir: str, source: str | None = None, run_folder: str | None = None
) -> DataFrame:
    """Stream the team score rows through the current-week job; return each league's week."""
    t = _tables(spark, tables_dir)
    src = source or stream_path(spark, f"{tables_dir.rstrip('/')}/matchup_scoring_period_team.parquet")
    checkpoint, output = _stream_run(spark, "stream_current_week", run_folder)
    streams.start_current_week(spark, src, t.matchup, checkpoint, output).awaitTermination()
    return streams.current_week(spark, output)


def live_team_week_points(
    spark: SparkSession, tables_dir: str, source: str | None = None, run_folder: str | None = None
) -> DataFrame:
    """Stream the player score rows through the live points job; return points per team-week."""
    t = _tables(spark, tables_dir)
    src = source or stream_path(spark, f"{tables_dir.rstrip('/')}/matchup_scoring_period_player.parquet")
    checkpoint, output = _stream_run(spark, "live_team_week_points", run_folder)
    streams.start_live_team_week_points(spark, src, t.matchup, checkpoint, output).awaitTermination()
    return streams.live_team_week_points(spark, output)


def live_game_lead(
    spark: SparkSession, tables_dir: str, source: str | None = None, run_folder: str | None = None
) -> DataFrame:
    """Stream the player score rows through the live scoreboard; return each game's score, leader and lead changes."""
    t = _tables(spark, tables_dir)
    src = source or stream_path(spark, f"{tables_dir.rstrip('/')}/matchup_scoring_period_player.parquet")
    checkpoint, output = _stream_run(spark, "live_game_lead", run_folder)
    game_lead.start_live_game_lead(spark, src, t.matchup, t.team, t.player, checkpoint, output).awaitTermination()
    return game_lead.live_game_lead(spark, output)


# Display and outbox ------------------------------------------------------------------------


def display_projection(spark: SparkSession, tables_dir: str, league_ids: Leagues = None) -> DataFrame:
    """The luck chart as the recap shows it: display labels, ids dropped, standing for order."""
    return render.luck_chart_display(luck_chart(spark, tables_dir, league_ids))


def box_score_display(
    spark: SparkSession, tables_dir: str, league_ids: Leagues = None, week: int | None = None
) -> DataFrame:
    """Box scores of the chosen week as labelled cells, one for each day and total."""
    return render.box_score_display(team_scoring(spark, tables_dir, league_ids, week))


def report_outbox(
    spark: SparkSession,
    tables_dir: str,
    outbox: str | None = None,
    league_ids: Leagues = None,
    week: int | None = None,
    sender: str = config.DEFAULT_SENDER,
) -> DataFrame:
    """Write the week's recap messages to the outbox, replacing only those of the same league and
    week, and return the whole outbox as stored. Without `outbox`, a fresh folder under the
    checkpoint root is used."""
    target = outbox or new_run_folder(spark, "report_outbox")
    weekly_report(spark, tables_dir, league_ids, week, sender, outbox=target)
    return report.stored_messages(spark, target)
