"""Weekly scoreboard, median-based outcomes and season standings with the luck score.

The luck score compares a team's actual record with its record against the weekly median:
a team that won with a bottom-half score was lucky, one that lost with a top-half score
unlucky. Steps, per league and week:

1. scoreboard: every weekly team score, the league-week median and the opponent's id;
2. outcomes: each score paired with its opponent's, ranked by distance from the median;
3. standings: outcome flags and luck points summed over the season.

The median is taken before pairing, so a team with a bye moves the median without being
ranked; rank and field size are taken over the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators.ranking import ordinal_desc, rank_ascending
from pennant.operators.skew import SALT_BUCKETS, salted_join
from pennant.operators.weeks import games
from pennant.session import materialize

FLAG_COLUMNS = ("wins", "losses", "ties", "luck_wins", "luck_losses", "luck_ties")
SUM_COLUMNS = FLAG_COLUMNS + ("luck_pts",)


def weekly_rows(team_score: DataFrame, matchup: DataFrame, team: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Weekly team scores matched to their game and team, with week and opponent.

    One row per matched weekly row (repeats stay repeated): league_id, team_id, team_name,
    week_num, points, opponent_team_id (NULL on a bye) and the columns of `team_score` in `keep`.
    """
    weekly = team_score.where(F.col("agg_type") == config.WEEKLY).select(
        "league_id", "matchup_id", "team_id", "points", *keep
    )
    rows = weekly.join(games(matchup), ["league_id", "matchup_id"]).join(
        team.select("team_id", "team_name"), "team_id"
    )
    return rows.select(
        "league_id",
        "team_id",
        "team_name",
        "week_num",
        "points",
        C.opponent(F.col("team_id"), F.col("home_team_id"), F.col("away_team_id")).alias("opponent_team_id"),
        *keep,
    )


def exact_median(value: str) -> F.Column:
    """Exact median of a decimal column as a decimal: the middle value, or the mean of the two
    middle values for an even count. Both middles come from a partially aggregated value-count
    map, so memory is bounded by the number of distinct values, not rows."""
    lo = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})").cast("decimal(12,2)")
    hi = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value} DESC)").cast("decimal(12,2)")
    return ((lo + hi) / F.lit(2)).cast("decimal(14,3)")


def weekly_median(rows: DataFrame) -> DataFrame:
    """Per (league_id, week_num): num_scores (non-NULL points) and the exact median_exact
    (decimal) of the scores; NULL when there is none."""
    return rows.groupBy("league_id", "week_num").agg(
        F.count("points").alias("num_scores"), exact_median("points").alias("median_exact")
    )


def weekly_scoreboard(team_score: DataFrame, matchup: DataFrame, team: DataFrame) -> DataFrame:
    """Every weekly team score with the league-week median, distance from it and opponent.

    Columns: league_id, team_id, team_name, week_num, points, median_points (double),
    distance_from_median (double), opponent_team_id, plus median_exact (decimal) that the
    outcome flags compare with exactly.
    """
    return scoreboard_of(weekly_rows(team_score, matchup, team))


def scoreboard_of(rows: DataFrame) -> DataFrame:
    """The scoreboard of `weekly_rows`."""
    medians = weekly_median(rows).drop("num_scores")
    sb = salted_join(rows, medians, ["league_id", "week_num"], "inner", salt_by=["team_id"])
    return sb.select(
        "league_id",
        "team_id",
        "team_name",
        "week_num",
        "points",
        F.col("median_exact").cast("double").alias("median_points"),
        (F.col("points") - F.col("median_exact")).cast("double").alias("distance_from_median"),
        "opponent_team_id",
        "median_exact",
    )


def median_flags(scoreboard: DataFrame) -> DataFrame:
    """luck_wins, luck_losses, luck_ties: the score above, below or at the median, compared
    exactly; all 0 when either is NULL."""
    up, down, even = C.compare_flags(F.col("points"), F.col("median_exact"))
    return scoreboard.withColumns({"luck_wins": up, "luck_losses": down, "luck_ties": even})


def opponent_pairs(scoreboard: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Each scoreboard row paired with every row of its opponent in the same league and week,
    taken from `rows` (weekly team rows) or the scoreboard itself.

    Byes and opponents without a weekly row drop; repeated rows multiply. Adds
    opponent_points.
    """
    other = (scoreboard if rows is None else rows).select(
        F.col("league_id").alias("_o_league"),
        F.col("week_num").alias("_o_week"),
        F.col("team_id").alias("_o_team"),
        F.col("points").alias("opponent_points"),
    )
    cond = (
        (F.col("league_id") == F.col("_o_league"))
        & (F.col("week_num") == F.col("_o_week"))
        & (F.col("opponent_team_id") == F.col("_o_team"))
    )
    return scoreboard.join(other, cond, "inner").drop("_o_league", "_o_week", "_o_team")


def season_outcomes(team_score: DataFrame, matchup: DataFrame, team: DataFrame) -> DataFrame:
    """`weekly_outcomes` of the score tables; the weekly rows and their pairs are stored, so each
    is computed once."""
    rows = materialize(weekly_rows(team_score, matchup, team))
    return outcomes_of(materialize(opponent_pairs(scoreboard_of(rows), rows)))


def weekly_outcomes(scoreboard: DataFrame) -> DataFrame:
    """`outcomes_of` a scoreboard's opponent pairs."""
    return outcomes_of(opponent_pairs(scoreboard))


def outcomes_of(pairs: DataFrame) -> DataFrame:
    """One row per opponent pair with its rank, field size and six outcome flags.

    week_rank: 1 + pairs of the league-week with a smaller distance from the median (NULL
    distances last, tied). num_teams: pairs in the league-week. wins/losses/ties compare with
    the opponent's score, luck_* with the median; any NULL gives 0. Also keeps points,
    opponent_points, median_points and distance_from_median for the per-step views.
    """
    ranked = rank_ascending(pairs, ["league_id", "week_num"], "distance_from_median", "week_rank", "num_teams")
    win, loss, tie = C.compare_flags(F.col("points"), F.col("opponent_points"))
    up, down, even = C.compare_flags(F.col("points"), F.col("median_exact"))
    return ranked.select(
        "league_id",
        "team_id",
        "team_name",
        "week_num",
        "week_rank",
        "num_teams",
        win.alias("wins"),
        loss.alias("losses"),
        tie.alias("ties"),
        up.alias("luck_wins"),
        down.alias("luck_losses"),
        even.alias("luck_ties"),
        "points",
        "opponent_team_id",
        "opponent_points",
        "median_points",
        "distance_from_median",
    )


def with_luck_points(outcomes: DataFrame) -> DataFrame:
    """Add luck_pts, the luck one game earns from its rank and result."""
    return outcomes.withColumn(
        "luck_pts", C.luck_points(F.col("week_rank"), F.col("num_teams"), F.col("wins"), F.col("losses"))
    )


def _season_sums() -> list[F.Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in SUM_COLUMNS]


def luck_standings(outcomes: DataFrame) -> DataFrame:
    """Season records per (league_id, team_id, team_name): the six flag sums and luck_pts.

    All weeks count, a week in progress included; teams without outcome rows do not appear.
    """
    return with_luck_points(outcomes).groupBy("league_id", "team_id", "team_name").agg(*_season_sums())


def week_results(outcomes: DataFrame) -> DataFrame:
    """The same sums for each team's single weeks."""
    return with_luck_points(outcomes).groupBy("league_id", "team_id", "team_name", "week_num").agg(*_season_sums())


def season_records(outcomes: DataFrame) -> DataFrame:
    """As luck_standings, keyed by (league_id, team_id), with weeks_counted outcome rows."""
    return (
        with_luck_points(outcomes)
        .groupBy("league_id", "team_id")
        .agg(F.count(F.lit(1)).alias("weeks_counted"), *_season_sums())
    )


def luck_standings_by_week(outcomes: DataFrame) -> DataFrame:
    """Standings as they stood after each week: per league, per week w with outcome rows and
    per team with outcome rows in weeks <= w, the sums over weeks <= w (through_week = w).

    Each team is joined with its league's weeks from its own first one on; the running sums are
    windows over one team's weeks.
    """
    per_week = with_luck_points(outcomes).groupBy("league_id", "team_id", "week_num").agg(*_season_sums())
    league_weeks = outcomes.select("league_id", F.col("week_num").alias("through_week")).distinct()
    firsts = per_week.groupBy("league_id", "team_id").agg(F.min("week_num").alias("_first"))
    spans = salted_join(firsts, league_weeks, ["league_id"], "inner", salt_by=["team_id"])
    spans = spans.where(F.col("through_week") >= F.col("_first")).drop("_first")
    filled = spans.join(
        per_week.withColumnRenamed("week_num", "through_week"), ["league_id", "team_id", "through_week"], "left"
    )
    running = Window.partitionBy("league_id", "team_id").orderBy("through_week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return filled.select(
        "league_id",
        "team_id",
        "through_week",
        *[F.coalesce(F.sum(c).over(running), F.lit(0)).cast("bigint").alias(c) for c in SUM_COLUMNS],
    )


def standings_order(standings: DataFrame) -> DataFrame:
    """Add standing: place within the league by wins descending, then team_id ascending."""
    return ordinal_desc(standings, ["league_id"], "wins", "team_id", "standing")


def luck_chart(standings: DataFrame) -> DataFrame:
    """The standings as the recap shows them: league_id, standing, team_id, team_name,
    actual_record, adjusted_record, luck_points."""
    ordered = standings_order(standings)
    return ordered.select(
        "league_id",
        "standing",
        "team_id",
        "team_name",
        C.record(F.col("wins"), F.col("losses"), F.col("ties")).alias("actual_record"),
        C.record(F.col("luck_wins"), F.col("luck_losses"), F.col("luck_ties")).alias("adjusted_record"),
        F.col("luck_pts").alias("luck_points"),
    )


def weekly_high_low(scoreboard: DataFrame) -> DataFrame:
    """Per (league_id, week_num): the highest and lowest weekly score and their teams, for
    recap headlines. NULL scores are ignored; ties go to the lower team_id."""
    scored = scoreboard.where(F.col("points").isNotNull())
    top = F.max(F.struct(F.col("points"), (-F.col("team_id")).alias("neg_id"), F.col("team_name")))
    bottom = F.min(F.struct(F.col("points"), F.col("team_id"), F.col("team_name")))
    return scored.groupBy("league_id", "week_num").agg(top.alias("_hi"), bottom.alias("_lo")).select(
        "league_id",
        "week_num",
        (-F.col("_hi.neg_id")).alias("high_team_id"),
        F.col("_hi.team_name").alias("high_team_name"),
        F.col("_hi.points").alias("high_points"),
        F.col("_lo.team_id").alias("low_team_id"),
        F.col("_lo.team_name").alias("low_team_name"),
        F.col("_lo.points").alias("low_points"),
    )


def head_to_head_records(outcomes: DataFrame) -> DataFrame:
    """Season record of each team against each opponent it has played: games, wins, losses,
    ties and points for and against. Only pairs that met appear."""
    return outcomes.groupBy("league_id", "team_id", "opponent_team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("losses").cast("bigint").alias("losses"),
        F.sum("ties").cast("bigint").alias("ties"),
        F.sum("points").cast("decimal(22,2)").alias("points_for"),
        F.sum("opponent_points").cast("decimal(22,2)").alias("points_against"),
    )


def expected_wins(outcomes: DataFrame) -> DataFrame:
    """Season record of each team against every other score of its league's weeks, the wins it
    would expect against an average opponent, and its actual wins (ties count half).

    Scores are counted per distinct value, so no score is paired with all others. The rows of a common
    score are spread over copies of its counts. Rows with NULL points are left out.
    """
    salt = F.pmod(F.xxhash64("team_id"), F.lit(SALT_BUCKETS)).cast("int").alias("_salt")
    rows = outcomes.where(F.col("points").isNotNull()).select("league_id", "team_id", "week_num", "points", "wins", "ties", salt)
    counts = rows.groupBy("league_id", "week_num", "points").agg(F.count(F.lit(1)).alias("_same"), F.collect_set("_salt").alias("_salts"))
    week = Window.partitionBy("league_id", "week_num")
    lower = F.sum("_same").over(week.orderBy("points").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("*", F.coalesce(lower, F.lit(0)).alias("_lower"), F.sum("_same").over(week).alias("_all"))
    copies = counts.select("*", F.explode("_salts").alias("_salt")).drop("_salts")
    placed = rows.join(copies, ["league_id", "week_num", "points", "_salt"])
    tied, others = F.col("_same") - 1, F.col("_all") - 1
    expected = F.when(others > 0, (F.col("_lower") + tied / 2) / others).otherwise(0.0)
    return placed.groupBy("league_id", "team_id").agg(
        F.sum("_lower").alias("all_play_wins"),
        F.sum(F.col("_all") - F.col("_lower") - F.col("_same")).alias("all_play_losses"),
        F.sum(tied).alias("all_play_ties"),
        F.sum(expected).alias("expected_wins"),
        (F.sum("wins") + F.sum("ties") / 2).alias("actual_wins"),
    )


def win_streaks(outcomes: DataFrame) -> DataFrame:
    """Current and longest streaks per team from its weekly results.

    A team-week is a win ('W') when its wins outnumber its losses, a loss ('L') for the
    reverse, else a tie ('T'). Consecutive weeks with outcome rows and the same result form a
    streak (weeks without outcome rows are skipped). Columns: league_id, team_id,
    current_result, current_length, longest_win_streak, longest_loss_streak. Every window
    covers one team's weeks.
    """
    weekly = outcomes.groupBy("league_id", "team_id", "week_num").agg(
        F.sum("wins").alias("_w"), F.sum("losses").alias("_l")
    )
    result = F.when(F.col("_w") > F.col("_l"), "W").when(F.col("_l") > F.col("_w"), "L").otherwise("T")
    team = Window.partitionBy("league_id", "team_id")
    by_week = team.orderBy("week_num")
    by_result = Window.partitionBy("league_id", "team_id", "result").orderBy("week_num")
    islands = weekly.withColumn("result", result).withColumn(
        "_island", F.row_number().over(by_week) - F.row_number().over(by_result)
    )
    runs = islands.groupBy("league_id", "team_id", "result", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.max("week_num").alias("last_week")
    )
    return runs.groupBy("league_id", "team_id").agg(
        F.max_by("result", "last_week").alias("current_result"),
        F.max_by("length", "last_week").cast("bigint").alias("current_length"),
        F.coalesce(F.max(F.when(F.col("result") == "W", F.col("length"))), F.lit(0)).cast("bigint").alias(
            "longest_win_streak"
        ),
        F.coalesce(F.max(F.when(F.col("result") == "L", F.col("length"))), F.lit(0)).cast("bigint").alias(
            "longest_loss_streak"
        ),
    )
