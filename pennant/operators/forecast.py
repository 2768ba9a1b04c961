"""Forecasts of each team's mean daily score in a coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config
from pennant.operators.filters import grain_filter
from pennant.operators.skew import salted_join
from pennant.operators.weeks import games, with_week

FIRST_WEEK = 5
# Teams differ little over a season and drift within it: recent weeks say most, the league's mean more.
PRIOR_WEEKS = 5.0
HALF_LIFE = 2.0


def score_forecast(
    team_score: DataFrame,
    matchup: DataFrame,
    current_week: DataFrame,
    first_week: int = FIRST_WEEK,
    prior_weeks: float = PRIOR_WEEKS,
    half_life: float = HALF_LIFE,
) -> DataFrame:
    """Predicted and actual mean daily points per team, from `first_week` to the week after each
    league's current one.

    A team's forecast is the mean of its earlier weeks, whose weights halve every `half_life` weeks,
    drawn toward the mean of all its league's earlier team-weeks as if it had `prior_weeks` more
    weeks like that. Teams need a game in the week and a score in an earlier one.
    """
    days = with_week(grain_filter(team_score, config.DAILY).select("league_id", "matchup_id", "team_id", "points"), matchup)
    key = ["league_id", "team_id", "week_num"]
    means = days.groupBy(*key).agg(F.avg(F.col("points").cast("double")).alias("actual")).dropna()
    side = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    booked = games(matchup).select("league_id", side, "week_num").dropna().distinct().withColumn("booked", F.lit(True))
    rows = booked.join(means, key, "full")

    team_past = Window.partitionBy("league_id", "team_id").orderBy("week_num").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.when(F.col("actual").isNotNull(), F.pow(F.lit(2.0), F.col("week_num") / half_life))
    age = F.pow(F.lit(2.0), (F.col("week_num") - 1) / half_life)  # last week's score has weight 1
    rows = rows.withColumns(
        {"_sum": F.sum(weight * F.col("actual")).over(team_past) / age, "_n": F.sum(weight).over(team_past) / age}
    )
    league_past = Window.partitionBy("league_id").orderBy("week_num").rowsBetween(Window.unboundedPreceding, -1)
    league_weeks = rows.groupBy("league_id", "week_num").agg(F.sum("actual").alias("_s"), F.count("actual").alias("_c"))
    league_means = league_weeks.select("league_id", "week_num", (F.sum("_s").over(league_past) / F.sum("_c").over(league_past)).alias("_league"))
    league_means = league_means.join(current_week.select("league_id", F.col("week_num").alias("_last")), "league_id")
    wanted = league_means.where((F.col("week_num") >= first_week) & (F.col("week_num") <= F.col("_last") + 1))
    found = salted_join(rows.where("booked AND _n > 0"), wanted, ["league_id", "week_num"], salt_by=["team_id"])
    return found.select(
        *key,
        ((F.col("_sum") + prior_weeks * F.col("_league")) / (F.col("_n") + prior_weeks)).alias("predicted_daily_points"),
        F.when(F.col("week_num") <= F.col("_last"), F.col("actual")).alias("actual_daily_points"),
    )
