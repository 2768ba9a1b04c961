"""The standings as they were known on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.operators import standings
from pennant.operators.skew import salted_join
from pennant.session import materialize

DAY_CODES = 100_000  # more than the days since 1970 that a date may be


def standings_as_of(team_score: DataFrame, matchup: DataFrame, team: DataFrame) -> DataFrame:
    """Luck standings of each team for every run of days on which they stayed the same.

    Standings of a day count the rows loaded until then. A row changes the results of its own league and
    week only, so each league-week is computed once per day on which rows of it arrived. A team's
    standings are the running sums of these changes. `to_date` is NULL in the run that still holds.
    """
    loaded = F.datediff(F.col("loaded_at").cast("date"), F.lit("1970-01-01").cast("date"))
    scores = team_score.withColumn("loaded_day", loaded)
    rows = materialize(standings.weekly_rows(scores, matchup, team, keep=["loaded_day"]))
    days = rows.select("league_id", "week_num", F.col("loaded_day").alias("known_day")).distinct()
    known = salted_join(rows, days, ["league_id", "week_num"], salt_by=["team_id"]).where("loaded_day <= known_day")
    # Each day's state of a week takes the part of a week of its own.
    known = materialize(known.withColumn("week_num", F.col("week_num") * DAY_CODES + F.col("known_day")).drop("loaded_day", "known_day"))
    outcomes = standings.outcomes_of(materialize(standings.opponent_pairs(standings.scoreboard_of(known), known)))
    results = standings.week_results(outcomes).withColumn("day", F.col("week_num") % DAY_CODES).withColumn("week", F.floor(F.col("week_num") / DAY_CODES))

    values, key = standings.SUM_COLUMNS, ["league_id", "team_id"]
    versions = Window.partitionBy(*key, "week").orderBy("day")
    steps = results.select(*key, "day", *[(F.col(c) - F.lag(c, 1, 0).over(versions)).alias(c) for c in values])
    by_day = Window.partitionBy(*key).orderBy("day")
    sums = steps.groupBy(*key, "day").agg(*[F.sum(c).alias(c) for c in values])
    sums = sums.select(*key, "day", *[F.sum(c).over(by_day).alias(c) for c in values])
    sums = sums.withColumn("_same", F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(by_day))).where(~F.col("_same"))

    def date(day: F.Column) -> F.Column:
        return F.date_add(F.lit("1970-01-01").cast("date"), day)

    return sums.select(*key, date(F.col("day")).alias("from_date"), date(F.lead("day").over(by_day) - 1).alias("to_date"), *values)
