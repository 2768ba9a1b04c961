"""Players across leagues: how many leagues roster and start them, and who is still free."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators.filters import grain_filter
from pennant.operators.weeks import with_week


def league_player_weeks(player_score: DataFrame, matchup: DataFrame) -> DataFrame:
    """One row per (league_id, week_num, player_id) with daily rows: whether any was in a scoring
    slot (`started`), and the sum and number of non-NULL points."""
    rows = grain_filter(player_score, config.DAILY).select("league_id", "matchup_id", "player_id", "lineup_slot_id", "points")
    return with_week(rows, matchup).groupBy("league_id", "week_num", "player_id").agg(
        F.max(C.is_active_slot(F.col("lineup_slot_id"))).alias("started"),
        F.sum("points").alias("points"),
        F.count("points").alias("num_points"),
    )


def player_ownership(rostered: DataFrame) -> DataFrame:
    """Per (player_id, week_num): leagues that roster and start the player, as counts and shares of
    the leagues with rows that week, and the change in rostering leagues since the week before.

    `rostered` comes from `league_player_weeks`. A player's window holds one row per week.
    """
    leagues = rostered.groupBy("week_num").agg(F.count_distinct("league_id").alias("_leagues"))
    counts = rostered.groupBy("player_id", "week_num").agg(
        F.count(F.lit(1)).alias("rostered_leagues"), F.count_if("started").alias("started_leagues")
    )
    before = F.lag(F.struct("week_num", "rostered_leagues")).over(Window.partitionBy("player_id").orderBy("week_num"))
    last = F.when(before["week_num"] == F.col("week_num") - 1, before["rostered_leagues"]).otherwise(0)
    changes = counts.withColumn("rostered_change", F.col("rostered_leagues") - last)
    return changes.join(F.broadcast(leagues), "week_num").select(  # one row per week of the calendar
        "player_id",
        "week_num",
        "rostered_leagues",
        "started_leagues",
        (100 * F.col("rostered_leagues") / F.col("_leagues")).alias("rostered_pct"),
        (100 * F.col("started_leagues") / F.col("_leagues")).alias("started_pct"),
        "rostered_change",
    )


def free_agents(rostered: DataFrame, player: DataFrame, weeks: DataFrame, k: int = 25) -> DataFrame:
    """Each league's k best players of its week (`weeks`: league_id, week_num) on none of its rosters.

    Players are ranked once per week by their mean points over all leagues (then by id). A league
    with r rostered players finds its free ones among the first k + r ranks, so leagues are never
    paired with the whole player pool; r is at most the size of that pool.
    """
    means = rostered.where("num_points > 0").groupBy("week_num", "player_id").agg(
        F.round(F.sum("points") / F.sum("num_points"), 2).cast("decimal(12,2)").alias("avg_points"),
        F.count(F.lit(1)).alias("num_leagues"),
    )
    name = C.player_name(F.col("first_name"), F.col("last_name")).alias("player_name")
    order = Window.partitionBy("week_num").orderBy(F.desc("avg_points"), "player_id")
    ranked = means.join(player.select("player_id", name), "player_id").withColumn("rank", F.row_number().over(order))
    pool = ranked.groupBy("week_num").agg(F.max("rank").alias("_pool"))

    own = rostered.join(weeks, ["league_id", "week_num"]).join(ranked.select("week_num", "player_id", "rank"), ["week_num", "player_id"])
    taken = own.groupBy("league_id", "week_num").agg(F.collect_set("rank").alias("_taken"))
    leagues = weeks.join(taken, ["league_id", "week_num"], "left").join(pool, "week_num")
    taken_ranks = F.coalesce("_taken", F.array().cast("array<int>"))
    first = F.sequence(F.lit(1), F.least(F.col("_pool"), F.size(taken_ranks) + k))
    free = F.slice(F.array_except(first, taken_ranks), 1, k)
    places = leagues.select("league_id", "week_num", F.posexplode(free).alias("_at", "rank"))
    return places.join(ranked, ["week_num", "rank"]).select(
        "league_id", "week_num", (F.col("_at") + 1).alias("place"), "player_id", "player_name", "avg_points", "num_leagues"
    )
