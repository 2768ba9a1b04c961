"""The weekly recap message per league, the outbox sink and the history backfill."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import config
from pennant.operators import subscribers, weeks
from pennant.plans import render
from pennant.plans.bundle import WeeklyData, chart_through_weeks, season_chart, weekly_data
from pennant.session import materialize
from pennant.sources.tables import Tables

OUTBOX_SCHEMA = "league_id bigint, week_num int, subject string, sender string, recipients string, html string"
OUTBOX_COLUMNS = ["league_id", "week_num", "subject", "sender", "recipients", "html"]

# Within the outbox: writes under way, each with its new messages, those it keeps, and its marks.
STAGED, NEW, KEPT, READY, DONE = "_staged", "new", "kept", "READY", "DONE"


def recipients_value(email_list: DataFrame, is_test: bool) -> F.Column:
    """The recipient string as a scalar column, the same on every message."""
    return subscribers.recipient_list(email_list, is_test).scalar()


def documents(data: WeeklyData, texts: config.Texts = config.TEXTS) -> DataFrame:
    """The HTML page of each reported (league_id, week_num)."""
    titles = render.message_texts(data.weeks, texts)
    tables = render.luck_table(data.chart)
    blocks = render.performer_blocks(data.top, data.worst)
    summaries = render.matchup_summary(data.games, data.scoring, blocks)
    return render.report_document(titles, tables, summaries)


def messages(data: WeeklyData, email_list: DataFrame, sender: str, is_test: bool, texts: config.Texts = config.TEXTS) -> DataFrame:
    """Outbox rows: league_id, week_num, subject, sender, recipients, html."""
    return documents(data, texts).select(
        "league_id",
        "week_num",
        "subject",
        F.lit(sender).alias("sender"),
        recipients_value(email_list, is_test).alias("recipients"),
        "html",
    )


def weekly_reports(
    t: Tables,
    week: int | None = None,
    sender: str = config.DEFAULT_SENDER,
    is_test: bool = True,
    min_days: int = config.MIN_DAYS,
    texts: config.Texts = config.TEXTS,
) -> DataFrame:
    """One recap per league with a complete week (or for `week`), its luck chart counting all
    weeks of the data. Recipients are the test list unless `is_test` is False."""
    chosen = materialize(weeks.report_weeks(t.team_score, t.matchup, None, week, min_days))
    data = weekly_data(t, chosen, season_chart(t, chosen))
    return messages(data, t.email_list, sender, is_test, texts)


def backfill_reports(
    t: Tables,
    sender: str = config.DEFAULT_SENDER,
    is_test: bool = True,
    min_days: int = config.MIN_DAYS,
    texts: config.Texts = config.TEXTS,
    only_weeks: Sequence[int] | None = None,
) -> DataFrame:
    """One recap per complete (league_id, week_num), each as if that week were current: its
    luck chart counts weeks up to and including it."""
    chosen = weeks.complete_weeks(t.team_score, t.matchup, None, min_days)
    if only_weeks is not None:
        chosen = chosen.where(F.col("week_num").isin([int(w) for w in only_weeks]))
    chosen = materialize(chosen)
    data = weekly_data(t, chosen, chart_through_weeks(t, chosen))
    return messages(data, t.email_list, sender, is_test, texts)


def _path(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _path(spark, path)
    return bool(fs.exists(hadoop_path))


def _mark(spark: SparkSession, path: str) -> None:
    hadoop_path, fs = _path(spark, path)
    fs.create(hadoop_path).close()


def stored_messages(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The outbox as stored; no rows if it does not exist yet."""
    if not _exists(spark, outbox_path):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path).select(*OUTBOX_COLUMNS)


def _replace_weeks(spark: SparkSession, staged: str, outbox_path: str) -> None:
    """Replace the outbox partitions of all weeks that `staged` has messages of."""
    parts = [f"{staged}/{name}" for name in (NEW, KEPT) if _exists(spark, f"{staged}/{name}")]
    rows = spark.read.schema(OUTBOX_SCHEMA).parquet(*parts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_num").parquet(outbox_path)


def finish_stopped_writes(spark: SparkSession, outbox_path: str) -> int:
    """Complete writes that stopped while they replaced partitions; return their number.

    Everything that such a write puts into the outbox is staged before it replaces anything, so
    doing it again restores messages that the stop has left out.
    """
    root, fs = _path(spark, f"{outbox_path.rstrip('/')}/{STAGED}")
    folders = [f"{root}/{s.getPath().getName()}" for s in fs.listStatus(root)] if fs.exists(root) else []
    stopped = [f for f in folders if _exists(spark, f"{f}/{READY}") and not _exists(spark, f"{f}/{DONE}")]
    for folder in stopped:
        _replace_weeks(spark, folder, outbox_path)
        _mark(spark, f"{folder}/{DONE}")
    return len(stopped)


def write_outbox(reports: DataFrame, outbox_path: str) -> DataFrame:
    """Write messages partitioned by week_num, replacing those of the same league and week; return the
    (league_id, week_num) pairs written.

    The messages are computed once, into a staging folder within the outbox that its readers don't see.
    Leagues have different current weeks, so a week's partition may hold messages of leagues that are
    not written now: these are staged too. A write that stops while partitions are replaced is
    completed by the next one, or by `finish_stopped_writes`. One writer at a time.
    """
    spark = reports.sparkSession
    finish_stopped_writes(spark, outbox_path)
    staged = f"{outbox_path.rstrip('/')}/{STAGED}/{uuid.uuid4().hex}"
    reports.select(*OUTBOX_COLUMNS).write.parquet(f"{staged}/{NEW}")
    pairs = materialize(spark.read.schema(OUTBOX_SCHEMA).parquet(f"{staged}/{NEW}").select("league_id", "week_num"))
    weeks_written = [r["week_num"] for r in pairs.select("week_num").distinct().collect()]  # at most the calendar's
    stored_weeks = [w for w in weeks_written if _exists(spark, f"{outbox_path}/week_num={w}")]
    if stored_weeks:
        others = stored_messages(spark, outbox_path).where(F.col("week_num").isin(stored_weeks)).join(pairs, ["league_id", "week_num"], "left_anti")
        others.write.parquet(f"{staged}/{KEPT}")
    _mark(spark, f"{staged}/{READY}")
    _replace_weeks(spark, staged, outbox_path)
    folder, fs = _path(spark, staged)
    fs.delete(folder, True)
    return pairs


def run_backfill(
    spark: SparkSession,
    t: Tables,
    outbox_path: str,
    sender: str = config.DEFAULT_SENDER,
    is_test: bool = True,
    resume: bool = True,
    min_days: int = config.MIN_DAYS,
    weeks_per_job: int = 8,
    texts: config.Texts = config.TEXTS,
) -> list[int]:
    """Fill the outbox with the recap of every complete week of every league.

    The inputs shared by all weeks (week table, standings through each week, player totals,
    day rows) are computed once into the checkpoint folder. Messages are then rendered and
    written `weeks_per_job` weeks at a time. With `resume`, leagues and weeks whose message is
    stored are skipped, so a restart after a stop writes only what is missing; without it every
    message is replaced. Returns the weeks written in this run. The week list is bounded by the
    calendar, not by the data.
    """
    chosen = weeks.complete_weeks(t.team_score, t.matchup, None, min_days)
    if resume:
        done = stored_messages(spark, outbox_path).select("league_id", "week_num")
        chosen = chosen.join(done, ["league_id", "week_num"], "left_anti")
    chosen = materialize(chosen)
    pending = [r["week_num"] for r in chosen.select("week_num").distinct().orderBy("week_num").collect()]
    if not pending:
        return []
    data = weekly_data(t, chosen, chart_through_weeks(t, chosen))
    step = max(1, int(weeks_per_job))
    for start in range(0, len(pending), step):
        part = pending[start : start + step]
        write_outbox(messages(data.for_weeks(part), t.email_list, sender, is_test, texts), outbox_path)
    return pending
