"""The command line and the subscriber table writer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pennant.__main__ import main
from pennant.sources.subscribers import conform_subscribers, enforce_subscriber_rules, write_subscribers


def test_cli_report_and_show(spark, small_dir, scratch, capsys):
    outbox = os.path.join(scratch, "outbox")
    main(["report", "--tables", small_dir, "--outbox", outbox, "--sender", "recap@example.com"])
    stored = spark.read.parquet(outbox)
    assert stored.count() > 0 and {r.sender for r in stored.select("sender").collect()} == {"recap@example.com"}
    main(["show", "--tables", small_dir, "current_week"])
    assert "league_id" in capsys.readouterr().out


def test_subscriber_table_and_quarantine(spark, scratch):
    # made-up addresses for the test
    raw = spark.createDataFrame(
        [("a@example.com", 1, 0), ("", 1, 0), (None, 1, 1), ("b" * 300, 0, 0)],
        "email string, is_active int, is_test_email int",
    )
    accepted, rejected = conform_subscribers(raw)
    write_subscribers(accepted, rejected, os.path.join(scratch, "subs"), os.path.join(scratch, "quarantine"))
    assert [r.email for r in spark.read.parquet(os.path.join(scratch, "subs")).collect()] == ["a@example.com"]
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 3


def test_writer_refuses_rule_breaking_rows(spark, scratch):
    bad = spark.createDataFrame([("",)], "email string").select(
        "email", F.lit(1).alias("is_active"), F.lit(0).alias("is_test_email")
    )
    with pytest.raises(Exception, match="subscriber rule"):
        enforce_subscriber_rules(bad).write.parquet(os.path.join(scratch, "never"))


def test_cli_stream_once(spark, small_dir, scratch):
    import shutil

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    shutil.copy(f"{small_dir}/matchup_scoring_period_team.parquet", os.path.join(src, "part-0.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    main(["stream", "--tables", small_dir, "--source", src, "--output", out, "--checkpoint", ck, "--once", "current-week"])
    from pennant import jobs
    from pennant.streaming.jobs import current_week

    assert sorted(current_week(spark, out).collect()) == sorted(jobs.current_week(spark, small_dir).collect())
