"""Command line: write the weekly recap outbox, run the history backfill, or show an analysis.

    python -m pennant report   --tables DIR --outbox DIR [--sender ADDR] [--week N] [--league ID ...] [--all-subscribers]
    python -m pennant backfill --tables DIR --outbox DIR [--sender ADDR] [--restart]
    python -m pennant show     --tables DIR NAME [--rows N]
    python -m pennant stream   --tables DIR --source DIR --output DIR --checkpoint DIR JOB [--once]

JOB is standings, current-week, live-points or game-lead. Without --once the stream keeps running and
picks up new files as they land in the source folder.
"""

from __future__ import annotations

import argparse

from pennant import config, jobs
from pennant.plans import report
from pennant.session import get_session
from pennant.sources.tables import load_tables
from pennant.streaming import game_lead
from pennant.streaming import jobs as streams


STREAMS = {
    "standings": lambda spark, t, src, ck, out, once: streams.start_luck_standings(
        spark, src, t.matchup, t.team, ck, out, available_now=once
    ),
    "current-week": lambda spark, t, src, ck, out, once: streams.start_current_week(
        spark, src, t.matchup, ck, out, available_now=once
    ),
    "live-points": lambda spark, t, src, ck, out, once: streams.start_live_team_week_points(
        spark, src, t.matchup, ck, out, available_now=once
    ),
    "game-lead": lambda spark, t, src, ck, out, once: game_lead.start_live_game_lead(
        spark, src, t.matchup, t.team, t.player, ck, out, available_now=once
    ),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pennant", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write each league's recap of its current week to the outbox")
    back = sub.add_parser("backfill", help="write the recap of every complete week to an outbox")
    show = sub.add_parser("show", help="print the rows of one analysis")
    stream = sub.add_parser("stream", help="run a streaming job over a folder of arriving score files")
    for p in (rep, back, show, stream):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    for p in (rep, back):
        p.add_argument("--outbox", required=True, help="outbox folder, partitioned by week_num")
        p.add_argument("--sender", default=config.DEFAULT_SENDER)
        p.add_argument("--all-subscribers", action="store_true", help="send to all active subscribers, not only test ones")
    rep.add_argument("--week", type=int, default=None)
    rep.add_argument("--league", type=int, action="append", default=None)
    back.add_argument("--restart", action="store_true", help="rewrite every week instead of resuming")
    show.add_argument("name", help="analysis name, e.g. luck_chart")
    show.add_argument("--rows", type=int, default=20)
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder the score files arrive in")
    stream.add_argument("--output", required=True, help="folder of the job's tables")
    stream.add_argument("--checkpoint", required=True, help="folder of the query's progress and state")
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    spark = get_session()
    if args.command == "report":
        t = load_tables(spark, args.tables, league_ids=args.league)
        reports = report.weekly_reports(t, args.week, args.sender, is_test=not args.all_subscribers)
        report.write_outbox(reports, args.outbox)
    elif args.command == "backfill":
        t = load_tables(spark, args.tables)
        written = report.run_backfill(
            spark, t, args.outbox, args.sender, is_test=not args.all_subscribers, resume=not args.restart
        )
        print(f"weeks written: {written}")
    elif args.command == "stream":
        t = load_tables(spark, args.tables)
        query = STREAMS[args.job](spark, t, args.source, args.checkpoint, args.output, args.once)
        query.awaitTermination()
    else:
        getattr(jobs, args.name)(spark, args.tables).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
