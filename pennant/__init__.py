"""pennant: weekly recaps for head-to-head fantasy baseball leagues, computed on Spark.

From the team, player, matchup, score and subscriber tables the library computes, for every
league in one job, the latest complete week, season standings with a median-based luck score,
each team's best and worst performers, day-by-day box scores, and a table of ready-to-send
HTML recap messages.

Layout:
    sources/    reading the tables with their declared schemas, JDBC, stored queries,
                subscriber intake and the outbox sink
    functions/  column expressions (positions, names, records, number and HTML formatting)
    operators/  DataFrame -> DataFrame building blocks (weeks, standings, players, box scores,
                subscribers, data-quality checks)
    plans/      the composed recap: dataset bundle, HTML rendering, report and backfill
    streaming/  Structured Streaming versions of the standings, week and points jobs
    jobs        one function per analysis taking (spark, tables_dir)
"""

__version__ = "0.1.0"
