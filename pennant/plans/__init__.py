"""The composed recap: dataset bundle, HTML rendering, weekly report and backfill."""
