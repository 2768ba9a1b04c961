"""Structured Streaming versions of the standings, current-week and live points jobs.

Each job reads score rows as a file stream, keeps no watermark (no row is ever dropped for
lateness) and writes through foreachBatch into folders keyed by the micro-batch id, so a
batch replayed after a restart replaces its own output instead of adding to it.
"""
