"""Inputs and outputs: the six tables, JDBC, stored queries, subscriber intake, the outbox."""

from pennant.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
