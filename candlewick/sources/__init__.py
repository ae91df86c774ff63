"""Sources and sinks: input tables, the versioned table store and batch CSV files."""

from candlewick.sources.tables import TableStore, read_table

__all__ = ["TableStore", "read_table"]
