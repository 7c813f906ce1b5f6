"""Sources and sinks: tables, SQL results, feed text files, and the writers that publish them."""

from feedlake.sources.tables import read_lines, read_query, read_table

__all__ = ["read_lines", "read_query", "read_table"]
