"""Sources and sinks."""

from quarry.sources.sinks import write_csv, write_report, write_table
from quarry.sources.tables import SCHEMAS, TABLES, read_table, table_path
from quarry.sources.text import (
    import_csv,
    read_clusters,
    read_csv,
    read_curated_clusters,
    read_delimited,
    read_edges,
    read_lines,
)

__all__ = [
    "SCHEMAS", "TABLES", "read_table", "table_path", "read_csv", "read_delimited",
    "import_csv", "read_lines", "read_edges", "read_clusters", "read_curated_clusters", "write_report", "write_csv",
    "write_table",
]
