"""Sources and sinks: Parquet tables, delivered CSV intake files and report folders."""

from creditlab.sources.tables import read_table

__all__ = ["read_table"]
