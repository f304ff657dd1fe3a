"""Readers and writers for the landed tables and the job outputs."""

from ledgerflow.sources.tables import (read_event_lines, read_load_runs, read_table,
                                       read_transactions, table_path)

__all__ = ["read_table", "read_transactions", "read_event_lines", "read_load_runs", "table_path"]
