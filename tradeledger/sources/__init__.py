"""Typed scans of the document tables and the sinks that jobs write to."""

from tradeledger.sources.sinks import (
    materialize, run_concurrently, run_dir, stage, work_root, write_table,
)
from tradeledger.sources.tables import (
    SchemaMismatch, conformed, once, read_stream, read_table, table_path, write_documents, write_fitting,
)

__all__ = ["SchemaMismatch", "conformed", "materialize", "once", "read_stream", "read_table", "run_concurrently", "run_dir",
           "stage", "table_path", "work_root", "write_documents", "write_fitting",
           "write_table"]
