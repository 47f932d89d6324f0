"""Reading source tables and writing/reading dated snapshots."""

from segmentkit.sources.snapshots import (
    read_snapshot,
    segment_export,
    snapshot_path,
    write_snapshot,
    write_table,
)
from segmentkit.sources.tables import read_table, table_scan

__all__ = [
    "read_snapshot",
    "read_table",
    "segment_export",
    "snapshot_path",
    "table_scan",
    "write_snapshot",
    "write_table",
]
