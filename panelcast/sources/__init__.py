"""Scans and sinks: explicit-schema readers, table writers and the run folder."""

from panelcast.sources.tables import (
    CSV_OPTIONS,
    FEED_SCHEMA,
    LOOKUP_SCHEMA,
    METADATA_SCHEMA,
    PANEL_SCHEMA,
    SUBMISSION_SCHEMA,
    CollidingColumnsError,
    MissingColumnsError,
    non_empty,
    read_exports,
    read_feed,
    read_lookup,
    read_metadata,
    read_submissions,
    read_table,
    require_columns,
    stored,
    table_path,
    work_dir,
    write_table,
)

__all__ = [
    "CSV_OPTIONS",
    "FEED_SCHEMA",
    "LOOKUP_SCHEMA",
    "METADATA_SCHEMA",
    "PANEL_SCHEMA",
    "SUBMISSION_SCHEMA",
    "CollidingColumnsError",
    "MissingColumnsError",
    "non_empty",
    "read_exports",
    "read_feed",
    "read_lookup",
    "read_metadata",
    "read_submissions",
    "read_table",
    "require_columns",
    "stored",
    "table_path",
    "work_dir",
    "write_table",
]
