"""Table schemas and readers, document parsing, and table sinks."""

from resync.sources.documents import (
    DOCUMENT_SCHEMA,
    document_vanid,
    is_json_object,
    is_usable,
    parse_payload,
)
from resync.sources.tables import (
    HISTORY_COLUMNS,
    PROFILE_HISTORY,
    PROFILE_VALUE_COLUMNS,
    SCHEMAS,
    SYNC_ERRORS,
    read_table,
    read_tables,
    register_views,
    source_query,
    table_path,
)

__all__ = [
    "DOCUMENT_SCHEMA", "HISTORY_COLUMNS", "PROFILE_HISTORY", "PROFILE_VALUE_COLUMNS",
    "SCHEMAS", "SYNC_ERRORS", "document_vanid", "is_json_object", "is_usable",
    "parse_payload", "read_table", "read_tables", "register_views", "source_query",
    "table_path",
]
