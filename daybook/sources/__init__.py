"""Source tables: declared schemas and checked, lazy loading."""

from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import (
    FrameSources,
    SchemaMismatch,
    Sources,
    check_schema,
    load_table,
    read_sources,
)

__all__ = [
    "SCHEMAS",
    "FrameSources",
    "SchemaMismatch",
    "Sources",
    "check_schema",
    "load_table",
    "read_sources",
]
