"""Reading and writing tables, and extracting job cards from stored pages."""
from wagelake.sources.tables import (
    SelfOverwriteError,
    SchemaConflictError,
    audit_tables,
    catalog_database,
    catalog_table,
    load_snapshot,
    overwrite_table,
    publish_table,
    publish_tables,
    read_csv_inferred,
    read_csv_text,
    read_optional_csv,
    read_table,
    refuse_own_input,
    register_table,
    run_folder,
    shared_root,
    snapshot,
    write_csv,
)

__all__ = [
    "SelfOverwriteError",
    "SchemaConflictError",
    "audit_tables",
    "catalog_database",
    "catalog_table",
    "load_snapshot",
    "overwrite_table",
    "publish_table",
    "publish_tables",
    "read_csv_inferred",
    "read_csv_text",
    "read_optional_csv",
    "read_table",
    "refuse_own_input",
    "register_table",
    "run_folder",
    "shared_root",
    "snapshot",
    "write_csv",
]
