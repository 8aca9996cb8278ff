"""Reading raw exports and stored tables; writing and laying out results."""

from cadenza.sources.catalog import Catalog, catalog_summary, conform, load_catalog, read_csv
from cadenza.sources.store import (
    TableStore,
    export_search_documents,
    materialize,
    path_exists,
    read_table,
    replace_table,
    scratch_root,
    summarize,
    write_clustered,
)

__all__ = [
    "Catalog",
    "TableStore",
    "catalog_summary",
    "conform",
    "export_search_documents",
    "load_catalog",
    "materialize",
    "path_exists",
    "read_csv",
    "read_table",
    "replace_table",
    "scratch_root",
    "summarize",
    "write_clustered",
]
