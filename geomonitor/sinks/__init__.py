"""Writers of derived tables and documents."""

from .feather import write_site_archives, write_site_texts
from .tables import add_rows, arrow_location, keep_for_run, publish_table, replace_partitions, write_documents

__all__ = ["add_rows", "arrow_location", "keep_for_run", "publish_table", "replace_partitions", "write_documents", "write_site_archives", "write_site_texts"]
