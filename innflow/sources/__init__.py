"""Where data comes from: table folders, landing listings, crawl documents."""

from innflow.sources.feed import page_form, read_crawl_documents
from innflow.sources.tables import read_table, table_path

__all__ = [
    "page_form",
    "read_crawl_documents",
    "read_table",
    "table_path",
]
