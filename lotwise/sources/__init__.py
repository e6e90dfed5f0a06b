"""Readers and writers of the listing tables, with declared schemas."""

from lotwise.sources.tables import (
    POSTS_SCHEMA, SCORES_SCHEMA, SITES_SCHEMA, export_csv, read_closings, read_posts, read_posts_csv,
    read_scores, read_sites, table_path, write_table,
)

__all__ = [
    "POSTS_SCHEMA", "SCORES_SCHEMA", "SITES_SCHEMA", "export_csv", "read_closings", "read_posts", "read_posts_csv",
    "read_scores", "read_sites", "table_path", "write_table",
]
