"""Incremental processing of arriving posts: a streaming daily count and a batch-merged listing table."""
