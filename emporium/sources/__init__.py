"""Readers and writers: Parquet feeds, delimited text feeds, stored tables, JDBC."""

from emporium.sources.feeds import Feeds, read_feed

__all__ = ["Feeds", "read_feed"]
