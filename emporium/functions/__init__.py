"""Column expressions shared by the jobs; all are built-in Spark functions."""

from emporium.functions.columns import (
    is_blank,
    is_missing,
    iso_date,
    is_valid_iso_date,
    round_whole,
    feed_order,
)

__all__ = ["is_blank", "is_missing", "iso_date", "is_valid_iso_date", "round_whole", "feed_order"]
