"""Joins to small lookup tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows (a few tens of MB of short keys) are
# broadcast to every task; larger ones are shuffle-joined, and adaptive
# execution splits skewed keys.
MAX_BROADCAST_ROWS = 500_000


def sized(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The lookup table with a broadcast hint when its row count is within
    `max_rows`; otherwise unchanged, so the join shuffles instead."""
    n = lookup.count()
    return F.broadcast(lookup) if n <= max_rows else lookup
