"""Array expressions that Spark has no function for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_sum(values: Column) -> Column:
    """The sum of an array of longs up to each place.

    Each step adds the array to itself, shifted by twice as many places as in the
    step before, so n values take n log n additions.
    """
    def add_shifted(sums: Column, places: Column) -> Column:
        earlier = F.concat(F.array_repeat(F.lit(0).cast("long"), places), F.slice(sums, F.lit(1), F.size(sums) - places))
        return F.when(F.size(sums) > places, F.zip_with(sums, earlier, lambda a, b: a + b)).otherwise(sums)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), values, add_shifted)
