"""Exact ranks within groups that stay balanced under skew.

`Window.partitionBy(group).orderBy(...)` sends every row of a group to one
task, so a group holding a third of the data becomes a third of the job in
one task.  `rank_within_groups` orders rows by a hash and uses its leading bits
as a bucket: rows are ranked within (group, bucket), and the row counts of the
group's earlier buckets are added.  Bucket and rank depend on nothing but the
rows, so a recomputed or differently partitioned run gives the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                       rank_col: str = "rank", size_col: str = "group_n") -> DataFrame:
    """Add the 1-based position of each row within its group and the group size.

    The first of `order_cols` must be a 64-bit hash; together they must order
    rows totally (end with a unique column).  The group columns must be non-null.
    """
    keys = [*group_cols, "_bucket"]
    # A signed shift keeps the order of the hashes.
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(order_cols[0]), 64 - BUCKET_BITS))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    sizes = sizes.select(*keys, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"), F.sum("_cnt").over(group).alias(size_col))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (bucketed.withColumn("_within", within).join(sizes, keys)
            .withColumn(rank_col, (F.col("_within") + F.col("_before")).cast("long")).drop("_bucket", "_within", "_before"))
