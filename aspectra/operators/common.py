"""Small shared helpers for operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.taxonomy import Taxonomy


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, 0 when whole is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def pct(part: Column, whole: Column) -> Column:
    return F.lit(100.0) * share(part, whole)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den with 0/0 = 0 (metric convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def total_over(col: str | Column, *partition: str) -> Column:
    """Sum over a small, already aggregated frame, optionally per partition."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).over(Window.partitionBy(*partition))


def round_half_up(c: Column, places: int) -> Column:
    scale = 10.0 ** places
    return F.floor(c * scale + 0.5) / scale


def explode_taxonomy(df: DataFrame, taxonomy: Taxonomy, name: str = "aspect",
                     index_name: str | None = "aspect_idx") -> DataFrame:
    """Repeat each row of a small frame once per taxonomy aspect."""
    out = df.select("*", F.posexplode(taxonomy.aspects_col()).alias("_aspect_pos", name))
    if index_name:
        out = out.withColumn(index_name, F.col("_aspect_pos").cast("int"))
    return out.drop("_aspect_pos")


def explode_values(df: DataFrame, values: Sequence[str], name: str, index_name: str | None = None) -> DataFrame:
    out = df.select("*", F.posexplode(F.array(*[F.lit(v) for v in values])).alias("_value_pos", name))
    if index_name:
        out = out.withColumn(index_name, F.col("_value_pos").cast("int"))
    return out.drop("_value_pos")


def long_counts(df: DataFrame, keys: Sequence[str], names: Sequence[str], counts: Sequence[Column],
                key_name: str) -> DataFrame:
    """Aggregate many conditional counts in one pass, then return them as rows.

    `counts[i]` is the count for `names[i]`; the result has columns `keys`,
    `key_name` and `n`.
    """
    agg = df.groupBy(*keys).agg(*[c.alias(f"_c{i}") for i, c in enumerate(counts)])
    entries = F.array(*[F.struct(F.lit(n).alias("k"), F.col(f"_c{i}").cast("long").alias("n"))
                        for i, n in enumerate(names)])
    return agg.select(*keys, F.inline(entries)).withColumnRenamed("k", key_name)
