"""Label folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label value, or all of them where there are fewer.

    Rows are chosen by a hash of their key, so the sample is the same in every
    run.  Only one count for each label value reaches the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    keep = F.lit(False)
    for value, count in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < F.lit(int(min(1.0, per_label / count) * 1_000_000))))
    return rows.where(keep)
