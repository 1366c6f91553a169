"""Groups of rows small enough for numpy, and all pairs inside them.

Rows that must meet share a tile key.  A tile with many rows is cut into
chunks, and each pair of chunks becomes a cell of its own, so no task ever has
to hold a large group.  Cells are read from partitions sorted by cell, many at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 512


def in_cells(rows: DataFrame, keys: list[str], identity: str, chunk_rows: int = CHUNK_ROWS, load: Column | None = None,
             details: DataFrame | None = None) -> DataFrame:
    """Copy each row to the cells it takes part in, dealt out and sorted by cell.

    Adds `cell` (long), `chunk` and `mixed`.  Tiles of one row are left out.  In a
    mixed cell only rows of different chunks form pairs.  A row counts as `load`
    rows if that is given.  `details` has further columns for each `identity`; they
    join rows that are already cut into cells, so wide ones are only sent there.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"), F.sum(F.lit(1) if load is None else load).alias("_load")).where("_size > 1")
    chunks = F.ceil(F.col("_load") / chunk_rows)
    copied = (rows.join(sizes, keys).withColumn("_chunks", chunks)
              .withColumn("chunk", F.pmod(F.xxhash64(identity, F.lit("chunk")), F.col("_chunks")))
              .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_chunks") - 1))))
    cell = F.xxhash64(*keys, F.least("chunk", "_other"), F.greatest("chunk", "_other"))
    copied = copied.withColumn("cell", cell).withColumn("mixed", F.col("chunk") != F.col("_other")).drop("_size", "_load", "_chunks", "_other")
    if details is not None:
        copied = copied.join(details, identity)
    return copied.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about so many rows that never cut a cell."""
    waiting: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        waiting.append(table)
        count += table.num_rows
        if count < rows:
            continue
        table = pa.concat_tables(waiting)
        cell = table["cell"].to_numpy()
        last = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
        begins = np.append(np.flatnonzero(np.append(True, cell[1:last] != cell[:last - 1])), last) if last else np.zeros(1, int)
        start = 0
        while start < last:
            stop = int(begins[max(np.searchsorted(begins, start + rows, "right") - 1, np.searchsorted(begins, start, "right"))])
            yield table.slice(start, stop - start)
            start = stop
        waiting, count = [table.slice(last)], table.num_rows - last
    if count:
        yield pa.concat_tables(waiting)


def cell_pairs(table: pa.Table, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows that a cell brings together, in blocks of about `most` pairs."""
    cell, chunk = table["cell"].to_numpy(), table["chunk"].to_numpy()
    mixed = table["mixed"].to_numpy()
    begin = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    first = np.repeat(begin, np.diff(np.append(begin, len(cell))))
    earlier = np.arange(len(cell)) - first
    total = np.cumsum(earlier)
    start = 0
    while start < len(cell):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + most, "right")))
        counts = earlier[start:stop]
        right = np.repeat(np.arange(start, stop), counts)
        left = np.repeat(first[start:stop] - (np.cumsum(counts) - counts), counts) + np.arange(len(right))
        wanted = ~mixed[right] | (chunk[left] != chunk[right])
        yield left[wanted], right[wanted]
        start = stop


def join_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give both ends of each link, and all that had the label of one of them, the smaller of their labels.

    Labels are positions, and each labelled position carries its own label.
    """
    label = label.copy()
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label = label[label]
