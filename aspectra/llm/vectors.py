"""Near duplicates among embeddings, exact for a cosine threshold.

Two unit vectors with cosine c are at squared distance 2 - 2c.  After a rotation
to principal axes, the axes are dealt out to a few blocks, and each block gets a
part of the allowed squared distance in proportion to its variance.  A close
pair must keep to that budget in at least one block, so it is found by joining
each block on its own: vectors meet when their first coordinates in the block
fall into the same strip or neighbouring ones, and a pair goes on when it keeps
to the block's budget.  The cosine of every such pair is then computed in double
precision from the full vectors.

Equal vectors are one node with a weight.  Tasks return link counts per node and
a few links that connect what they found connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.components import connected_components, stored
from aspectra.llm.tiles import in_cells, whole_cells

BLOCKS = 4
CELL_ROWS = 2048


def _unit(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes (as columns) and variances of all unit vectors; each task adds up its own products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if batch.num_rows:
                found = np.hstack([_unit(batch.column(0), width), np.ones((batch.num_rows, 1))])
                total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = np.zeros((width + 1) ** 2)
    for row in vectors.select("embedding").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(width + 1, width + 1)
    count = max(1.0, sums[-1, -1])
    mean = sums[-1, :-1] / count
    variances, axes = np.linalg.eigh(sums[:-1, :-1] / count - np.outer(mean, mean))
    return axes[:, ::-1], np.maximum(variances[::-1], 0)


def _links_of_width(nodes: DataFrame, width: int, cosine: float) -> DataFrame:
    """Link weights and connecting links of the vectors with one number of components: node, high, links, peer."""
    axes, variances = _principal_axes(nodes, width)
    blocks = min(BLOCKS, width)
    # Every block starts with one of the widest axes.
    parts = [np.arange(b, width, blocks) for b in range(blocks)]
    shares = np.array([variances[p].sum() + 1e-9 for p in parts])
    allowed = 2 - 2 * cosine + 1e-9
    budgets = allowed * shares / shares.sum()
    strip = np.sqrt(budgets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lead = _unit(batch.column("embedding"), width) @ axes[:, [p[0] for p in parts]]
            home = np.floor(lead / strip).astype(np.int64)
            for b in range(blocks):
                for guest in (0, 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(batch.num_rows, b)), pa.array(home[:, b] + guest), pa.array(np.full(batch.num_rows, bool(guest))), *batch.columns],
                        ["block", "strip", "guest", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 1024):
            cell, chunk, mixed = (table[x].to_numpy() for x in ("cell", "chunk", "mixed"))
            guest, block = table["guest"].to_numpy(), table["block"].to_numpy()
            node, high, weight = (table[x].to_numpy() for x in ("node", "high", "weight"))
            unit = _unit(table["embedding"], width)
            turned = unit @ axes
            begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            for begin, end in zip(begins, np.append(begins[1:], len(cell))):
                b, some = block[begin], slice(begin, end)
                # Members of one strip meet each other and the guests from the strip below.
                rows = begin + np.flatnonzero(~guest[some])
                flat = turned[:, parts[b]]
                size = (flat[some] ** 2).sum(axis=1)
                apart = size[rows - begin][:, None] + size[None, :] - 2 * (flat[rows] @ flat[some].T)
                left, right = np.nonzero(apart <= budgets[b] + 1e-9)
                left, right = rows[left], right + begin
                wanted = (guest[right] | (left < right)) & (~mixed[left] | (chunk[left] != chunk[right]))
                left, right = left[wanted], right[wanted]
                near = np.zeros(len(left), bool)
                for start in range(0, len(left), 1 << 16):
                    part = slice(start, start + (1 << 16))
                    close = np.einsum("ij,ij->i", unit[left[part]], unit[right[part]]) >= cosine
                    # A pair that keeps to several budgets counts in the first such block only.
                    gaps = (turned[left[part]] - turned[right[part]]) ** 2
                    for earlier in range(b):
                        close &= gaps[:, parts[earlier]].sum(axis=1) > budgets[earlier] + 1e-9
                    near[part] = close
                left, right = left[near], right[near]
                if not len(left):
                    continue
                links = np.bincount(left, weight[right], len(node)) + np.bincount(right, weight[left], len(node))
                group = np.arange(len(node))
                while True:
                    lower = np.minimum(group[left], group[right])
                    before = group.copy()
                    np.minimum.at(group, left, lower)
                    np.minimum.at(group, right, lower)
                    group = group[group]
                    if (group == before).all():
                        break
                seen = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[seen]), pa.array(high[seen]), pa.array(links[seen].astype(np.int64)), pa.array(node[group[seen]])], ["node", "high", "links", "peer"])

    fields = "label string, node long, high long, weight long, embedding array<double>"
    dealt = nodes.select("label", "node", "high", "weight", "embedding").mapInArrow(deal, f"block long, strip long, guest boolean, {fields}")
    cells = in_cells(dealt, ["label", "block", "strip"], "high", CELL_ROWS)
    return cells.mapInArrow(compare, "node long, high long, links long, peer long")


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least `cosine`.

    Takes vec_id, embedding and label; other columns are ignored.  Returns for
    each input row vec_id, n_links (other rows linked directly), component_id
    (the smallest vec_id reachable by links, itself included) and kept (whether
    that is its own).  Vectors that are null, of length zero, or hold null or
    non-finite components link with nothing, and so do rows without a label or an
    id.  Vectors with different numbers of components never link.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists(numbers, lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), numbers.alias("embedding"), usable.alias("usable"))
    rows = rows.withColumns({"high": F.when(F.col("usable"), F.xxhash64("label", "embedding")), "low": F.when(F.col("usable"), F.xxhash64("embedding", "label"))})
    nodes = stored(rows.where("usable").groupBy("high", "low").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vectors")
    widths = [r[0] for r in nodes.select(F.size("embedding")).distinct().collect()]
    found = spark.createDataFrame([], "node long, high long, links long, peer long")
    for width in widths:
        found = found.unionByName(_links_of_width(nodes.where(F.size("embedding") == width), width, cosine))
    found = stored(found, "vector-links")
    counts = found.groupBy("node", "high").agg(F.sum("links").alias("links"))
    labels = (nodes.select("high", "low", "node", "weight").join(counts, ["node", "high"], "left")
              .join(connected_components(found.select("node", "peer")), "node", "left")
              .select("high", "low", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id", "high", "low").join(labels, ["high", "low"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def link_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near duplicates among all embeddings that share a label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
