"""Large JSON arrays, read by many tasks whatever their layout.

Spark splits files, but an array in one document has no line structure to split
it by.  Here every task cuts its part of a file at closing braces.  Whether a brace
ends a record depends on the strings and brackets before it, back to the start of
the file.  So a first pass sums up each part: how many quotes it has, and how far
brackets open and close inside and outside of strings.  From these sums, one short
row for each part, follows the state in which each part begins.  The second pass
then gives back whole records, and joins those that run over the end of a part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ESCAPED = re.compile(r"\\.", re.DOTALL)


def bracket_sums(piece: str) -> tuple[int, int, int]:
    """Quotes in a piece of JSON, and what its brackets add to the depth outside and inside of strings, if it starts outside."""
    parts = (ESCAPED.sub("", piece) if "\\" in piece else piece).split('"')
    depth = [0, 0]
    for i, part in enumerate(parts):
        depth[i % 2] += part.count("{") + part.count("[") - part.count("}") - part.count("]")
    return len(parts) - 1, depth[0], depth[1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The pieces of each part of a file (path, start), in order; each ends with the brace that it was cut at."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for part, pieces in groupby(rows, key=lambda row: row[:2]):
        yield part, (piece + "}" for _, _, piece in pieces)


def read_array_records(spark: SparkSession, path: str) -> DataFrame:
    """The objects of the JSON arrays at a path, each as JSON text in the column `record`.

    Every file holds one array.  Elements that aren't objects are left out.
    """
    pieces = spark.read.text(path, lineSep="}").select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), texts in _parts(batches):
            quotes, depth = 0, [0, 0]
            for text in texts:
                more, outside, inside = bracket_sums(text)
                depth[quotes % 2] += outside
                depth[1 - quotes % 2] += inside
                quotes += more
            yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "quotes": quotes, "outside": depth[0], "inside": depth[1]}])

    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    states = pieces.mapInArrow(sums, "file string, start long, quotes long, outside long, inside long")
    states = states.withColumn("quoted", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    states = states.withColumn("depth", F.coalesce(F.sum(F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))).over(before), F.lit(0)))
    # One short row for each part of a file that a task reads.
    shared = spark.sparkContext.broadcast({(r["file"], r["start"]): (r["quoted"], r["depth"]) for r in states.collect()})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), texts in _parts(batches):
            quoted, depth = shared.value[file, start]
            held, whole, found = [], depth < 2, []
            for text in texts:
                quotes, *change = bracket_sums(text)
                depth += change[quoted]
                quoted = (quoted + quotes) % 2
                held.append(text)
                if depth == 1 and not quoted:
                    found.append({"file": file, "start": start, "opens": whole, "ends": True, "record": "".join(held)})
                    held, whole = [], True
            if held:
                found.append({"file": file, "start": start, "opens": whole, "ends": False, "record": "".join(held)})
            yield pa.RecordBatch.from_pylist(found)

    found = pieces.mapInArrow(records, "file string, start long, opens boolean, ends boolean, record string")
    # At most two pieces of each part belong to records that other parts share.
    order = Window.partitionBy("file").orderBy("start", "opens")
    cut = found.where("not (opens and ends)").withColumn("number", F.sum(F.col("opens").cast("int")).over(order))
    joined = cut.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("parts"), F.max("ends").alias("ends"))
    every = found.where("opens and ends").select("record").unionByName(joined.where("ends").select(F.array_join("parts.record", "").alias("record")))
    return every.select(F.regexp_extract("record", r"(?s)\{.*", 0).alias("record")).where("record <> ''")
