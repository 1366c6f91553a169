"""Packing tokenised documents into training sequences of one length.

Documents are tokenised where they are read; only lengths and checksums (and,
if asked for, the ids) go on.  How to fill sequences depends on nothing but how
many pieces there are of each length, at most one number per possible length.
From these counts the driver plans recipes: a recipe is a list of lengths that
share a sequence, with the number of sequences made by it.  The largest length
left is completed exactly where one, two or three other lengths add up to its
gap, which an index of their sums tells; what has no exact complement is filled
by best fit.

Pieces then find their place by their rank among those of equal length.  Ranks
come in two levels, within hash groups and over the groups' sizes, so that a
length shared by a third of all pieces is ranked by many tasks.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectra.session import new_output_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# How this vocabulary splits text before merging, as published with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE given as tokenizer JSON; its ids equal those of the `tokenizers` library."""
    parsed = json.loads(definition)
    special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
    # The JSON writes printable bytes as themselves and the others as code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def document_pieces(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise and cut: doc_id, piece, start, length, ids_crc32 and, with `keep_ids`, ids.

    A document is its token ids and a closing 0; null text is empty.  Longer
    ones are cut so that only the first piece is shorter than `capacity`.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(shared.value)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                begin, end, piece = 0, (len(ids) - 1) % capacity + 1, 0
                while begin < len(ids):
                    part = ids[begin:end]
                    rows.append(row)
                    found.append((piece, begin, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if keep_ids else None))
                    begin, end, piece = end, end + capacity, piece + 1
            piece, start, length, crc, ids = zip(*found) if found else ((),) * 5
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


class SumIndex:
    """Which one, two or three available lengths add up to a gap.

    Pairs of lengths are filed under their sum, the larger member descending; a
    triple is a length and a pair filed under the rest.  Lengths only ever get
    used up, so each sum remembers how far its combinations are gone for good.
    """

    def __init__(self, left: np.ndarray):
        """`left` holds how many pieces there are of each length; the caller lowers it in place."""
        self.left = left
        lengths = np.flatnonzero(left).astype(np.int32)
        high, low = np.tril_indices(len(lengths))
        larger, total = lengths[high], lengths[high] + lengths[low]
        larger, total = larger[total < len(left)], total[total < len(left)]
        order = np.lexsort((-larger, total))
        self.larger = larger[order]
        self.end = np.searchsorted(total[order], np.arange(len(left)), "right")
        self.first_pair = np.searchsorted(total[order], np.arange(len(left)))
        self.first_triple = np.arange(len(left)) - 2

    def _pair(self, total: int, begin: int) -> int | None:
        """The place of the first available pair of a sum, from a place on."""
        larger = self.larger[begin:self.end[total]]
        fits = (self.left[larger] > (2 * larger == total)) & (self.left[total - larger] > 0)
        at = int(fits.argmax()) if len(fits) else 0
        return begin + at if len(fits) and fits[at] else None

    def _members(self, total: int, place: int) -> list[int]:
        return [int(self.larger[place]), total - int(self.larger[place])]

    def complement(self, gap: int) -> list[int] | None:
        """Available lengths that fill a gap exactly, as few as possible and the largest first."""
        if self.left[gap]:
            return [gap]
        place = self._pair(gap, self.first_pair[gap])
        self.first_pair[gap] = self.end[gap] if place is None else place
        if place is not None:
            return self._members(gap, place)
        for largest in np.flatnonzero(self.left[:max(0, self.first_triple[gap]) + 1])[::-1].tolist():
            if 3 * largest < gap:
                break
            self.first_triple[gap] = largest
            rest = gap - largest
            begin = self.first_pair[rest] + np.searchsorted(-self.larger[self.first_pair[rest]:self.end[rest]], -largest)
            self.left[largest] -= 1
            place = self._pair(rest, begin)
            self.left[largest] += 1
            if place is not None:
                return [largest, *self._members(rest, place)]
        self.first_triple[gap] = 0
        return None


def plan_recipes(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Recipes (lengths, number of sequences) that use up all pieces of the given lengths."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    sums, recipes = SumIndex(left), []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            members, gap = [length], capacity - length
            while gap:
                exact = sums.complement(gap)
                fitting = exact or np.flatnonzero(left[:gap + 1])[-1:].tolist()
                if not fitting:
                    break
                for x in fitting:
                    left[x] -= 1
                members += fitting
                gap -= sum(fitting)
            # The same recipe serves as often as every length in it is there.
            uses = {x: members.count(x) for x in members}
            more = min(int(left[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                left[x] -= more * n
            recipes.append((members, more + 1))
    return recipes


def _places(recipes: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (length, first rank) keys with the first sequence and the offset of each range of ranks."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for members, times in recipes:
        offset = 0
        for length in members:
            rank = taken.get(length, 0)
            rows.append(((length << 48) + rank, sequence, offset))
            taken[length] = rank + times
            offset += length
        sequence += times
    keys, sequences, offsets = (np.array(x, np.int64) for x in zip(*sorted(rows)))
    return keys, sequences, offsets


def _place_column(spark: SparkSession, recipes: list[tuple[list[int], int]], length: Column, rank: Column) -> Column:
    shared = spark.sparkContext.broadcast(_places(recipes))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        keys, sequences, offsets = shared.value
        wanted = (lengths.to_numpy(zero_copy_only=False) << 48) + ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, wanted, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + wanted - keys[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    return place(length, rank)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece its sequence_id and its offset there; all other columns stay.

    `pieces` is read several times, so it should be a stored table.  An empty
    table stays empty.  Exact repeats of a piece are packed like any others.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    groups = math.isqrt(max(counts.values())) + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy("length", "_group").count()
             .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    place = _place_column(pieces.sparkSession, plan_recipes(counts, capacity), F.col("length"), F.col("_rank"))
    return (grouped.withColumn("_within", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])
            .withColumn("_rank", F.col("_before") + F.col("_within")).withColumn("_place", place)
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents (doc_id, text; other columns are ignored)."""
    folder = new_output_dir(documents.sparkSession, "pieces")
    document_pieces(documents, definition, capacity, keep_ids).write.parquet(folder)
    return pack_pieces(documents.sparkSession.read.parquet(folder), capacity)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer definition from a folder, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        return source.read()


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2,048 tokens."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
