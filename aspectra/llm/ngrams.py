"""Similarity join of documents on their sets of word n-grams, exact for a Jaccard threshold.

Sets that are similar enough have similar sizes and few elements that only one
of them holds.  Sizes are cut into bands.  Within a band, the hash space of
n-grams is cut into one part more than two similar sets can have differences,
so they agree in at least one whole part.  Documents that agree in a part form
a tile, and no similar pair is missed.

Texts with equal sets are first reduced to one representative.  Every
representative is then compared with the leader that it shares most tiles with,
which already joins most copies.  Only tiles that still hold several groups
compare all their pairs.  Each comparison starts with sizes and bitmaps of hashed
n-grams, wider for larger sets: counting bits bounds the overlap from above.  What passes is
verified by intersecting the sorted sets.  Groups come from connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.components import connected_components, stored
from aspectra.llm.textbytes import ASCII_LOWER, SPACE, byte_blocks, mix, word_hashes, word_starts
from aspectra.llm.tiles import cell_pairs, in_cells, join_labels, whole_cells

BITMAP_BITS = 2048
MOST_BITMAP_BITS = 1 << 17
COMPARED_BYTES = 1 << 25  # bitmaps compared at once
BAND_RATIO = 1.6
BITMAP_KEYS = 1 << 25
CELL_BYTES = 8_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.

    A to Z are lower-cased and words are parted by ASCII white space.  A text
    with fewer words is one n-gram as a whole; one without words has none.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in byte_blocks(texts):
        data = ASCII_LOWER[data]
        is_word = ~SPACE[data]
        starts = word_starts(is_word, bounds)
        hashes = word_hashes(data, is_word, starts)
        first = np.searchsorted(starts, bounds)
        grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            grams += hashes[i:i + len(grams)] * weights[i]
        grams = mix(grams)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= words:
                yield np.unique(grams[begin:end - words + 1])
            elif end > begin:
                yield mix((hashes[begin:end] * weights[:end - begin]).sum(keepdims=True) + np.uint64(end - begin))
            else:
                yield np.zeros(0, np.uint64)


@lru_cache(maxsize=8)
def _bands(percent: int, largest: int) -> tuple[list[int], list[int], list[int]]:
    """Lowest size, number of parts and of spare parts of each band up to a size.

    Spare parts let most documents skip parts in which they have nothing: two
    sets with at most as many empty parts as there are spare ones also agree in
    a part that isn't empty.
    """
    lows, parts, spares, low = [], [], [], 1
    while low <= largest:
        high = max(low + 1, int(low * BAND_RATIO))
        differences = (high - 1) * (100 - percent) // percent
        spare = 2 + differences // 16 if differences >= 16 else 0
        lows.append(low)
        parts.append(differences + 1 + spare)
        spares.append(spare)
        low = high
    return lows, parts, spares


def _tile_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """One key for each part of the set, in its own band and in those of smaller sets that may be similar."""
    size = len(grams)
    lows, parts, spares = _bands(percent, 1 << size.bit_length())
    smallest = -(-size * percent // 100)
    keys = []
    place, content = mix(grams ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32), mix(grams + np.uint64(0x14057B7EF767814F))
    for band in range(int(np.searchsorted(lows, smallest, "right")) - 1, int(np.searchsorted(lows, size, "right"))):
        part = (place % np.uint64(parts[band])).astype(np.int64)
        total = np.zeros(parts[band], np.uint64)
        np.add.at(total, part, content)
        key = mix(total + mix(np.arange(parts[band], dtype=np.uint64) + np.uint64(band << 32)))
        filled = np.bincount(part, minlength=parts[band]) > 0
        keys.append(key if (~filled).sum() > spares[band] or not spares[band] else key[filled])
    return np.concatenate(keys).view(np.int64)


def _bitmap(grams: np.ndarray) -> bytes:
    """Whether an odd number of n-grams fall on each bit.

    There is about a bit for each n-gram, so large sets don't all look alike.
    """
    bits = min(max(BITMAP_BITS, 1 << (len(grams) - 1).bit_length()), MOST_BITMAP_BITS)
    hits = np.bincount(((grams >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


class Sketches:
    """Bitmaps of several widths, ready for comparisons of many pairs.

    A bitmap folded in half is the one of half as many bits, so two of them are
    compared in the width of the narrower one.
    """

    def __init__(self, bitmaps: pa.Array | pa.ChunkedArray):
        every = bitmaps.to_pylist()
        self.level = np.array([(8 * len(x) // BITMAP_BITS).bit_length() - 1 for x in every], np.int64)
        self.by_level = {}
        rows, words = np.zeros(0, np.int64), None
        for level in range(int(self.level.max(initial=0)), -1, -1):
            width = BITMAP_BITS // 64 << level
            own = np.flatnonzero(self.level == level)
            narrow = np.frombuffer(b"".join([every[i] for i in own]), np.uint64).reshape(-1, width)
            words = narrow if words is None else np.concatenate([words[:, :width] ^ words[:, width:], narrow])
            rows = np.append(rows, own)
            place = np.zeros(len(every), np.int64)
            place[rows] = np.arange(len(rows))
            self.by_level[level] = place, words

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many bits differ in each pair; each is an n-gram, at least, that only one set holds."""
        result, lower = np.zeros(len(left), np.int64), np.minimum(self.level[left], self.level[right])
        for level in np.unique(lower).tolist():
            place, words = self.by_level[level]
            here, most = np.flatnonzero(lower == level), COMPARED_BYTES // (8 * words.shape[1])
            for first in range(0, len(here), most):
                some = here[first:first + most]
                result[some] = np.bitwise_count(words[place[left[some]]] ^ words[place[right[some]]]).sum(axis=1, dtype=np.int64)
        return result


def sign_documents(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, content hashes, tile keys and bitmap of each text's set: doc_id, n_shingles, high, low, keys, bitmap."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, keys, bitmaps = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), words):
                sizes.append(len(grams))
                high.append(int(mix(grams + np.uint64(1)).sum().view(np.int64)))
                low.append(int(mix(grams + np.uint64(2)).sum().view(np.int64)))
                keys.append(_tile_keys(grams, percent) if len(grams) else np.zeros(0, np.int64))
                bitmaps.append(_bitmap(grams) if len(grams) else None)
            ends = np.append(0, np.cumsum([len(x) for x in keys])).astype(np.int32)
            every = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(every)), pa.array(bitmaps, pa.binary())],
                ["doc_id", "n_shingles", "high", "low", "keys", "bitmap"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, high long, low long, keys array<long>, bitmap binary")


def _exact_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Sorted n-gram sets of the representatives in `wanted` (row, doc_id, high): row, grams."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), words))
            high = [int(mix(x + np.uint64(1)).sum().view(np.int64)) for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(high, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                                             ["doc_id", "high", "grams"])

    # Stored, so that Spark knows how few ids there are and can leave the texts where they are.
    ids = stored(wanted.select("doc_id").distinct(), "wanted")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id", "left_semi")
    # An id may come with several texts; only the representative's own set counts, once.
    found = texts.mapInArrow(sets, "doc_id long, high long, grams binary")
    return found.join(wanted, ["doc_id", "high"]).dropDuplicates(["row"]).select("row", "grams")


def _within_bound(size: np.ndarray, sketches: Sketches, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets may reach the threshold, by their sizes and by the bits that only one bitmap has."""
    near = np.flatnonzero(100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right]))
    return near[(100 + percent) * sketches.apart(left[near], right[near]) <= (100 - percent) * (size[left[near]] + size[right[near]])]


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    at = np.searchsorted(x, y)
    both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def _similar_pairs(documents: DataFrame, classes: DataFrame, pairs: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets reach the threshold; exact sets are made only for what their sketches allow."""
    @F.arrow_udf("boolean")
    def may_reach(a_size: pa.Array, b_size: pa.Array, a_bits: pa.Array, b_bits: pa.Array) -> pa.Array:
        n, result = len(a_size), np.zeros(len(a_size), bool)
        if n:
            sizes = np.concatenate([a_size.to_numpy(), b_size.to_numpy()])
            result[_within_bound(sizes, Sketches(pa.chunked_array([a_bits, b_bits])), np.arange(n), np.arange(n, 2 * n), percent)] = True
        return pa.array(result)

    @F.arrow_udf("boolean")
    def reaches(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(left, right))
        return pa.array([_reaches(x, y, percent) for x, y in sets], pa.bool_())

    sketched = pairs.join(sketches.toDF("a", "a_size", "a_bits"), "a").join(sketches.toDF("b", "b_size", "b_bits"), "b")
    near = stored(sketched.where(may_reach("a_size", "b_size", "a_bits", "b_bits")).select("a", "b"), "near")
    wanted = near.select(F.explode(F.array("a", "b")).alias("row")).distinct().join(classes.select("row", "doc_id", "high"), "row")
    sets = stored(_exact_sets(documents, wanted, words), "sets")
    return near.join(sets.toDF("a", "a_grams"), "a").join(sets.toDF("b", "b_grams"), "b").where(reaches("a_grams", "b_grams")).select("a", "b")


def _links(row: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """One link (a, b) from each row to the first of its group."""
    other = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(row[label[other]]), pa.array(row[other])], ["a", "b"])


def _tile_candidates(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all pairs of different components in one tile that their sketches don't rule out.

    A group of many near copies gives one link for each of them, not one for each pair.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            row, size, group = (table[x].to_numpy() for x in ("row", "n_shingles", "component"))
            bitmaps, label = Sketches(table["bitmap"]), np.arange(len(row))
            for left, right in cell_pairs(table, 1 << 17):
                open_pairs = (group[left] != group[right]) & (label[left] != label[right])
                left, right = left[open_pairs], right[open_pairs]
                passed = _within_bound(size, bitmaps, left, right, percent)
                label = join_labels(label, left[passed], right[passed])
            yield _links(row, label)

    cells = in_cells(members, ["key"], "row", details=sketches).select("cell", "chunk", "mixed", "row", "n_shingles", "component", "bitmap")
    return cells.mapInArrow(compare, "a long, b long").distinct()


def _similar_in_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar pairs within a cluster; `sets` has row, grams, cluster and component.

    Where many sets are almost similar enough, each is sent once for a whole
    cell of others and not once for every pair.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 1):
            row, group = table["row"].to_numpy(), table["component"].to_numpy()
            grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
            size, bitmaps = np.array([len(x) for x in grams]), Sketches(pa.array([_bitmap(x) for x in grams], pa.binary()))
            label = np.arange(len(row))
            for left, right in cell_pairs(table, 1 << 14):
                open_pairs = (group[left] != group[right]) & (label[left] != label[right])
                left, right = left[open_pairs], right[open_pairs]
                found = [i for i in _within_bound(size, bitmaps, left, right, percent).tolist() if _reaches(grams[left[i]], grams[right[i]], percent)]
                label = join_labels(label, left[found], right[found])
            yield _links(row, label)

    cells = in_cells(sets, ["cluster"], "row", CELL_BYTES, F.length("grams")).select("cell", "chunk", "mixed", "row", "component", "grams")
    return cells.mapInArrow(compare, "a long, b long")


def _shared_tiles(signed: DataFrame) -> DataFrame:
    """The tiles that hold different sets: key, row, and the smallest and largest row of the tile (low_end, high_end).

    Tiles are first reduced to their ends, in every task before any exchange.
    Few keys are shared, so a bitmap of them then spares most others the way.
    """
    tiles = signed.select(F.explode("keys").alias("key"), "row")
    ends = stored(tiles.groupBy("key").agg(F.min("row").alias("low_end"), F.max("row").alias("high_end")).where("low_end < high_end"), "tile-ends")
    bits = ends.select((F.col("key").bitwiseAND(F.lit(BITMAP_KEYS - 1))).alias("bit")).groupBy(F.shiftright("bit", 6).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_KEYS // 64, np.int64)
    bitmap[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    shared = signed.sparkSession.sparkContext.broadcast(bitmap)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy()
            bit = keys & (BITMAP_KEYS - 1)
            held = (shared.value[bit >> 6] >> (bit & 63)) & 1 == 1
            rows = np.repeat(batch["row"].to_numpy(), batch["keys"].value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys[held]), pa.array(rows[held])], ["key", "row"])

    return signed.select("keys", "row").mapInArrow(known, "key long, row long").join(ends, "key")


def group_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least `percent` / 100.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached over similar pairs, for each input row; other columns are ignored.
    Texts without words (or null) have no n-gram and are alone.  Rows that repeat
    an id are grouped by their own texts.  A row without an id takes the group of
    equal texts, but links no one.
    """
    signed = stored(sign_documents(documents, words, percent).withColumn("row", F.monotonically_increasing_id()), "signed")
    # Equal sets form a class, which the row with the smallest id represents.
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "high", "low")
                     .agg(F.min(F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row")).alias("least")).select("n_shingles", "high", "low", "least.*"), "classes")
    chosen = signed.join(classes.select("row"), "row")
    members = stored(_shared_tiles(chosen), "members")
    sketches = chosen.select("row", "n_shingles", "bitmap").join(members.select("row").distinct(), "row", "left_semi")
    sketches = stored(sketches, "sketches")
    # The ends of a tile lead it; each member meets the leader that it shares most tiles with.
    met = (members.select(F.col("row").alias("a"), F.explode(F.array("low_end", "high_end")).alias("b")).where("a <> b")
           .groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
    links = stored(_similar_pairs(documents, classes, met, sketches, words, percent), "similar")
    joined = connected_components(links)
    placed = members.select("key", "row").join(joined.toDF("row", "component"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    open_tiles = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    waiting = stored(placed.join(open_tiles, "key", "left_semi"), "waiting")
    clusters = connected_components(_tile_candidates(waiting, sketches, percent)).toDF("row", "cluster")
    sets = _exact_sets(documents, clusters.join(classes.select("row", "doc_id", "high"), "row").select("row", "doc_id", "high"), words)
    sets = stored(sets.join(clusters, "row").join(joined.toDF("row", "component"), "row", "left").withColumn("component", F.coalesce("component", "row")), "sets")
    final = connected_components(links.unionByName(_similar_in_clusters(sets, percent))).toDF("row", "component")
    # Rows find their class by content, and a component is named after its smallest id.
    placed = classes.join(final, "row", "left").withColumn("component", F.coalesce("component", "row"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = placed.join(names, "component").select("n_shingles", "high", "low", "component_id")
    return (signed.select("doc_id", "n_shingles", "high", "low").join(labels, ["n_shingles", "high", "low"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word n-grams overlap by at least 90 percent."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 90)
