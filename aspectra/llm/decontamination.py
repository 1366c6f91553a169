"""Find passages of a benchmark inside documents.

A benchmark item is looked for in windows of as many words as it has.  Only
windows that hold a run of five words at the same place as some item can be
similar to one, and those runs are found by their hashes while the documents
are read.  Each such window and each item gets a 64-bit SimHash.  Cut into one
block more than bits may differ, two fingerprints within the radius agree in at
least one block, so joining on block and item finds them all; a window only
meets the items that its runs named.  The similarity
of what is found is then computed exactly from the five-word runs themselves,
each weighted by its letters.

Everything is built-in SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.components import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 18  # similar windows differ in 10 of 64 bits on average; 1 in 500 at the threshold in more than 18
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 2_000_000  # under 50 bytes each; a larger benchmark is joined by shuffling


def _words(text: str) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters; the first and last ones may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def _run_starts(words: Column) -> Column:
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
    return F.coalesce(starts, F.array().cast("array<int>"))


def _run_hash(words: Column, start: Column) -> Column:
    """A hash of the five words from a place on; they are fetched one by one, since a slice copies its whole array first."""
    return F.xxhash64(*[F.get(words, start + k) for k in range(SHINGLE_WORDS)])


def _bitmap(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether a hash may be among those of a one-column table; it never denies one that is.

    The test is a constant bitmap with at least 32 bits for each hash up to
    128 KB in all.  It only spares work, as what passes is joined exactly.
    """
    longs = 1 << min(14, max(6, math.ceil(math.log2(hashes.count() / 2 + 1))))

    def place(value: Column) -> tuple[Column, Column]:
        return value.bitwiseAND(F.lit(longs - 1)).cast("int"), F.shiftrightunsigned(value, 20).bitwiseAND(F.lit(63)).cast("int")

    index, bit = place(F.col(hashes.columns[0]))
    rows = hashes.select(index.alias("index"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("index").agg(F.bit_or("bit").alias("bits"))
    bits = np.zeros(longs, np.int64)
    for row in rows.collect():
        bits[row["index"]] = row["bits"]
    constant = F.lit(bits)

    def test(value: Column) -> Column:
        index, bit = place(value)
        return F.call_function("getbit", F.get(constant, index), bit) == 1

    return test


def _shingles(words: Column) -> Column:
    """All runs of five words of a short text, in order."""
    return F.transform(_run_starts(words), lambda i: F.slice(words, i + 1, SHINGLE_WORDS))


def _votes(words: Column) -> Column:
    """Hash and weight (its letters) of each run of five words."""
    return F.transform(_shingles(words), lambda s: F.struct(F.xxhash64(s).alias("hash"), F.length(F.array_join(s, "")).alias("weight")))


def _fingerprint(votes: str) -> Column:
    """SimHash: each of 64 bits is the sign of the weighted vote of all runs."""
    bit = lambda b: F.aggregate(votes, F.lit(0), lambda total, v: total + F.when(
        F.call_function("getbit", v["hash"], b) == 1, v["weight"]).otherwise(-v["weight"]))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: F.when(
        bit(b) > 0, bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(bits))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint cut into RADIUS + 1 numbered blocks."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long")).alias("bits"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def _similarity(left: Column, right: Column) -> Column:
    """Weight of the common runs of five words over the weight of all."""
    weight = lambda runs: F.aggregate(runs, F.lit(0), lambda total, s: total + F.length(F.array_join(s, "")))
    left, right = _shingles(left), _shingles(right)
    return weight(F.array_intersect(left, right)) / weight(F.array_union(left, right))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of benchmark items in documents: doc_id, item_id, first_word, n_words, similarity.

    One row for each document and item whose similarity reaches 0.8 in some
    window, with its best window (the first one of equals).  `n_words` is the size of
    the item, also where the whole text is shorter.  Texts that are null
    or shorter than five words match nothing.  Items that repeat an id count as
    one item with several texts.  Documents without an id are left out, as there
    is nothing to name them by.  Other input columns are ignored.
    """
    items = benchmark.select("item_id", F.filter(_words("text"), lambda w: w != "").alias("item")).where(F.size("item") >= SHINGLE_WORDS).where("item_id is not null").distinct()
    places = items.select("item_id", F.size("item").alias("n_words"), F.posexplode(F.transform(_run_starts(F.col("item")), lambda i: _run_hash(F.col("item"), i))).alias("place", "hash")).distinct()
    near = F.broadcast if places.count() + items.count() * (RADIUS + 1) <= BROADCAST_ROWS else (lambda table: table)
    # The longest word of a run is its anchor: only around anchors are runs looked up.
    longest = lambda run: F.array_max(F.transform(run, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    anchors = items.select(F.explode(F.transform(_shingles(F.col("item")), lambda run: F.xxhash64(longest(run)))).alias("anchor")).distinct()
    is_anchor, is_run = _bitmap(anchors), _bitmap(places.select("hash").distinct())
    words = documents.where("doc_id is not null").select("doc_id", _words("text").alias("words"))
    found = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: is_anchor(F.xxhash64(F.get("words", i))))
    around = lambda i: F.filter(F.sequence(F.greatest(i - SHINGLE_WORDS + 1, F.lit(0)), i), lambda at: is_run(_run_hash(F.col("words"), at)))
    # Rows that leave here carry their document's words, so they must be few.  A plain explode, or a filter on
    # the starts, would be pushed below the split into words and repeat it for every word.
    runs = (words.select("doc_id", "words", F.when(F.size("words") >= SHINGLE_WORDS, found).alias("anchors"))
            .select("doc_id", "words", F.array_distinct(F.flatten(F.transform("anchors", around))).alias("starts"))
            .select("doc_id", "words", F.explode_outer("starts").alias("at")).where("at is not null").withColumn("hash", _run_hash(F.col("words"), F.col("at"))))
    # Only the first and the last piece of a split can be empty.
    lead = (F.get("words", F.lit(0)) == "").cast("int")
    size = F.size("words") - lead - (F.element_at("words", -1) == "").cast("int")
    # A passage cut at an edge of its text is compared in the nearest window that fits, and a text shorter than the item as a whole.
    first = F.greatest(F.least(F.col("at") - lead - F.col("place"), size - F.col("n_words")), F.lit(0))
    windows = (runs.join(near(places), "hash")
               .select("doc_id", first.alias("first_word"), "n_words", F.slice("words", first + lead + 1, F.least(F.col("n_words"), size)).alias("window"), "item_id")
               .groupBy("doc_id", "first_word", "n_words", "window").agg(F.collect_set("item_id").alias("items")))
    # Stored, so that votes, fingerprints and similarities are computed once and not again wherever they are used.
    windows = stored(windows.withColumn("votes", _votes(F.col("window"))), "windows")
    marked = stored(windows.withColumn("print", _fingerprint("votes")).drop("votes"), "prints")
    known = stored(items.select("item_id", "item", F.size("item").alias("n_words"), _votes(F.col("item")).alias("votes")), "items")
    known = stored(known.withColumn("item_print", _fingerprint("votes")).drop("votes"), "items")
    # Blocks go to the executors without the items' words, which only the pairs found fetch.
    blocks = known.select("item_id", "n_words", "item_print", F.inline(_blocks("item_print")))
    within = stored(marked.select("*", F.explode("items").alias("item_id")).drop("items").select("*", F.inline(_blocks("print")))
                    .join(near(blocks), ["item_id", "n_words", "block", "bits"])
                    .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                    .select("doc_id", "item_id", "first_word", "n_words", "window", "item_print").distinct(), "passages")
    pairs = within.join(known.select("item_id", "n_words", "item_print", "item"), ["item_id", "n_words", "item_print"])
    similar = stored(pairs.withColumn("similarity", _similarity(F.col("window"), F.col("item"))), "similarities").where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("_back"), "n_words"))
    return (similar.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best._back")).cast("long").alias("first_word"), F.col("best.n_words").cast("long").alias("n_words"),
                    F.col("best.similarity").alias("similarity")))


def find_leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
