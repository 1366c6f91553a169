"""Phrase mining: word sequences that stand together more often than their parts would by chance.

Sequences are counted in counting quotient filters.  A word's id is a 64-bit
hash that was checked to be its own, and a sequence is its packed ids.  An
invertible permutation spreads the packed ids evenly.  Their leading bits choose
a shard and, within it, a slot; a filter keeps how many entries each slot has and
the rest of each entry in full.  So a filter is small, but nothing is lost: every
sequence can be given back with its exact count.  Each task writes sorted filters,
and those of a shard are merged.

A sequence can only be frequent if its parts are.  So sequences are counted by
growing length, and those with a part that can't be frequent aren't counted.  A
bitmap of fixed size tells which parts may be frequent; it never rules out one
that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectra.llm.components import stored
from aspectra.llm.textbytes import ASCII_LOWER, BLOCK_BYTES, byte_blocks, mix, word_hashes, word_starts

BITMAP_BITS = 1 << 25
FILTER_ENTRIES = 1 << 19  # counted in a task before its filters are written; it holds several copies of them
SHARD_ENTRIES = 1 << 21
WORD_BLOCK_BYTES = 1 << 21  # a block's words are counted together; a task needs about 50 times as much memory
RANK_BUCKETS = 32
UNKNOWN = "und"

BREAK = np.zeros(256, dtype=bool)
BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
WORD = ~BREAK
WORD[[9, 32]] = False


def words_of(batch: pa.RecordBatch, seed: int, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (ids, piece, language, starts, bytes) of all words; `batch` has dictionary-coded languages and texts.

    Words of the same piece of text have the same number in `piece`.
    """
    languages = batch.column(0).to_numpy(zero_copy_only=False)
    for rows, data, bounds in byte_blocks(batch.column(1), block_bytes):
        data = ASCII_LOWER[data]
        is_word = WORD[data]
        starts = word_starts(is_word, bounds)
        text = np.searchsorted(bounds, starts, "right") - 1
        piece = np.cumsum(BREAK[data], dtype=np.int32)[starts] + text
        # Another seed gives every byte another value, so that other words clash.
        yield word_hashes(data ^ np.uint8(seed), is_word, starts), piece, languages[rows][text], starts, data


def with_codes(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Number the languages (first column) over all batches of a task; the names are added to `names`."""
    codes: dict[str, int] = {}
    for batch in batches:
        found = batch.column(0).dictionary_encode()
        for name in found.dictionary.to_pylist():
            if codes.setdefault(name, len(names)) == len(names):
                names.append(name)
        place = np.array([codes[name] for name in found.dictionary.to_pylist()], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(place[found.indices.to_numpy()]), batch.column(1)], ["lang", "text"])


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """All words with their ids: lang, id, n, and the first and last of the words that have this id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        for batch in with_codes(batches, names):
            for ids, _, lang, starts, data in words_of(batch, seed, WORD_BLOCK_BYTES):
                ends = np.append(np.flatnonzero(~WORD[data]), len(data))
                ends = np.minimum(ends[np.searchsorted(ends, starts)], np.append(starts[1:], len(data)))
                order = np.lexsort((ids, lang))
                ids, lang = ids[order], lang[order]
                new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (lang[1:] != lang[:-1]))[:len(ids)])
                starts, sizes = starts[order][new], (ends - starts)[order][new]
                offsets = np.append(0, np.cumsum(sizes))
                letters = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
                words = pa.StringArray.from_buffers(len(new), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names).take(pa.array(lang[new])), pa.array(ids[new].view(np.int64)), pa.array(np.diff(np.append(new, len(ids)))), words],
                    ["lang", "id", "n", "word"])

    found = texts.mapInArrow(count, "lang string, id long, n long, word string")
    return found.groupBy("lang", "id").agg(F.sum("n").alias("n"), F.min("word").alias("word"), F.max("word").alias("last_word"))


def permute(lanes: np.ndarray, back: bool = False) -> np.ndarray:
    """Spread packed ids (word x sequence) evenly over all values, or undo it: each step changes one word by a hash of the others."""
    lanes = lanes.copy()
    steps = list(enumerate([*range(len(lanes)), *range(len(lanes)), 0]))
    for step, target in reversed(steps) if back else steps:
        others = np.full(lanes.shape[1], step + 1, np.uint64)
        for place in range(len(lanes)):
            if place != target:
                others = mix(others + lanes[place])
        lanes[target] ^= others
    return lanes


def sum_equal(lanes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort sequences and add up the counts of equal ones."""
    order = np.lexsort(lanes[::-1])
    lanes, counts = lanes[:, order], counts[order]
    new = np.flatnonzero(np.append(True, (lanes[:, 1:] != lanes[:, :-1]).any(axis=0))[:len(order)])
    return lanes[:, new], np.add.reduceat(counts, new) if len(new) else counts


def pack_filter(lanes: np.ndarray, counts: np.ndarray, shard_bits: int) -> tuple[int, bytes, bytes, bytes]:
    """The filter of the sorted, permuted sequences of one shard: quotient bytes, entries of each slot, remainders, counts.

    The quotient is the first bytes of a sequence: the bits of its shard and
    those of its slot.  There are at most twice as many slots as entries, or 128.
    """
    known = max(1, -(-shard_bits // 8), (shard_bits + len(counts).bit_length()) // 8)
    slots = 1 << (8 * known - shard_bits)
    slot = (lanes[0] >> np.uint64(64 - 8 * known)) & np.uint64(slots - 1)
    rest = np.ascontiguousarray(lanes.T).astype(">u8").view(np.uint8)[:, known:]
    return known, np.bincount(slot.astype(np.int64), minlength=slots).astype(np.uint32).tobytes(), rest.tobytes(), counts.astype(np.int64).tobytes()


def unpack_filter(words: int, shard: int, known: int, slots: bytes, rest: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The permuted sequences (word x sequence) of a filter and their counts."""
    sizes, counts = np.frombuffer(slots, np.uint32), np.frombuffer(counts, np.int64)
    whole = np.zeros((len(counts), 8 * words), np.uint8)
    whole[:, known:] = np.frombuffer(rest, np.uint8).reshape(len(counts), -1)
    lanes = np.ascontiguousarray(whole.view(">u8").T.astype(np.uint64))
    quotient = np.arange(len(sizes), dtype=np.uint64) + np.uint64(shard * len(sizes))
    lanes[0] |= np.repeat(quotient, sizes) << np.uint64(64 - 8 * known)
    return lanes, counts


def bit_places(lanes: np.ndarray) -> np.ndarray:
    return (mix(permute(lanes)[0]) >> np.uint64(20)).astype(np.int64) & (BITMAP_BITS - 1)


def sequence_bitmap(grams: DataFrame) -> np.ndarray:
    """A bitmap in which the bit of each sequence of `grams` (all of the same length) is set."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lanes = batch["ids"].flatten().to_numpy().reshape(batch.num_rows, -1).T.astype(np.uint64)
                place = bit_places(lanes)
                yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(np.int64(1) << (place & 63))], ["place", "bits"])

    found = grams.select("ids").mapInArrow(bits, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def count_sequences(texts: DataFrame, words: int, seed: int, parts: np.ndarray, shard_bits: int, least: int) -> DataFrame:
    """Sequences of so many words that occur at least `least` times: lang, ids, n.

    `parts` is the bitmap of the frequent sequences that are one word shorter.
    """
    shared = texts.sparkSession.sparkContext.broadcast(parts)

    def filters(lanes: np.ndarray, lang: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
        rows = []
        for code in np.unique(lang).tolist():
            chosen = lanes[:, lang == code]
            entries, counts = sum_equal(chosen, np.ones(chosen.shape[1], np.int64))
            shard = (entries[0] >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(counts), np.int64)
            begins = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
            rows += [(names[code], int(shard[a]), *pack_filter(entries[:, a:b], counts[a:b], shard_bits)) for a, b in zip(begins, np.append(begins[1:], len(shard)))]
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()), *[pa.array(x, pa.binary()) for x in columns[3:]]],
            ["lang", "shard", "known", "slots", "rest", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        waiting, held = [], 0
        for batch in with_codes(batches, names):
            for ids, piece, lang, _, _ in words_of(batch, seed):
                if len(ids) < words:
                    continue
                place = bit_places(np.stack([ids[i:len(ids) - words + 2 + i] for i in range(words - 1)]))
                frequent = (shared.value[place >> 6] >> (place & 63)) & 1 == 1
                wanted = np.flatnonzero(frequent[1:] & frequent[:-1] & (piece[words - 1:] == piece[:len(piece) - words + 1]))
                waiting.append((permute(np.stack([ids[wanted + i] for i in range(words)])), lang[wanted]))
                held += len(wanted)
                if held >= FILTER_ENTRIES:
                    yield from filters(np.concatenate([x for x, _ in waiting], axis=1), np.concatenate([x for _, x in waiting]), names)
                    waiting, held = [], 0
        if held:
            yield from filters(np.concatenate([x for x, _ in waiting], axis=1), np.concatenate([x for _, x in waiting]), names)

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        found = [unpack_filter(words, shard, *row) for row in zip(*[table[x].to_pylist() for x in ("known", "slots", "rest", "counts")])]
        lanes, counts = sum_equal(np.concatenate([x for x, _ in found], axis=1), np.concatenate([x for _, x in found]))
        ids, counts = permute(lanes[:, counts >= least], back=True), counts[counts >= least]
        flat = pa.array(np.ascontiguousarray(ids.T).reshape(-1).view(np.int64))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(counts), pa.string()),
                         "ids": pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * words, pa.int32()), flat), "n": pa.array(counts)})

    written = texts.mapInArrow(count, "lang string, shard int, known int, slots binary, rest binary, counts binary")
    return written.groupBy("lang", "shard").applyInArrow(merge, "lang string, ids array<long>, n long")


def score_phrases(grams: DataFrame) -> DataFrame:
    """Score sequences of two words or more by their weakest cut, and drop those that mostly occur inside a longer one.

    `grams` (lang, ids, n) holds all frequent sequences, single words too.
    Returns lang, ids, a, l, r and score.
    """
    phrases = grams.where(F.size("ids") > 1).withColumnRenamed("n", "a")
    inside = phrases.where(F.size("ids") > 2).select("lang", "a", "ids", F.explode(F.sequence(F.lit(2), F.size("ids") - 1)).alias("size"))
    inside = inside.select("lang", "a", "ids", "size", F.explode(F.sequence(F.lit(1), F.size("ids") - F.col("size") + 1)).alias("start"))
    inside = inside.groupBy("lang", F.slice("ids", F.col("start"), F.col("size")).alias("ids")).agg(F.max("a").alias("longer"))
    kept = phrases.join(inside, ["lang", "ids"], "left").where("longer is null or 100 * longer < 50 * a")
    cuts = kept.select("lang", "ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("ids", F.lit(1), F.col("k"))).withColumn("rest", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))
    cuts = (cuts.join(grams.select("lang", F.col("ids").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(grams.select("lang", F.col("ids").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("(cast(1000000 as decimal(38, 0)) * a * a) div (cast(l as decimal(38, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "ids", "a").agg(weakest).select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")


def rank_phrases(documents: DataFrame, most_words: int = 3, least: int = 10, first: int = 2000) -> DataFrame:
    """The `first` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A to Z are lower-cased, and phrases don't run over punctuation or line ends.  A
    phrase occurs `a` times, at least `least`; its parts at the cut where they
    attract each other least occur `l` and `r` times, and the score is a million
    times a * a / (l * r).  The language has `n` words.  Documents without a
    language are taken together as "und", null texts are empty, and repeated rows
    count each time; columns other than lang and text are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    for seed in range(256):
        words = stored(count_words(texts, seed), "words")
        if words.where("word <> last_word").isEmpty():
            break
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    held = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shard_bits = max(0, int(held // SHARD_ENTRIES).bit_length())
    frequent = words.where(F.col("n") >= least)
    level = stored(frequent.select("lang", F.array("id").alias("ids"), "n"), "sequences")
    grams = level
    for size in range(2, most_words + 1):
        level = stored(count_sequences(texts, size, seed, sequence_bitmap(level), shard_bits, least), "sequences")
        grams = grams.unionByName(level)
    scored = stored(score_phrases(grams), "scored")
    # Words are looked up only for phrases that can be among the first, ties
    # included.  These are among the first of their bucket, which many tasks rank.
    listed = scored.withColumn("bucket", F.pmod(F.xxhash64("ids"), F.lit(RANK_BUCKETS)))
    for group in (["lang", "bucket"], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"))
        listed = listed.withColumn("place", F.rank().over(best)).where(F.col("place") <= first).drop("place")
    spelled = (listed.select("*", F.posexplode("ids").alias("at", "id")).join(frequent.select("lang", "id", "word"), ["lang", "id"])
               .groupBy("lang", "ids", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def rank_document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    return rank_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
