"""Ranked lexical search: the best documents for each of many query texts.

Every document is scored for every query by the terms that they share, rare
terms and short documents counting more.  The search walks two hierarchies at
once.  Queries that share terms form leaves and groups, documents form leaves
and batches, and each node holds the largest value of every term below it.  The
product of two nodes' maxima bounds every score between them from above, so a
pair of nodes whose bound is less than the weakest score still listed for any of
its queries is skipped as a whole.  Nothing that belongs to a result is lost.

Queries are searched in blocks of bounded size.  For a block, the documents are
read once and reduced to the counts of its terms.  The search then runs on each
partition by itself, and only the best documents of each partition are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectra.llm.components import stored
from aspectra.llm.textbytes import ASCII_LOWER, byte_blocks, word_hashes, word_starts

BLOCK_CHARS = 8_000_000  # query text held in memory at a time
GROUP_QUERIES = 128
LEAF_QUERIES = 8
BATCH_DOCUMENTS = 1024
LEAF_DOCUMENTS = 16
SAMPLE_DOCUMENTS = 20_000  # documents that set the first lower bounds; all are searched afterwards

# Digits, letters and everything beyond ASCII.
TERM = np.zeros(256, dtype=bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: hashes of all terms in order, and the first place of each text among them."""
    for _, data, bounds in byte_blocks(texts):
        data = ASCII_LOWER[data]
        starts = word_starts(TERM[data], bounds)
        yield word_hashes(data, TERM[data], starts), np.searchsorted(starts, bounds)


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of each document, and how often it holds those of the sorted vocabulary: doc_id, n, terms, counts."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, owners, terms, counts, done = [], [], [], [], 0
            for hashes, first in text_terms(batch.column(1)):
                size = np.diff(first)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                pairs, times = np.unique(np.repeat(np.arange(len(size)), size)[hit] * len(known) + place[hit], return_counts=True)
                sizes.append(size)
                owners.append(pairs // len(known) + done)
                terms.append(pairs % len(known))
                counts.append(times)
                done += len(size)
            if done:
                ends = pa.array(np.searchsorted(np.concatenate(owners), np.arange(done + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(sizes), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


@dataclass
class QueryGroup:
    """Queries that are searched together: their numbers, terms and uses of each term (term x query), in leaves."""

    queries: np.ndarray
    terms: np.ndarray
    uses: np.ndarray

    def maxima(self) -> np.ndarray:
        """The most uses of each term in each leaf (term x leaf)."""
        return np.maximum.reduceat(self.uses, np.arange(0, len(self.queries), LEAF_QUERIES), axis=1)


def group_queries(sets: list[tuple[np.ndarray, np.ndarray]], kind: type) -> list[QueryGroup]:
    """Deal queries, each given as terms and their uses, into groups; those that share their rarest terms are neighbours."""
    held = np.bincount(np.concatenate([terms for terms, _ in sets]))
    order = sorted(range(len(sets)), key=lambda i: sorted(sets[i][0].tolist(), key=lambda t: (-held[t], t)))
    groups = []
    for start in range(0, len(order), GROUP_QUERIES):
        members = order[start:start + GROUP_QUERIES]
        terms = np.unique(np.concatenate([sets[i][0] for i in members]))
        uses = np.zeros((len(terms), len(members)), kind)
        for place, i in enumerate(members):
            uses[np.searchsorted(terms, sets[i][0]), place] = sets[i][1]
        groups.append(QueryGroup(np.array(members), terms, uses))
    return groups


class BestDocuments:
    """The `k` best documents found so far for each query, and the score that a further one must reach."""

    def __init__(self, k: int, floors: np.ndarray):
        self.scores = np.zeros((len(floors), k), np.int64)
        self.ids = np.full((len(floors), k), np.iinfo(np.int64).max)
        self.floors = np.maximum(floors, 1)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
        best = np.lexsort((ids, -scores))[:self.scores.shape[1]]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        self.floors[query] = max(self.floors[query], scores[best[-1]])


def search_batch(groups: list[QueryGroup], best: BestDocuments, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int) -> None:
    """Compare documents, given as sparse rows (owner, term, value), with all groups of queries."""
    top = np.zeros(width, values.dtype)
    np.maximum.at(top, terms, values)
    for group in groups:
        maxima = group.maxima()
        if top[group.terms] @ maxima.max(axis=1) < best.floors[group.queries].min():
            continue
        column = np.full(width, -1)
        column[group.terms] = np.arange(len(group.terms))
        inside = column[terms] >= 0
        rows = np.zeros((len(ids), len(group.terms)), values.dtype)
        rows[owner[inside], column[terms[inside]]] = values[inside]
        # Documents that are near the same leaf of queries, and about as near, form a leaf.
        near = rows @ maxima
        order = np.lexsort((near.max(axis=1), near.argmax(axis=1)))
        rows, names = rows[order], ids[order]
        leaves = np.maximum.reduceat(rows, np.arange(0, len(ids), LEAF_DOCUMENTS), axis=0)
        bounds = leaves @ maxima
        for leaf in range(maxima.shape[1]):
            queries = slice(leaf * LEAF_QUERIES, (leaf + 1) * LEAF_QUERIES)
            open_leaves = bounds[:, leaf] >= best.floors[group.queries[queries]].min()
            if not open_leaves.any():
                continue
            members = np.flatnonzero(np.repeat(open_leaves, LEAF_DOCUMENTS)[:len(ids)])
            scores = rows[members] @ group.uses[:, queries]
            for place, query in enumerate(group.queries[queries]):
                reached = scores[:, place] >= best.floors[query]
                if reached.any():
                    best.add(query, names[members[reached]], scores[reached, place].astype(np.int64))


def best_in_partitions(vectors: DataFrame, groups: list[QueryGroup], weights: np.ndarray, floors: np.ndarray, k: int) -> DataFrame:
    """The best documents of each partition for each query: query, doc_id, score."""
    shared = vectors.sparkSession.sparkContext.broadcast((groups, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, weights, floors = shared.value
        best = BestDocuments(k, floors)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                owner = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
                terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * batch["m"].to_numpy()[owner]))
                search_batch(groups, best, batch["doc_id"].to_numpy(), owner, terms, values.astype(groups[0].uses.dtype), len(weights))
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])], ["query", "doc_id", "score"])

    return vectors.select("doc_id", "m", "terms", "counts").mapInArrow(search, "query int, doc_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(texts: pa.Array, documents: DataFrame, k: int) -> DataFrame | None:
    """The `k` best documents for each text: query_text, rank, doc_id and score; None if no text has a term."""
    parts = [hashes[a:b] for hashes, first in text_terms(texts) for a, b in zip(first[:-1], first[1:])]
    vocabulary = np.unique(np.concatenate(parts))
    if not len(vocabulary):
        return None
    vectors = stored(term_counts(documents, vocabulary), "term-counts")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for place, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[place] = count
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    asked = [i for i, part in enumerate(parts) if len(part)]
    sets = [np.unique(np.searchsorted(vocabulary, parts[i]), return_counts=True) for i in asked]
    # Doubles hold whole numbers exactly up to 2^53; only very long queries can pass that.
    largest = max(int((weights[terms] * uses).sum()) for terms, uses in sets) * 1_000_000
    groups = group_queries(sets, np.float64 if largest * LEAF_QUERIES < 2**53 else np.int64)
    # A document's length counts against the mean length; the product needs more than 64 bits.
    length = F.expr(f"cast((cast(75 * n as decimal(38, 0)) * {n_docs}) div {max(n_terms, 1)} as bigint)")
    vectors = vectors.where("doc_id is not null and size(terms) > 0").withColumn("m", F.lit(100 - 75) + length)
    sample = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + n_docs // SAMPLE_DOCUMENTS)) == 0).coalesce(8)
    floors = np.zeros(len(sets), np.int64)
    for query, score in ranked(best_in_partitions(sample, groups, weights, floors, k), k).where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    numbered = documents.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(asked)), pa.int32()), "query_text": texts.take(pa.array(asked))}))
    return ranked(best_in_partitions(vectors, groups, weights, floors, k), k).join(numbered, "query").select("query_text", "rank", "doc_id", "score")


def search_documents(queries: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best documents for each query row: item_id, rank (from 1), doc_id and score, best first, ties by doc_id.

    `queries` has item_id and text, `documents` doc_id and text; other columns
    are ignored.  Only documents with a score above 0 are listed.  A query
    without terms (or null) has no rows, and one that comes several times has the
    same rows each time.  Documents without an id count in the statistics, but
    can't be listed.
    """
    spark = queries.sparkSession
    wanted = queries.select("item_id", F.col("text").alias("query_text")).where("query_text is not null")
    distinct = wanted.select("query_text").distinct()
    blocks = 1 + int(distinct.agg(F.sum(F.length("query_text"))).first()[0] or 0) // BLOCK_CHARS
    schema = "query_text string, rank int, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        texts = distinct.where(F.pmod(F.xxhash64("query_text"), F.lit(blocks)) == block).toArrow()["query_text"].combine_chunks()
        best = search_block(texts, documents, k) if len(texts) else None
        if best is not None:
            found = found.unionByName(best)
    return wanted.join(found, "query_text").select("item_id", "rank", "doc_id", "score")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of all documents for each benchmark item."""
    return search_documents(spark.read.parquet(f"{data_dir}/benchmark.parquet"), spark.read.parquet(f"{data_dir}/documents.parquet"))
