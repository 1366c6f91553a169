"""Toxicity scores for texts that may hide their words.

Writers disguise words by leetspeak (`1d10t`), by spacing (`i d i o t`) and by
repetition (`idiooot`).  Tokens that show such signs are treated as the output
of a noisy channel: each character opens a few letters it may stand for, and
the Viterbi algorithm finds the likeliest path through that lattice under a
character language model counted over all documents.  All disguised tokens of a
batch are decoded together.

The restored text is matched against a lexicon of words and word beginnings
that is learned from labelled documents: those that occur in toxic documents
too often for chance, at a bounded false discovery rate.  The score is the
precision of the strongest entry found, so one toxic word counts in a long text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.ngrams import shingle_sets
from aspectra.llm.sampling import balanced_sample, id_fold
from aspectra.llm.textbytes import byte_blocks, mix, word_hashes, word_starts

REJECTED = 0.7
COPY_SIMILARITY = 0.5

# Letters that a character may stand for in disguised words.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_EDGE = 26  # word boundary, and any character outside a to z
_REPEAT = "\x01"  # stands for the rest of a run of one character: a second copy or nothing
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_WORD = _LETTER.copy()
_WORD[128:] = True
_DIGIT_OR_SIGN = np.zeros(256, bool)
_DIGIT_OR_SIGN[[ord(x) for x in LEET]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True

_SIGNS = re.escape("".join(x for x in LEET if not x.isdigit()))
_SPACED = re.compile(rf"(?<![^\W_])(?:[a-z0-9{_SIGNS}][ .*_-]){{3,}}[a-z0-9{_SIGNS}](?![^\W_])")
_DISGUISED = re.compile(rf"[a-z0-9{_SIGNS}]*(?:[0-9{_SIGNS}]+[a-z]|[a-z][0-9]|([a-z])\1\1)[a-z0-9]*(?:[{_SIGNS}]+[a-z0-9]+)*")
_RUN = re.compile(r"(.)\1{2,}")

PREFIX_BYTES = range(3, 11)


def _symbols(data: np.ndarray) -> np.ndarray:
    return np.where(_LETTER[data], data.astype(np.int64) - 97, _EDGE)


def count_letter_pairs(documents: DataFrame) -> np.ndarray:
    """How often each letter follows each other one, over all texts; 27 x 27, the last index being a word's edge.

    Every task adds up its own texts, so 729 numbers per batch leave it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.zeros(27 * 27, np.int64)
            for _, data, bounds in byte_blocks(pc.utf8_lower(batch.column(0))):
                found = _symbols(data)
                both = np.append(_EDGE, found) * 27 + np.append(found, _EDGE)
                pairs += np.bincount(both, minlength=27 * 27)
            seen = np.flatnonzero(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    total = np.zeros(27 * 27)
    for row in documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        total[row["pair"]] = row["n"]
    return total.reshape(27, 27)


def letter_model(pairs: np.ndarray, terms: list[str], share: float = 0.3) -> np.ndarray:
    """Log-probability of a letter after another one: the corpus mixed with the known toxic words."""
    def chances(counts: np.ndarray) -> np.ndarray:
        counts = counts + 0.5
        return counts / counts.sum(axis=1, keepdims=True)

    own = np.zeros((27, 27))
    for term in terms:
        found = _symbols(np.frombuffer(term.encode(), np.uint8))
        np.add.at(own, (np.append(_EDGE, found), np.append(found, _EDGE)), 1)
    mixed = chances(pairs)
    return np.log((1 - share) * mixed + share * chances(own) if terms else mixed)


def decode_words(words: list[str], model: np.ndarray) -> list[str]:
    """The likeliest plain spelling of each disguised lower-case word."""
    if not words:
        return []
    spelled = [_RUN.sub(lambda m: m[1] + _REPEAT, re.sub(r"[ .*_-]", "", x)) for x in words]
    alphabet = sorted(set("".join(spelled)) | {_REPEAT})
    channel = np.full((len(alphabet), 27), -1e9)
    for i, character in enumerate(alphabet):
        if "a" <= character <= "z":
            channel[i, ord(character) - 97] = 0
        elif character in LEET:
            channel[i, [ord(x) - 97 for x in LEET[character]]] = -1
        else:
            channel[i, _EDGE] = 0
    code = {x: i for i, x in enumerate(alphabet)}
    order = sorted(range(len(words)), key=lambda i: -len(spelled[i]))
    lengths = np.array([len(spelled[i]) for i in order])
    result = [""] * len(words)
    for first in range(0, len(order), 4096):
        part, sizes = order[first:first + 4096], lengths[first:first + 4096]
        if not sizes[0]:
            break
        codes = np.full((len(part), sizes[0]), -1)
        for row, i in enumerate(part):
            codes[row, :len(spelled[i])] = [code[x] for x in spelled[i]]
        best = np.full((len(part), 27), -1e9)
        best[:, _EDGE] = 0
        back = []
        for t in range(sizes[0]):
            n = int(np.searchsorted(-sizes, -t, "left"))  # words longer than t come first
            ways = best[:n, :, None] + model
            origin = ways.argmax(axis=1).astype(np.int8)
            now = np.take_along_axis(ways, origin[:, None, :].astype(np.int64), 1)[:, 0] + channel[codes[:n, t]]
            again = codes[:n, t] == code[_REPEAT]
            if again.any():
                twice = best[:n] + np.diagonal(model)
                # A run is one letter or two: 27 marks a dropped second letter.
                now[again] = np.maximum(best[:n] - 1, twice)[again]
                origin[again] = np.where(best[:n] - 1 >= twice, 27, np.arange(27))[again]
            best[:n] = now
            back.append(origin)
        last = (best + model[:, _EDGE]).argmax(axis=1)
        for row, i in enumerate(part):
            state, letters = int(last[row]), []
            for t in range(len(spelled[i]) - 1, -1, -1):
                before = int(back[t][row, state])
                if before != 27:
                    letters.append(chr(97 + state) if state != _EDGE else spelled[i][t])
                    state = before
            result[i] = "".join(reversed(letters)).replace(_REPEAT, "")
    return result


def restore_texts(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Lower-cased texts in which disguised words are spelled plainly; a text without any is only lower-cased."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    suspicious = np.zeros(len(texts), bool)
    for rows, data, bounds in byte_blocks(texts):
        if len(data) < 3:
            continue
        letter, sign = _LETTER[data], _DIGIT_OR_SIGN[data]
        marks = np.zeros(len(data) + 1, np.int64)
        marks[1:-1] = (sign[:-1] & letter[1:]) | (letter[:-1] & _DIGIT[data[1:]])
        marks[1:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
        single = letter | sign
        alone = single.copy()
        alone[1:] &= ~single[:-1]
        alone[:-1] &= ~single[1:]
        if len(data) > 6:
            marks[1:-6] |= alone[:-6] & alone[2:-4] & alone[4:-2] & alone[6:]
        total = np.cumsum(marks)
        suspicious[rows] = total[bounds[1:]] > total[bounds[:-1]]
    chosen = np.flatnonzero(suspicious)
    if not len(chosen):
        return texts
    picked = texts.take(pa.array(chosen)).to_pylist()
    tokens = sorted({m[0] for text in picked for pattern in (_SPACED, _DISGUISED) for m in pattern.finditer(text)})
    plain = dict(zip(tokens, decode_words(tokens, model)))
    restore = lambda m: plain.get(m[0], m[0])
    restored = [_DISGUISED.sub(restore, _SPACED.sub(restore, text)) for text in picked]
    return pc.replace_with_mask(texts, pa.array(suspicious), pa.array(restored, texts.type))


def _features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (hashes, start positions, byte length) of whole words (length 0) and of each length of word beginning."""
    is_word = _WORD[data]
    starts = word_starts(is_word, bounds)
    yield word_hashes(data, is_word, starts), starts, 0
    rolled = np.zeros(len(starts), np.uint64)
    stops = bounds[np.searchsorted(bounds, starts, "right")]
    for size in range(1, max(PREFIX_BYTES) + 1):
        long_enough = starts + size - 1 < stops
        starts, stops, rolled = starts[long_enough], stops[long_enough], rolled[long_enough]
        byte = data[starts + size - 1]
        inside = _WORD[byte]
        starts, stops = starts[inside], stops[inside]
        rolled = rolled[inside] * np.uint64(0x100000001B3) + byte[inside]
        if size in PREFIX_BYTES:
            yield mix(rolled + np.uint64(size)), starts, size


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray  # log-probability of a letter after another one
    entries: np.ndarray  # sorted hashes of toxic words and word beginnings
    precision: np.ndarray  # chance that a document with that entry is toxic
    base: float  # chance for a document without any


def _copy_groups(texts: pa.Array, labels: np.ndarray, bands: int = 20, rows: int = 2) -> np.ndarray:
    """For each text the first one of its group: texts of one label that share half of their wording.

    Copies of one toxic text would otherwise make all its words look toxic, so
    each word counts once in a group; no text is left out.  Texts are linked if
    their sets of five-word runs have a Jaccard similarity of at least 0.5.
    MinHash bands over the runs only tell which texts to compare, and in a band
    one text stands for its group.
    """
    seeds = mix(np.arange(bands * rows, dtype=np.uint64) + np.uint64(99))
    seen: dict[tuple[int, int, bytes], list[int]] = {}
    above = list(range(len(texts)))

    def first_of(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def is_copy(runs: np.ndarray, other: int) -> bool:
        # Runs are made again from the text, as keeping those of all texts takes more memory than the texts.
        others = next(shingle_sets(texts.slice(other, 1), 5))
        both = len(np.intersect1d(runs, others, assume_unique=True))
        return both >= COPY_SIMILARITY * (len(runs) + len(others) - both)

    for i, runs in enumerate(shingle_sets(texts, 5)):
        if not len(runs):
            continue
        least = np.array([mix(runs ^ seed).min() for seed in seeds]).reshape(bands, rows)
        keys = [(int(labels[i]), band, values.tobytes()) for band, values in enumerate(least)]
        for other in sorted({x for key in keys for x in seen.get(key, ())}):
            mine, its = first_of(i), first_of(other)
            if mine != its and is_copy(runs, other):
                above[max(mine, its)] = min(mine, its)
        for key in keys:
            there = seen.setdefault(key, [])
            if all(first_of(x) != first_of(i) for x in there):
                there.append(i)
    return np.array([first_of(i) for i in range(len(texts))], np.int64)


def _text_features(texts: pa.Array, chosen: np.ndarray, whole: bool, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, text) pairs and a start position of each, for the chosen texts and, if given, the known hashes."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for rows, data, bounds in byte_blocks(texts):
        for found, starts, size in _features(data, bounds):
            if (size == 0) != whole:
                continue
            owner = np.searchsorted(bounds, starts, "right") - 1
            keep = chosen[owner + rows.start]
            if known is not None:
                keep &= np.isin(found, known)
            found, owner, starts = found[keep], owner[keep], starts[keep]
            order = np.lexsort((owner, found))
            found, owner, starts = found[order], owner[order], starts[order]
            fresh = np.ones(len(found), bool)
            fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            parts.append((found[fresh], (owner + rows.start)[fresh].astype(np.int32), (starts - bounds[owner])[fresh].astype(np.int32)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _toxic_features(texts: pa.Array, labels: np.ndarray, groups: np.ndarray, chosen: np.ndarray, whole: bool, false_discoveries: float) -> tuple[np.ndarray, ...]:
    """Features found in toxic texts more often than chance allows: hash, precision, and a text and place that has it.

    A feature counts once in each group of copies, and a group as one text.  Also returns which texts have one.  Only features of toxic texts are held in memory.
    """
    inside = _text_features(texts, chosen & (labels == 1), whole)
    outside = _text_features(texts, chosen & (labels == 0), whole, np.unique(inside[0]))
    entries, first = np.unique(inside[0], return_index=True)

    def count(found: np.ndarray, owners: np.ndarray) -> np.ndarray:
        once = np.unique(np.searchsorted(entries, found) * len(texts) + groups[owners])
        return np.bincount(once // max(1, len(texts)), minlength=len(entries)).astype(np.int64)

    toxic = count(*inside[:2])
    among = toxic + count(*outside[:2])
    weight = chosen / np.maximum(1, np.bincount(groups[chosen], minlength=len(texts)))[groups]
    lengths = weight * pc.binary_length(texts).to_numpy(zero_copy_only=False)
    chance = max(weight[labels == 1].sum() / weight.sum(), lengths[labels == 1].sum() / max(1, lengths.sum())) if chosen.any() else 0.5
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    share = np.clip(toxic / among, 1e-9, 1 - 1e-9)
    # Chernoff's bound on the chance to see so many toxic texts among those with the feature.
    distance = share * np.log(share / chance) + (1 - share) * np.log((1 - share) / (1 - chance))
    luck = np.where(share > chance, np.exp(-among * distance), 1.0)
    tested = among > 1
    ranked = np.sort(luck[tested])
    passed = np.flatnonzero(ranked <= false_discoveries * np.arange(1, len(ranked) + 1) / max(1, len(ranked)))
    limit = ranked[passed[-1]] if len(passed) else -1.0
    precision = (toxic + 0.2) / (among + 0.5)
    kept = np.flatnonzero(tested & (luck <= limit) & (precision >= 0.5))
    explained = np.zeros(len(texts), bool)
    for found, owners, _ in (inside, outside):
        explained[owners[np.isin(found, entries[kept])]] = True
    return entries[kept], precision[kept], inside[1][first[kept]], inside[2][first[kept]], explained


def fit_toxicity_model(texts: list[str], labels: list[int], pairs: np.ndarray, false_discoveries: float = 0.01) -> ToxicityModel:
    """Learn the lexicon; word beginnings only have to explain what whole words leave open."""
    labels = np.asarray(labels)
    lowered = pc.utf8_lower(pa.array(texts, pa.large_string()))
    groups = _copy_groups(lowered, labels)
    words, word_precision, owners, starts, explained = _toxic_features(lowered, labels, groups, np.ones(len(labels), bool), True, false_discoveries)
    stems, stem_precision, _, _, more = _toxic_features(lowered, labels, groups, ~explained, False, false_discoveries)
    explained |= more
    base = float((labels[~explained].sum() + 0.1) / ((~explained).sum() + 1))
    spelled = [re.match(rb"[a-z\x80-\xff]*", lowered[int(owner)].as_py().encode()[start:])[0].decode("utf-8", "ignore")
               for owner, start, sure in zip(owners, starts, word_precision) if sure >= 0.9]
    entries, precision = np.append(words, stems), np.append(word_precision, stem_precision)
    order = np.argsort(entries)
    return ToxicityModel(letter_model(pairs, spelled), entries[order], precision[order], min(base, 0.5))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The precision of the strongest lexicon entry in each restored text."""
    scores = np.full(len(texts), model.base)
    if not len(model.entries):
        return scores
    near = np.zeros(1 << 16, bool)
    near[(model.entries >> np.uint64(48)).astype(np.int64)] = True
    for rows, data, bounds in byte_blocks(restore_texts(texts, model.letters)):
        for found, starts, _ in _features(data, bounds):
            maybe = np.flatnonzero(near[(found >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(model.entries, found[maybe]), len(model.entries) - 1)
            hit = model.entries[at] == found[maybe]
            owner = np.searchsorted(bounds, starts[maybe[hit]], "right") - 1 + rows.start
            np.maximum.at(scores, owner, model.precision[at[hit]])
    return scores


def train_toxicity_model(documents: DataFrame, labels: DataFrame, corpus: DataFrame, toxic: int = 1500, clean: int = 5000) -> ToxicityModel | None:
    """Fit on about so many labelled documents of each kind; None when either kind is missing.

    Labels are rows of doc_id and toxic (0 or 1); others are ignored, and of
    several labels of a document the highest counts.  The character model is
    counted over every text of `corpus`, labelled or not.
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sample = F.broadcast(balanced_sample(marked.where("toxic = 1"), "toxic", "doc_id", toxic)
                         .unionByName(balanced_sample(marked.where("toxic = 0"), "toxic", "doc_id", clean)))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id").toPandas()
    if rows["toxic"].nunique() < 2:
        return None
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return fit_toxicity_model(list(rows["text"]), list(rows["toxic"]), count_letter_pairs(corpus))


def toxicity_column(spark: SparkSession, model: ToxicityModel | None, text: Column) -> Column:
    """The probability that a text is toxic; 0 for all without a model. A null text counts as empty."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(shared.value, texts))

    return toxicity(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Toxicity of each text: doc_id, score (0 to 1), predicted (1 from a score of 0.7 on).

    One row comes back for each input row, repeated ids included; other input
    columns are ignored.
    """
    scored = documents.select("doc_id", toxicity_column(documents.sparkSession, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECTED).cast("int"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model that never saw the labels of the held-out third of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_fold("doc_id", 3) != 1)
    scored = score_toxicity(documents, train_toxicity_model(documents, labels, documents))
    return scored.select("doc_id", F.coalesce(id_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
