"""Text normalisation of feedback: clean, tokenise, drop stopwords, lemmatise.

Cleaning, tokenising and stopword removal are column expressions.
Lemmatisation looks tokens up in a lemma table (word, pos, lemma), which is as
large as a language's dictionary whatever the number of texts.  Each executor
gets the table once, and tokens are looked up a column batch at a time, with no
join and no shuffle.  A table of more words than executors should hold is joined
to the tokens instead.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.functions import lexicon, text
from aspectra.operators.lookup import MAX_BROADCAST_ROWS

POS_PRIORITY = ("n", "v", "a", "r")


def lemma_lookup(entries: DataFrame, priority: tuple[str, ...] = POS_PRIORITY) -> DataFrame:
    """One lemma per word: the entry with the first part of speech in `priority`."""
    rank = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("pos"))
    return entries.where(rank > 0).groupBy("word").agg(F.min_by("lemma", rank).alias("lemma"))


def tokens_pipeline(df: DataFrame, text_col: str = "feedback") -> DataFrame:
    """Add `clean`, `tokens` (tokenised and expanded) and `kept` (stopwords removed)."""
    return (df.withColumn("clean", text.clean_text(text_col))
            .withColumn("tokens", text.tokenize_expand(F.col("clean")))
            .withColumn("kept", text.remove_stopwords(F.col("tokens"))))


def replace_items(lists: pa.Array, words: pa.Array, lemmas: pa.Array) -> pa.Array:
    """Lists of strings in which each item found in `words` is the lemma at its place; null lists stay null."""
    items = pc.list_flatten(lists)
    found = pc.take(lemmas, pc.index_in(items, value_set=words))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array([0, *sizes.cumsum()], pa.int32())
    return pa.ListArray.from_arrays(offsets, pc.coalesce(found, items), mask=pc.is_null(lists))


def _joined_lemmas(df: DataFrame, known: DataFrame, tokens_col: str, out_col: str) -> DataFrame:
    """Look every token up by a join and put the lemmas back in order; stored, so that row numbers stay the same."""
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    places = rows.select("_row", F.posexplode(tokens_col).alias("place", "word")).join(known, "word", "left")
    placed = F.array_sort(F.collect_list(F.struct("place", F.coalesce("lemma", "word").alias("lemma"))))["lemma"]
    found = places.groupBy("_row").agg(placed.alias("_lemmas"))
    return rows.join(found, "_row", "left").select(*df.columns, F.coalesce("_lemmas", tokens_col).alias(out_col))


def lemmatize(df: DataFrame, lookup: DataFrame, tokens_col: str = "kept", out_col: str = "lemmas",
              domain_terms: Iterable[str] = lexicon.DOMAIN_TERMS, max_words: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace each token by its lemma (domain terms unchanged); order and length kept, null for null.

    `lookup` has one row per word (see `lemma_lookup`).  Up to `max_words` of them
    go to every executor; more are joined.
    """
    known = lookup.where(~F.col("word").isin(*domain_terms) & F.col("lemma").isNotNull()).select("word", "lemma")
    held = known.limit(max_words + 1).toPandas()
    if len(held) > max_words:
        return _joined_lemmas(df, known, tokens_col, out_col)
    shared = df.sparkSession.sparkContext.broadcast((list(held["word"]), list(held["lemma"])))

    @F.arrow_udf("array<string>")
    def lemmas_of(tokens: pa.Array) -> pa.Array:
        words, lemmas = shared.value
        return replace_items(tokens, pa.array(words, pa.string()), pa.array(lemmas, pa.string()))

    return df.withColumn(out_col, lemmas_of(tokens_col))


def preprocess(df: DataFrame, lemmas: DataFrame, text_col: str = "feedback") -> DataFrame:
    """Full normalisation: adds clean, tokens, kept, lemmas and processed_text."""
    t = lemmatize(tokens_pipeline(df, text_col), lemma_lookup(lemmas))
    return t.withColumn("processed_text", F.array_join("lemmas", " "))


def trace(df: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Per text, each stage's output, token counts, removed words and changed lemmas."""
    t = lemmatize(tokens_pipeline(df), lemma_lookup(lemmas))
    changed = F.filter(F.zip_with("kept", "lemmas", lambda a, b: F.when(a != b, F.concat(a, F.lit("->"), b))),
                       lambda x: x.isNotNull())
    return t.select(
        "feedback_id", F.col("clean").alias("cleaned"), "tokens", F.size("tokens").alias("n_tokens"), "kept",
        F.size("kept").alias("n_kept"), text.removed_stopwords(F.col("tokens")).alias("removed"), "lemmas",
        changed.alias("changed"), F.array_join("lemmas", " ").alias("final"))
