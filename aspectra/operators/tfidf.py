"""TF-IDF over processed text, computed relationally.

Terms are maximal runs of two or more word characters and the bigrams of
neighbouring terms.  The vocabulary keeps terms found in at least `min_df`
texts and then the `max_features` with the largest total count (ties by
term); idf = ln((1 + N) / (1 + df)) + 1 with N texts, empty texts included.
A text's weights are (1 + ln tf) * idf divided by the row's L2 norm.

The (text, term, tf) table is built per text without a shuffle when the
input is hash-partitioned by its key; the vocabulary is at most
`max_features` rows and is broadcast to the transform.  Spark's `IDF`
estimator lacks both the +1 smoothing and the sublinear tf, hence this form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DF = 2
MAX_FEATURES = 10_000
TERM_BUCKETS = 32
TOKEN = r"(?U)\w{2,}"


def tokens(text: Column) -> Column:
    """Maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)


def terms_of_tokens(tok: Column) -> Column:
    """Unigrams and the bigrams of neighbouring tokens, in order with repeats.

    The bigrams pair the array with itself shifted by one (`zip_with` pads
    the shorter side with null, whose pair is dropped), so the work is linear
    in the text's length."""
    bigrams = F.zip_with(tok, F.slice(tok, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tok, F.filter(bigrams, lambda t: t.isNotNull()))


def terms(text: Column) -> Column:
    """Unigram and bigram terms of a text, in order with repeats."""
    return terms_of_tokens(tokens(text))


def term_counts(df: DataFrame, text_col: str = "processed_text", key: str = "feedback_id",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, term, tf) for every term present in a text."""
    tok = df.select(key, *keep, tokens(F.col(text_col)).alias("_tok"))
    ex = tok.select(key, *keep, F.explode(terms_of_tokens(F.col("_tok"))).alias("term"))
    return ex.groupBy(key, *keep, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(counts: DataFrame, n_texts: int | DataFrame, min_df: int = MIN_DF,
                   max_features: int = MAX_FEATURES, group: tuple[str, ...] = ()) -> DataFrame:
    """Vocabulary (group..., term, df, total, idf[, term_index]) from term counts.

    With `group` (e.g. aspect) each group has its own vocabulary and
    `n_texts` is a small table (group..., n_texts) of each group's number of
    texts.
    """
    stats = counts.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    stats = stats.where(F.col("df") >= min_df)
    if group:
        # A group's best terms are among the best of its hash buckets, which many tasks rank.
        kept = stats.withColumn("_b", F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)))
        for keys in ((*group, "_b"), group):
            w = Window.partitionBy(*keys).orderBy(F.desc("total"), "term")
            kept = kept.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_features).drop("_r")
        kept = kept.drop("_b")
    else:
        kept = stats.orderBy(F.desc("total"), "term").limit(max_features)
        kept = kept.withColumn("term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    if isinstance(n_texts, DataFrame):
        kept = kept.join(F.broadcast(n_texts), list(group))
        n = F.col("n_texts")
    else:
        n = F.lit(n_texts)
    return kept.withColumn("idf", F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0)


def transform(counts: DataFrame, vocabulary: DataFrame, key: str = "feedback_id",
              keep: tuple[str, ...] = (), norm_keys: tuple[str, ...] | None = None) -> DataFrame:
    """L2-normalised sublinear TF-IDF weights (key, *keep, term, weight) over the vocabulary.

    The vocabulary is at most `max_features` terms per group, so it is
    broadcast.  With `keep` columns that are also vocabulary columns (e.g. an
    aspect with its own vocabulary) the join is on them too; rows are
    normalised over `norm_keys` (default: the key and the kept columns).
    """
    shared = [c for c in keep if c in vocabulary.columns]
    v = F.broadcast(vocabulary.select(*shared, "term", *([c for c in ("term_index",) if c in vocabulary.columns]),
                                      "idf"))
    j = counts.join(v, [*shared, "term"])
    raw = (1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf")
    j = j.withColumn("_w", raw)
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*(norm_keys or (key, *keep)))))
    cols = [key, *keep, "term"] + (["term_index"] if "term_index" in vocabulary.columns else [])
    return j.select(*cols, (F.col("_w") / norm).alias("weight"))


def top_terms(weights: DataFrame, classes: DataFrame, k: int = 20) -> DataFrame:
    """Terms with the highest mean weight per class, absent terms counting as 0.

    `weights` has (feedback_id, term, weight) and `classes` (feedback_id, class)
    with every row of every class, including rows without terms.
    """
    sizes = classes.groupBy("class").agg(F.count(F.lit(1)).alias("_n"))
    wc = weights.join(classes, "feedback_id")
    sums = wc.groupBy("class", "term").agg(F.sum("weight").alias("_s"))
    m = sums.join(F.broadcast(sizes), "class").withColumn("mean_weight", F.col("_s") / F.col("_n"))
    # Means that are equal but for float summation order rank by term.
    w = Window.partitionBy("class").orderBy(F.desc(F.round("mean_weight", 12)), "term")
    return m.select("class", F.row_number().over(w).cast("int").alias("rank"), "term", "mean_weight").where(
        F.col("rank") <= k)
