"""Feature jobs: TF-IDF vocabularies and weights, feature statistics, embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import normalize, profiling, tfidf
from aspectra.plans import inputs
from aspectra.plans.text import PREPROCESS_CORPUS_SQL, lemma_entries
from aspectra.plans.profile import MAJORITY_SENTIMENT_SQL
from aspectra.sources.labelled import GOLD_MENTIONS_SQL, GOLD_ROWS_SQL
from aspectra.sources.tables import read_table


def processed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with their processed text."""
    return normalize.preprocess(inputs.gold(spark, data_dir), lemma_entries(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, reuse: bool = False):
    """Processed gold rows, their (id, term, tf) counts and the vocabulary.

    With `reuse` the counts feed both the vocabulary and a later transform,
    so they are checkpointed: the text pipeline then runs once."""
    docs = processed_gold(spark, data_dir)
    counts = tfidf.term_counts(docs)
    n = inputs.gold(spark, data_dir).count()
    if reuse:
        counts = counts.checkpoint(eager=True)
    return docs, counts, tfidf.fit_vocabulary(counts, n)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, vocab = _fit(spark, data_dir)
    return vocab.select("term", "term_index", "df", "total", "idf")


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    _, counts, vocab = _fit(spark, data_dir, reuse=True)
    return tfidf.transform(counts, vocab).select("feedback_id", "term", "weight")


def tfidf_per_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = processed_gold(spark, data_dir).select("feedback_id", "processed_text", F.explode("aspects").alias("aspect"))
    counts = tfidf.term_counts(docs, keep=("aspect",))
    # One row per taxonomy aspect: a bounded table.
    sizes = docs.groupBy("aspect").agg(F.count(F.lit(1)).alias("n_texts"))
    vocab = tfidf.fit_vocabulary(counts, sizes, group=("aspect",))
    return vocab.select("aspect", "term", "df", "total", "idf")


def tfidf_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    docs, counts, vocab = _fit(spark, data_dir, reuse=True)
    weights = tfidf.transform(counts, vocab)
    dominant = docs.select("feedback_id", profiling.majority_of(F.col("sentiments")).alias("dominant"))
    classes = dominant.select("feedback_id", F.explode(F.array(F.lit("all"), F.col("dominant"))).alias("class"))
    return tfidf.top_terms(weights, classes, k)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, counts, vocab = _fit(spark, data_dir, reuse=True)
    weights = tfidf.transform(counts, vocab)
    rows = inputs.gold(spark, data_dir).count()
    width = vocab.count()
    t = weights.agg(F.count(F.lit(1)).alias("nonzeros")).select(
        F.lit("tfidf").alias("kind"), F.lit(rows).cast("long").alias("rows"), F.lit(width).cast("long").alias("width"),
        "nonzeros")
    emb = read_table(spark, data_dir, "embeddings")
    e = emb.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).cast("long").alias("width"),
                F.sum(F.size(F.filter("embedding", lambda x: x != 0))).alias("nonzeros")).select(
        F.lit("embeddings").alias("kind"), "rows", "width", "nonzeros")
    both = t.unionByName(e).withColumn("nonzeros", F.coalesce("nonzeros", F.lit(0)).cast("long"))
    cells = F.col("rows") * F.col("width")
    return both.select("kind", "rows", "width", "nonzeros",
                       F.when(cells > 0, 1.0 - F.col("nonzeros") / cells).alias("sparsity"),
                       F.when(F.col("rows") > 0, F.col("nonzeros") / F.col("rows")).alias("mean_nonzeros"))


# Reference SQL (DuckDB dialect) for the TF-IDF vocabulary and weights over
# the gold rows' processed text; tests compare the jobs with it.
GOLD_PROCESSED_SQL = f"""
select g.feedback_id, p.processed_text
from ({GOLD_ROWS_SQL}) g join ({PREPROCESS_CORPUS_SQL}) p using (feedback_id)
"""

TEXT_TERMS_SQL = f"""
with t as (select feedback_id, regexp_extract_all(processed_text, '\\w{{2,}}') as tok from ({GOLD_PROCESSED_SQL}))
select feedback_id, unnest(tok || list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) as term
from t
"""

TFIDF_VOCABULARY_SQL = f"""
with c as (select feedback_id, term, count(*) as tf from ({TEXT_TERMS_SQL}) group by all),
n as (select count(*) as n from ({GOLD_ROWS_SQL})),
s as (select term, count(*) as df, sum(tf) as total from c group by term having count(*) >= 2),
k as (select * from s order by total desc, term limit 10000)
select term, (row_number() over (order by term) - 1)::int as term_index, df::bigint as df, total::bigint as total,
       ln((1.0 + n.n) / (1.0 + df)) + 1 as idf
from k, n
"""

TFIDF_TRANSFORM_SQL = f"""
with c as (select feedback_id, term, count(*) as tf from ({TEXT_TERMS_SQL}) group by all),
v as ({TFIDF_VOCABULARY_SQL}),
w as (select c.feedback_id, c.term, (1 + ln(c.tf)) * v.idf as raw from c join v using (term))
select feedback_id, term, raw / sqrt(sum(raw * raw) over (partition by feedback_id)) as weight from w
"""

TFIDF_PER_ASPECT_SQL = f"""
with m as (select distinct feedback_id, aspect from ({GOLD_MENTIONS_SQL})),
c as (select feedback_id, term, count(*) as tf from ({TEXT_TERMS_SQL}) group by all),
n as (select aspect, count(*) as n from m group by aspect),
s as (select m.aspect, c.term, count(*) as df, sum(c.tf) as total from c join m using (feedback_id)
      group by m.aspect, c.term having count(*) >= 2),
k as (select * from s qualify row_number() over (partition by aspect order by total desc, term) <= 10000)
select k.aspect, k.term, k.df::bigint as df, k.total::bigint as total, ln((1.0 + n.n) / (1.0 + k.df)) + 1 as idf
from k join n using (aspect)
"""

TFIDF_TOP_TERMS_SQL = f"""
with w as ({TFIDF_TRANSFORM_SQL}),
d as ({MAJORITY_SENTIMENT_SQL}),
cls as (select feedback_id, 'all' as class from d union all select feedback_id, dominant_sentiment from d),
size as (select class, count(*) as rows from cls group by class),
s as (select cls.class, w.term, sum(w.weight) as total from w join cls using (feedback_id) group by all),
m as (select s.class, s.term, s.total / size.rows as mean_weight from s join size using (class))
select class, rank, term, mean_weight from (
    select class, row_number() over (partition by class order by round(mean_weight, 12) desc, term)::int as rank, term,
           mean_weight from m) where rank <= 20
"""

FEATURE_STATS_SQL = f"""
with w as ({TFIDF_TRANSFORM_SQL}),
t as (select 'tfidf' as kind, (select count(*) from ({GOLD_ROWS_SQL})) as rows,
             (select count(*) from ({TFIDF_VOCABULARY_SQL})) as width, (select count(*) from w) as nonzeros),
e as (select 'embeddings' as kind, count(*) as rows, max(len(embedding)) as width,
             sum(len(list_filter(embedding, lambda x: x <> 0))) as nonzeros from embeddings),
u as (select * from t union all select * from e)
select kind, rows::bigint as rows, width::bigint as width, coalesce(nonzeros, 0)::bigint as nonzeros,
       case when rows * width > 0 then 1.0 - coalesce(nonzeros, 0) / (rows * width) end as sparsity,
       case when rows > 0 then coalesce(nonzeros, 0) / rows end as mean_nonzeros
from u
"""
