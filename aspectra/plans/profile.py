"""Profiling jobs over labelled feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.operators import profiling
from aspectra.plans import inputs
from aspectra.sources.labelled import GOLD_MENTIONS_SQL, GOLD_ROWS_SQL, NON_SPACE_RUN_SQL, TAXONOMY_LIST_SQL
from aspectra.sources.labelled import explode_mentions as _explode
from aspectra.taxonomy import TELECOM, Taxonomy


def explode_mentions(spark: SparkSession, data_dir: str, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Long gold mention table: feedback_id, pos, aspect, aspect_idx, sentiment."""
    return _explode(inputs.gold(spark, data_dir, taxonomy), taxonomy)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.row_features(inputs.gold(spark, data_dir))


def majority_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.majority_sentiment(inputs.gold(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(inputs.gold(spark, data_dir))


def channel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.channel_distribution(inputs.gold(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sentiment_distribution(inputs.gold(spark, data_dir))


def aspect_frequency(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    return profiling.aspect_frequency(inputs.gold(spark, data_dir), min_count=min_count)


def aspect_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.aspect_sentiment_matrix(inputs.gold(spark, data_dir)).drop("aspect_idx")


def imbalance_summary(spark: SparkSession, data_dir: str, min_class: int = 20) -> DataFrame:
    matrix = profiling.aspect_sentiment_matrix(inputs.gold(spark, data_dir))
    return profiling.imbalance_summary(matrix, min_class=min_class)


def aspect_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.aspect_count_histogram(inputs.gold(spark, data_dir))


def aspect_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.aspect_cooccurrence(inputs.gold(spark, data_dir)).drop("idx_a", "idx_b")


def top_aspect_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return profiling.top_aspect_pairs(profiling.aspect_cooccurrence(inputs.gold(spark, data_dir)), k=k)


def length_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_by_group(inputs.gold(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_histogram(inputs.gold(spark, data_dir))


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_box_stats(inputs.gold(spark, data_dir))


def length_aspect_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.length_aspect_grid(inputs.gold(spark, data_dir))


def sentiment_top_words(spark: SparkSession, data_dir: str, k: int = 100, extra_stopwords=()) -> DataFrame:
    return profiling.sentiment_top_words(inputs.gold(spark, data_dir), k=k, extra_stopwords=extra_stopwords)


# Reference SQL (DuckDB dialect) over feedback_labelled, stating what the
# profiling jobs return; tests compare the jobs with it.
WORD_COUNT_SQL = f"len(regexp_extract_all(feedback, '{NON_SPACE_RUN_SQL}'))"

ROW_FEATURES_SQL = f"""
select feedback_id, {WORD_COUNT_SQL}::int as word_count, len(aspects)::int as aspect_count,
       case len(aspects) when 0 then '0 aspects' when 1 then '1 aspect' when 2 then '2 aspects'
            else '3+ aspects' end as aspect_group
from ({GOLD_ROWS_SQL})
"""

EXPLODE_MENTIONS_SQL = GOLD_MENTIONS_SQL

MAJORITY_SENTIMENT_SQL = f"""
with g as ({GOLD_ROWS_SQL}),
m as (select feedback_id, sentiment, count(*) as n, min(pos) as first_pos from ({GOLD_MENTIONS_SQL})
      group by feedback_id, sentiment)
select g.feedback_id,
       coalesce((select m.sentiment from m where m.feedback_id = g.feedback_id
                 order by m.n desc, m.first_pos limit 1), 'neutral') as dominant_sentiment
from g
"""

DATASET_OVERVIEW_SQL = f"""
with g as (select {WORD_COUNT_SQL} as wc, len(aspects) as k from ({GOLD_ROWS_SQL}))
select count(*)::bigint as rows,
       (select count(distinct aspect) from ({GOLD_MENTIONS_SQL}))::bigint as distinct_aspects,
       avg(wc) as words_mean, min(wc)::bigint as words_min, max(wc)::bigint as words_max,
       median(wc)::double as words_median, stddev_samp(wc) as words_std,
       count(*) filter (where k = 1)::bigint as rows_1, count(*) filter (where k >= 2)::bigint as rows_2plus,
       count(*) filter (where k >= 3)::bigint as rows_3plus,
       100.0 * count(*) filter (where k = 1) / count(*) as pct_1,
       100.0 * count(*) filter (where k >= 2) / count(*) as pct_2plus,
       100.0 * count(*) filter (where k >= 3) / count(*) as pct_3plus,
       avg(k) as aspects_mean, max(k)::bigint as aspects_max
from g
"""

CHANNEL_DISTRIBUTION_SQL = f"""
select source_channel, count(*)::bigint as rows, 100.0 * count(*) / sum(count(*)) over () as pct
from ({GOLD_ROWS_SQL}) group by source_channel
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
with s as (select unnest(['positive', 'negative', 'neutral']) as sentiment),
m as (select sentiment, count(*) as n from ({GOLD_MENTIONS_SQL}) group by sentiment)
select s.sentiment, coalesce(m.n, 0)::bigint as mentions,
       coalesce(100.0 * coalesce(m.n, 0) / nullif(sum(coalesce(m.n, 0)) over (), 0), 0.0) as pct
from s left join m using (sentiment)
"""

ASPECT_FREQUENCY_SQL = f"""
with t as (select unnest({TAXONOMY_LIST_SQL}) as aspect),
m as (select aspect, count(*) as n from ({GOLD_MENTIONS_SQL}) group by aspect),
r as (select count(*) as rows from ({GOLD_ROWS_SQL}))
select t.aspect, coalesce(m.n, 0)::bigint as mentions, 100.0 * coalesce(m.n, 0) / r.rows as pct_rows,
       coalesce(m.n, 0) < 50 as rare
from t left join m using (aspect), r
"""

ASPECT_SENTIMENT_MATRIX_SQL = f"""
with t as (select unnest({TAXONOMY_LIST_SQL}) as aspect),
m as (select aspect, count(*) filter (where sentiment = 'positive') as p,
             count(*) filter (where sentiment = 'negative') as n,
             count(*) filter (where sentiment = 'neutral') as u from ({GOLD_MENTIONS_SQL}) group by aspect)
select t.aspect, coalesce(p, 0)::bigint as positive, coalesce(n, 0)::bigint as negative,
       coalesce(u, 0)::bigint as neutral
from t left join m using (aspect)
"""

ASPECT_COUNT_HISTOGRAM_SQL = f"""
with g as (select len(aspects) as k from ({GOLD_ROWS_SQL})),
c as (select unnest(range(1, (select max(k) from g) + 1)) as aspect_count)
select c.aspect_count::int as aspect_count, (select count(*) from g where g.k = c.aspect_count)::bigint as rows
from c
"""

ASPECT_COOCCURRENCE_SQL = f"""
with t as (select unnest({TAXONOMY_LIST_SQL}) as aspect),
m as ({GOLD_MENTIONS_SQL}),
p as (select a.aspect as aspect_a, b.aspect as aspect_b, count(*) as n
      from m a join m b on a.feedback_id = b.feedback_id group by 1, 2)
select ta.aspect as aspect_a, tb.aspect as aspect_b, coalesce(p.n, 0)::bigint as rows
from t ta, t tb left join p on p.aspect_a = ta.aspect and p.aspect_b = tb.aspect
"""


TOP_ASPECT_PAIRS_SQL = f"""
with c as ({ASPECT_COOCCURRENCE_SQL}),
t as (select unnest({TAXONOMY_LIST_SQL}) as aspect, generate_subscripts({TAXONOMY_LIST_SQL}, 1) as i),
p as (select c.aspect_a, c.aspect_b, c.rows, ta.i as ia, tb.i as ib
      from c join t ta on ta.aspect = c.aspect_a join t tb on tb.aspect = c.aspect_b
      where ta.i < tb.i and c.rows > 0),
r as (select row_number() over (order by rows desc, ia, ib)::int as rank, aspect_a, aspect_b, rows,
             count(*) over ()::bigint as nonzero_pairs from p)
select rank, aspect_a, aspect_b, rows::bigint as rows, nonzero_pairs from r where rank <= 10
"""

IMBALANCE_SUMMARY_SQL = f"""
with m as ({ASPECT_SENTIMENT_MATRIX_SQL})
select aspect, (positive + negative + neutral)::bigint as total,
       case when positive >= negative and positive >= neutral then 'positive'
            when negative >= neutral then 'negative' else 'neutral' end as dominant,
       case when positive + negative + neutral = 0 then null
            when least(positive, negative, neutral) = 0 then 'infinity'::double
            else greatest(positive, negative, neutral) / least(positive, negative, neutral) end as ratio,
       least(positive, negative, neutral) < 20 as low_class
from m
"""

LENGTH_BY_GROUP_SQL = f"""
with g as (select source_channel, {WORD_COUNT_SQL} as wc,
                  case len(aspects) when 0 then '0 aspects' when 1 then '1 aspect' when 2 then '2 aspects'
                       else '3+ aspects' end as aspect_group
           from ({GOLD_ROWS_SQL}))
select 'channel' as grouping, source_channel as group_value, count(*)::bigint as n, avg(wc) as mean,
       median(wc)::double as median, stddev_samp(wc) as std from g group by source_channel
union all
select 'aspect_group', aspect_group, count(*)::bigint, avg(wc), median(wc)::double, stddev_samp(wc)
from g group by aspect_group
union all
select 'overall', 'all', count(*)::bigint, avg(wc), median(wc)::double, stddev_samp(wc) from g
"""


LENGTH_ASPECT_GRID_SQL = f"""
with g as (select feedback_id, {WORD_COUNT_SQL}::int as word_count, len(aspects)::int as aspect_count
           from ({GOLD_ROWS_SQL})),
d as ({MAJORITY_SENTIMENT_SQL})
select d.dominant_sentiment, g.aspect_count, g.word_count, count(*)::bigint as rows
from g join d using (feedback_id) group by all
"""

LENGTH_BOX_STATS_SQL = f"""
with g as (select source_channel, {WORD_COUNT_SQL} as wc,
                  case len(aspects) when 0 then '0 aspects' when 1 then '1 aspect' when 2 then '2 aspects'
                       else '3+ aspects' end as aspect_group
           from ({GOLD_ROWS_SQL})),
v as (select 'channel' as grouping, source_channel as group_value, wc from g
      union all select 'aspect_group', aspect_group, wc from g),
q as (select grouping, group_value, quantile_cont(wc, 0.25) as q1, quantile_cont(wc, 0.5) as median,
             quantile_cont(wc, 0.75) as q3 from v group by grouping, group_value),
w as (select q.grouping, q.group_value, q.q1, q.median, q.q3,
             min(v.wc) filter (where v.wc >= q.q1 - 1.5 * (q.q3 - q.q1))::double as whisker_low,
             max(v.wc) filter (where v.wc <= q.q3 + 1.5 * (q.q3 - q.q1))::double as whisker_high
      from q join v on v.grouping = q.grouping and v.group_value is not distinct from q.group_value
      group by all)
select w.grouping, w.group_value, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       (select count(*) from v where v.grouping = w.grouping and v.group_value is not distinct from w.group_value
                                 and (v.wc < w.whisker_low or v.wc > w.whisker_high))::bigint as outliers,
       case when w.grouping = 'channel' then
            (row_number() over (partition by w.grouping order by w.median, w.group_value))::int end as "order"
from w
"""

LENGTH_HISTOGRAM_SQL = f"""
with g as (select {WORD_COUNT_SQL} as wc from ({GOLD_ROWS_SQL})),
h as (select wc, count(*) as cnt from g group by wc),
s as (select sum(cnt) as n, min(wc) as mn, max(wc) as mx,
             sqrt(greatest(0.0, (sum(cnt * wc * wc) - sum(cnt * wc) * sum(cnt * wc) / sum(cnt)) / (sum(cnt) - 1)))
             as sd from h),
e as (select *, case when mx = mn then mn - 0.5 else mn::double end as lo,
             case when mx = mn then mx + 0.5 else mx::double end as hi from s),
f as (select *, (hi - lo) / 30 as step, pow(n::double, -0.2) * sd as bw from e),
b as (select f.*, r.b, case when r.b = 0 then f.lo else r.b * f.step + f.lo end as lower,
             case when r.b + 1 = 30 then f.hi else (r.b + 1) * f.step + f.lo end as upper
      from f, (select unnest(range(0, 30)) as b) r),
hb as (select h.wc, h.cnt, (select count(*) from range(1, 30) t(i), f where f.lo + t.i * f.step <= h.wc) as b from h)
select (b.b + 1)::int as bin, b.lower, b.upper,
       coalesce((select sum(cnt) from hb where hb.b = b.b), 0)::bigint as rows,
       case when b.bw > 0 then (select sum(h.cnt * exp(-0.5 * pow(((b.lower + b.upper) / 2 - h.wc) / b.bw, 2))) from h)
                               / (b.n * b.bw * sqrt(2 * pi())) end as density
from b
"""
