"""Splitting and sampling jobs over labelled feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.operators import splitting
from aspectra.plans import inputs
from aspectra.sources.labelled import GOLD_MENTIONS_SQL, GOLD_ROWS_SQL, TAXONOMY_LIST_SQL


def stratification_keys(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    return splitting.stratification_keys(inputs.gold(spark, data_dir), min_count).select(
        "feedback_id", "combo", "stratum")


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42, by: str = "id") -> DataFrame:
    return splitting.stratified_split(inputs.gold(spark, data_dir), seed=seed, by=by)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, by: str = "id") -> DataFrame:
    return split_rows(spark, data_dir, seed, by).select("feedback_id", "split")


def split_balance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return splitting.split_balance(split_rows(spark, data_dir, seed))


def split_leakage(spark: SparkSession, data_dir: str, seed: int = 42, by: str = "id") -> DataFrame:
    return splitting.split_leakage(split_rows(spark, data_dir, seed, by))


def oversample_minority(spark: SparkSession, data_dir: str, min_class: int = 15, seed: int = 42) -> DataFrame:
    return splitting.oversample_minority(inputs.gold(spark, data_dir), min_class=min_class, seed=seed)


def oversampling_report(spark: SparkSession, data_dir: str, min_class: int = 15) -> DataFrame:
    return splitting.oversampling_report(inputs.gold(spark, data_dir), min_class=min_class).drop(
        "aspect_idx", "sentiment_idx")


# Reference SQL (DuckDB dialect) over feedback_labelled for the strata.
STRATIFICATION_KEYS_SQL = f"""
with g as (select feedback_id, array_to_string(list_sort(aspects), '|') as combo from ({GOLD_ROWS_SQL}))
select feedback_id, combo, case when count(*) over (partition by combo) >= 3 then combo else '__rare__' end
       as stratum
from g
"""

OVERSAMPLING_REPORT_SQL = f"""
with t as (select unnest({TAXONOMY_LIST_SQL}) as aspect, generate_subscripts({TAXONOMY_LIST_SQL}, 1) as i),
s as (select unnest(['positive', 'negative', 'neutral']) as sentiment),
m as (select aspect, sentiment, count(*) as n from ({GOLD_MENTIONS_SQL}) group by aspect, sentiment),
c as (select t.aspect, t.i, s.sentiment, coalesce(m.n, 0) as before
      from t, s left join m on m.aspect = t.aspect and m.sentiment = s.sentiment),
a as (select *, max(before) over (partition by aspect) as mx,
             min(before) filter (where before > 0) over (partition by aspect) as min_present,
             min(before) over (partition by aspect) as mn from c),
b as (select *, case when min_present < 15 and before > 0 then mx - before else 0 end as added,
             mx / greatest(mn, 1)::double as imbalance from a),
r as (select aspect, dense_rank() over (order by imbalance desc, i) as ir from (select distinct aspect, i, imbalance from b))
select b.aspect, b.sentiment, b.before::bigint as before, (b.before + b.added)::bigint as after,
       b.added::bigint as added, b.imbalance, r.ir <= 3 as top3
from b join r using (aspect)
"""
