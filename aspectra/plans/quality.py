"""Data-quality jobs over labelled feedback, and training targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.operators import quality, targets
from aspectra.plans import inputs
from aspectra.sources.labelled import GOLD_MENTIONS_SQL, GOLD_ROWS_SQL, TAXONOMY_LIST_SQL, UNICODE_SPACE_SQL


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_report(inputs.labelled(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_audit(inputs.labelled(spark, data_dir))


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_dataset(inputs.labelled(spark, data_dir), inputs.gold(spark, data_dir))


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.multi_hot_labels(inputs.gold(spark, data_dir))


def majority_fallback(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    return targets.majority_fallback(inputs.gold(spark, data_dir), min_rows)


# Reference SQL (DuckDB dialect) over feedback_labelled, stating what the
# quality and target jobs return; tests compare the jobs with it.
def _json_ok(c: str, kind: str) -> str:
    length = f"json_array_length({c})" if kind == "ARRAY" else f"len(json_keys({c}))"
    return f"coalesce(case when json_valid({c}) and json_type({c}) = '{kind}' then {length} > 0 end, false)"


MISSING_VALUE_REPORT_SQL = f"""
with e as (
    select count(*) as rows,
           count(*) filter (where feedback is null) as n1,
           count(*) filter (where regexp_replace(coalesce(feedback, ''), '{UNICODE_SPACE_SQL}+', '', 'g') = '') as e1,
           count(*) filter (where aspects is null) as n2, count(*) filter (where not {_json_ok('aspects', 'ARRAY')}) as e2,
           count(*) filter (where aspect_sentiments is null) as n3,
           count(*) filter (where not {_json_ok('aspect_sentiments', 'OBJECT')}) as e3,
           count(*) filter (where source_channel is null) as n4,
           count(*) filter (where regexp_replace(coalesce(source_channel, ''), '{UNICODE_SPACE_SQL}+', '', 'g') = '')
           as e4
    from feedback_labelled)
select column_name, rows::bigint as rows, nulls::bigint as nulls, empties::bigint as empties,
       case when empties = 0 then 'ok' else 'missing' end as status
from (select 'feedback' as column_name, rows, n1 as nulls, e1 as empties from e
      union all select 'aspects', rows, n2, e2 from e
      union all select 'aspect_sentiments', rows, n3, e3 from e
      union all select 'source_channel', rows, n4, e4 from e)
"""

CLEANING_AUDIT_SQL = f"""
with once as (select * from feedback_labelled qualify row_number() over (partition by feedback_id) = 1),
r as (select case when feedback is null or feedback = 'nan'
                       or regexp_replace(feedback, '{UNICODE_SPACE_SQL}+', '', 'g') = '' then 1
                  when not {_json_ok('aspects', 'ARRAY')} then 2
                  when not {_json_ok('aspect_sentiments', 'OBJECT')} then 3 end as rule from once),
c as (select count(*) as total, count(*) filter (where rule = 1) as d1, count(*) filter (where rule = 2) as d2,
             count(*) filter (where rule = 3) as d3 from r),
l as (select 'feedback' as rule, total as before, d1 as dropped from c
      union all select 'aspects', total - d1, d2 from c
      union all select 'aspect_sentiments', total - d1 - d2, d3 from c
      union all select 'total', total, d1 + d2 + d3 from c)
select rule, before::bigint as before, dropped::bigint as dropped, (before - dropped)::bigint as after,
       case when before = 0 then 0.0 else 100.0 * dropped / before end as pct_dropped
from l
"""

MULTI_HOT_LABELS_SQL = f"""
select feedback_id,
       list_transform({TAXONOMY_LIST_SQL}, lambda a: case when list_contains(aspects, a) then 1.0 else 0.0 end)::double[]
       as labels
from ({GOLD_ROWS_SQL})
"""

MAJORITY_FALLBACK_SQL = f"""
with t as (select unnest({TAXONOMY_LIST_SQL}) as aspect),
m as (select aspect, count(*) filter (where sentiment = 'positive') as p,
             count(*) filter (where sentiment = 'negative') as n,
             count(*) filter (where sentiment = 'neutral') as u from ({GOLD_MENTIONS_SQL}) group by aspect),
j as (select t.aspect, coalesce(p, 0) as p, coalesce(n, 0) as n, coalesce(u, 0) as u from t left join m using (aspect))
select aspect, (p + n + u)::bigint as n,
       (p + n + u) < 20 or ((p > 0)::int + (n > 0)::int + (u > 0)::int) <= 1 as fallback,
       case when p + n + u = 0 then 'neutral' when p >= n and p >= u then 'positive'
            when n >= u then 'negative' else 'neutral' end as label
from j
"""
