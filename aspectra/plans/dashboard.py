"""Dashboard jobs over each finished model's prediction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.operators import analytics
from aspectra.plans import inputs


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.batch_summary(inputs.final(spark, data_dir))


def overall_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.overall_distribution(inputs.final(spark, data_dir))


def top_aspects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_aspects(inputs.final(spark, data_dir), k=k)


def aspect_breakdown(spark: SparkSession, data_dir: str, min_mentions: int = 3) -> DataFrame:
    return analytics.aspect_breakdown(inputs.final(spark, data_dir), min_mentions=min_mentions)


def negative_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.negative_ratio(inputs.final(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.confidence_histogram(inputs.final(spark, data_dir))


def length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.length_trend(inputs.final(spark, data_dir), inputs.labelled(spark, data_dir))


def batch_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.batch_insights(inputs.final(spark, data_dir))


def failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.failed_rows(inputs.final(spark, data_dir), inputs.labelled(spark, data_dir))


def overall_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.overall_label(inputs.final(spark, data_dir))


def ranked_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ranked_aspects(inputs.final(spark, data_dir))


# Reference SQL (DuckDB dialect) over the prediction_log table, stating what
# the dashboard jobs return; tests compare the jobs with it.
FINAL_PREDICTIONS_SQL = """
    select * from prediction_log where checkpoint is null
    qualify row_number() over (partition by model, feedback_id) = 1
"""

TAXONOMY_LIST_SQL = ("['network_coverage', 'internet_speed', 'call_quality', 'customer_support', 'billing', "
                     "'recharge_plans', 'data_balance', 'roaming', 'sim_activation', 'mobile_app_experience', "
                     "'ott_bundle_services', 'pricing', 'value_for_money', 'data_validity', '5g_experience']")

NEGATIVE_RATIO_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
m as (select model, unnest(map_keys(aspect_sentiments)) as aspect,
             unnest(map_values(aspect_sentiments)) as sentiment from p),
a as (select model, aspect, count(*) filter (where sentiment = 'negative') as negative, count(*) as mentions
      from m group by model, aspect having count(*) >= 3)
select model, aspect, negative::bigint as negative, mentions::bigint as mentions,
       negative / mentions as ratio, negative / mentions > 0.5 as above_half,
       row_number() over (partition by model order by negative / mentions desc,
                          coalesce(list_position({TAXONOMY_LIST_SQL}, aspect), 1000), aspect)::int as rank
from a
"""

OVERALL_DISTRIBUTION_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
c as (select model, overall_sentiment, count(*) as rows from p group by model, overall_sentiment)
select model, overall_sentiment, rows::bigint as rows, 100.0 * rows / sum(rows) over (partition by model) as pct
from c
"""

TOP_ASPECTS_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
d as (select model, unnest(list_distinct(detected_aspects)) as aspect from p),
c as (select model, aspect, count(*) as detections from d group by model, aspect),
r as (select model, row_number() over (partition by model order by detections desc,
             coalesce(list_position({TAXONOMY_LIST_SQL}, aspect), 1000), aspect)::int as rank, aspect,
             detections::bigint as detections from c)
select * from r where rank <= 10
"""

ASPECT_BREAKDOWN_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
m as (select model, unnest(map_keys(aspect_sentiments)) as aspect,
             unnest(map_values(aspect_sentiments)) as sentiment from p),
a as (select model, aspect, count(*) filter (where sentiment = 'positive') as positive,
             count(*) filter (where sentiment = 'negative') as negative,
             count(*) filter (where sentiment = 'neutral') as neutral, count(*) as total
      from m group by model, aspect having count(*) >= 3)
select model, aspect, positive::bigint as positive, negative::bigint as negative, neutral::bigint as neutral,
       total::bigint as total,
       row_number() over (partition by model order by total desc,
                          coalesce(list_position({TAXONOMY_LIST_SQL}, aspect), 1000), aspect)::int as rank
from a
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
v as (select model, unnest(map_values(confidence_scores)) as c from p),
b as (select model, least(greatest(floor(round(c * 20, 9))::int + 1, 1), 20) as bin from v where c is not null),
g as (select m.model, unnest(range(1, 21)) as bin from (select distinct model from p) m)
select g.model, g.bin::int as bin, (g.bin - 1) / 20.0 as lower, g.bin / 20.0 as upper,
       (select count(*) from b where b.model = g.model and b.bin = g.bin)::bigint as n,
       case when (g.bin - 1) / 20.0 < 0.65 then 'Low' when (g.bin - 1) / 20.0 < 0.85 then 'Medium' else 'High' end
       as band
from g
"""

LENGTH_TREND_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
t as (select feedback_id, feedback from feedback_labelled qualify row_number() over (partition by feedback_id) = 1),
xy as (select p.model, len(regexp_extract_all(coalesce(t.feedback, ''), '[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+')) as x,
              case when p.overall_sentiment = 'error' then 0 else len(p.detected_aspects) end as y from p left join t using (feedback_id))
select model, count(*)::bigint as n,
       case when count(*) > 2 and var_pop(x) > 0 then regr_slope(y, x) end as slope,
       case when count(*) > 2 and var_pop(x) > 0 then regr_intercept(y, x) end as intercept
from xy group by model
"""

BATCH_INSIGHTS_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
a as (select model, count(*) as rows, count(*) filter (where len(detected_aspects) > 0) as covered,
             count(*) filter (where overall_sentiment = 'positive') as pos,
             count(*) filter (where overall_sentiment = 'negative') as neg,
             count(*) filter (where overall_sentiment = 'neutral') as neu from p group by model)
select model,
       case when pos + neg + neu = 0 then null when pos >= neg and pos >= neu then 'positive'
            when neg >= neu then 'negative' else 'neutral' end as dominant,
       (100 * covered // rows)::int as coverage_pct, 100.0 * neg / rows as negative_pct,
       100.0 * neg / rows > 60 as alert
from a
"""

FAILED_ROWS_SQL = f"""
with p as (select * from ({FINAL_PREDICTIONS_SQL}) where overall_sentiment = 'error'),
t as (select feedback_id, feedback from feedback_labelled qualify row_number() over (partition by feedback_id) = 1)
select p.model, p.feedback_id, p.error, substring(t.feedback, 1, 100) as snippet,
       (count(*) over (partition by p.model))::bigint as n_failed
from p left join t using (feedback_id)
"""

OVERALL_LABEL_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
v as (select model, feedback_id, map_values(aspect_sentiments) as s from p)
select model, feedback_id,
       case when len(s) = 0 then 'none detected'
            when len(list_distinct(s)) = 1 then s[1]
            when len(list_filter(s, lambda x: x = 'positive')) > len(list_filter(s, lambda x: x = 'negative'))
                 then 'mostly positive'
            when len(list_filter(s, lambda x: x = 'negative')) > len(list_filter(s, lambda x: x = 'positive'))
                 then 'mostly negative'
            else 'mixed' end as overall_label
from v
"""

BATCH_SUMMARY_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
m as (select model, feedback_id, unnest(detected_aspects) as aspect, generate_subscripts(detected_aspects, 1) as pos,
             aspect_sentiments from p),
s as (select model, aspect, aspect_sentiments[aspect] as sentiment,
             row_number() over (partition by model order by feedback_id, pos) as seq from m),
a as (select model, aspect, count(*) as n, min(seq) as f,
             count(*) filter (where sentiment = 'positive') as np, min(seq) filter (where sentiment = 'positive') as fp,
             count(*) filter (where sentiment = 'negative') as nn, min(seq) filter (where sentiment = 'negative') as fn
      from s group by model, aspect),
r as (select model, count(*) as rows, count(*) filter (where len(detected_aspects) > 0) as with_aspects,
             avg(len(detected_aspects)) as mean_aspects, avg(inference_time_ms) as mean_time_ms from p group by model)
select r.model, r.rows::bigint as rows, r.with_aspects::bigint as with_aspects,
       (r.rows - r.with_aspects)::bigint as without_aspects,
       (select aspect from a where a.model = r.model and n > 0 order by n desc, f limit 1) as top_aspect,
       (select aspect from a where a.model = r.model and np > 0 order by np desc, fp limit 1) as top_positive,
       (select aspect from a where a.model = r.model and nn > 0 order by nn desc, fn limit 1) as top_negative,
       r.mean_aspects, r.mean_time_ms
from r
"""

RANKED_ASPECTS_SQL = f"""
with p as ({FINAL_PREDICTIONS_SQL}),
m as (select model, feedback_id, unnest(detected_aspects) as aspect, confidence_scores from p),
c as (select model, feedback_id, aspect, coalesce(confidence_scores[aspect], 0.0) as confidence from m)
select model, feedback_id, aspect,
       row_number() over (partition by model, feedback_id order by confidence desc,
                          coalesce(list_position({TAXONOMY_LIST_SQL}, aspect), 1048577))::int as rank,
       confidence,
       case when confidence >= 0.85 then 'High' when confidence >= 0.65 then 'Medium' else 'Low' end as level,
       array_to_string(list_transform(string_split(aspect, '_'), lambda w:
           case lower(w) when '5g' then '5G' when 'ott' then 'OTT' when 'sim' then 'SIM' when 'ivr' then 'IVR'
                         when 'apn' then 'APN' else upper(substring(w, 1, 1)) || lower(substring(w, 2)) end), ' ')
       as display_name
from c
"""
