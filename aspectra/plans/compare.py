"""Model comparison jobs and the evaluation report and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.operators import comparison as mc
from aspectra.operators import evaluation as ev
from aspectra.operators import splitting
from aspectra.plans import inputs
from aspectra.plans.evaluate import DETECTION_COUNTS_SQL, DETECTION_METRICS_SQL, SENTIMENT_METRICS_SQL
from aspectra.session import new_output_dir, shared_dir
from aspectra.sources.upsert import path_exists
from aspectra.sources.labelled import TAXONOMY_LIST_SQL
from aspectra.taxonomy import TELECOM, Taxonomy


def evaluation_report_frame(spark: SparkSession, data_dir: str, taxonomy: Taxonomy = TELECOM,
                            cut_lineage: bool = True) -> DataFrame:
    """The long metrics table.  Predictions are joined to gold once; with
    `cut_lineage` the joined rows are checkpointed to the shared folder and
    both metric families are computed from that copy."""
    gold = inputs.gold(spark, data_dir, taxonomy)
    e = ev.evaluated_rows(gold, inputs.every_prediction(spark, data_dir, final_only=True), taxonomy)
    if cut_lineage:
        shared_dir(spark)
        e = e.select("model", "checkpoint", "feedback_id", "gold_aspects", "pred_aspects", "cells").checkpoint()
    det = ev.detection_metrics(ev.detection_per_aspect(e, taxonomy), taxonomy)
    sent = ev.sentiment_metrics(ev.sentiment_confusion_counts(e, taxonomy))
    return mc.evaluation_report(det, sent)


def write_evaluation_report(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the metrics table as Parquet (replacing an earlier report) and return it."""
    evaluation_report_frame(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_evaluation_report(spark, data_dir, new_output_dir(spark, "evaluation_report"))


def compare_models(spark: SparkSession, data_dir: str, m1: str = "m1", m2: str = "m2") -> DataFrame:
    return mc.compare_models(evaluation_report_frame(spark, data_dir, cut_lineage=False), m1, m2)


def _per_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = inputs.gold(spark, data_dir)
    return ev.detection_per_aspect(ev.evaluated_rows(gold, inputs.every_prediction(spark, data_dir, final_only=True)))


def compare_per_aspect(spark: SparkSession, data_dir: str, m1: str = "m1", m2: str = "m2") -> DataFrame:
    return mc.compare_per_aspect(_per_aspect(spark, data_dir), m1, m2).drop("aspect_idx")


def weak_aspects(spark: SparkSession, data_dir: str, m1: str = "m1", m2: str = "m2") -> DataFrame:
    return mc.weak_aspects(mc.compare_per_aspect(_per_aspect(spark, data_dir), m1, m2))


def _gap(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    gold = splitting.stratified_split(inputs.gold(spark, data_dir), seed=seed)
    e = ev.evaluated_rows(gold, inputs.every_prediction(spark, data_dir, final_only=True), keep=("split",))
    shared_dir(spark)
    # Both metric families read the joined rows, so these are computed once.
    e = e.select("model", "split", "gold_aspects", "pred_aspects", "cells").checkpoint()
    keys = ("model", "split")
    det = ev.detection_metrics(ev.detection_per_aspect(e, keys=keys), keys=keys)
    sent = ev.sentiment_metrics(ev.sentiment_confusion_counts(e, keys=keys), keys)
    return mc.generalization_gap(det, sent)


def generalization_gap(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return _gap(spark, data_dir, seed)


def recommend_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return mc.recommend_model(_gap(spark, data_dir, seed))


def log_metrics(spark: SparkSession, report: DataFrame, history_path: str, experiment_id: str,
                mode: str = "append") -> None:
    """Add a run's metrics to a history table partitioned by experiment id.

    append: the run gets the next run number of that id.  replace: the id's
    partition is overwritten with this run as run 1.  Other ids' partitions
    are never touched.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    run = 1
    if mode == "append" and path_exists(spark, history_path):
        prev = spark.read.parquet(history_path).where(F.col("experiment_id") == experiment_id).agg(
            F.max("run")).first()[0]
        run = (prev or 0) + 1
    rows = report.select(F.lit(experiment_id).alias("experiment_id"), F.lit(run).alias("run"),
                         "model", "task", "aspect", "metric", "value", F.current_timestamp().alias("logged_at"))
    writer = rows.write.partitionBy("experiment_id")
    if mode == "append":
        writer.mode("append").parquet(history_path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(history_path)


def metric_history_log(spark: SparkSession, data_dir: str, experiment_id: str = "exp_a",
                       mode: str = "append") -> DataFrame:
    """Log the evaluation report twice under one id into a fresh history table."""
    path = new_output_dir(spark, "metric_history")
    for _ in range(2):
        report = evaluation_report_frame(spark, data_dir)
        log_metrics(spark, report, path, experiment_id, mode)
    return spark.read.parquet(path).select("experiment_id", "run", "model", "task", "aspect", "metric", "value",
                                           "logged_at")


# Reference SQL (DuckDB dialect) for the per-aspect comparison of models m1
# and m2; tests compare the job with it.
COMPARE_PER_ASPECT_SQL = f"""
with d as (select * from ({DETECTION_COUNTS_SQL}) where checkpoint is null),
t as (select unnest({TAXONOMY_LIST_SQL}) as aspect),
j as (select t.aspect, coalesce(a.f1, 0.0) as f1_m1, coalesce(b.f1, 0.0) as f1_m2
      from t left join d a on a.aspect = t.aspect and a.model = 'm1'
             left join d b on b.aspect = t.aspect and b.model = 'm2'),
r as (select * from j union all select 'AVERAGE', avg(f1_m1), avg(f1_m2) from j)
select aspect, f1_m1, f1_m2, f1_m2 - f1_m1 as delta,
       case when f1_m2 > f1_m1 then 'm2' when f1_m1 > f1_m2 then 'm1' else 'tie' end as winner
from r
"""

MODEL_EVALUATION_REPORT_SQL = f"""
with d as (select * from ({DETECTION_METRICS_SQL}) where checkpoint is null),
s as (select * from ({SENTIMENT_METRICS_SQL}) where checkpoint is null and mode = 'gold')
select model, 'detection' as task, null::varchar as aspect, metric, value
from d unpivot (value for metric in (hamming_loss, micro_precision, micro_recall, micro_f1, macro_precision,
                                      macro_recall, macro_f1, exact_match))
union all
select model, 'sentiment', aspect, metric, value
from (select model, aspect, accuracy, macro_f1, weighted_f1, n::double as n from s)
     unpivot (value for metric in (accuracy, macro_f1, weighted_f1, n))
"""

COMPARE_MODELS_SQL = f"""
with r as (select * from ({MODEL_EVALUATION_REPORT_SQL}) where aspect is null or aspect = '_overall'),
k as (select distinct task, metric from r),
j as (select k.task, k.metric,
             coalesce((select value from r where r.task = k.task and r.metric = k.metric and r.model = 'm1'), 0.0)
             as value_m1,
             coalesce((select value from r where r.task = k.task and r.metric = k.metric and r.model = 'm2'), 0.0)
             as value_m2 from k)
select task, metric, value_m1, value_m2, value_m2 - value_m1 as delta,
       case when metric = 'n' then null when value_m1 = value_m2 then 'tie'
            when metric = 'hamming_loss' then (case when value_m2 < value_m1 then 'm2' else 'm1' end)
            when value_m2 > value_m1 then 'm2' else 'm1' end as winner
from j
"""

WEAK_ASPECTS_SQL = f"""
with c as (select *, list_position({TAXONOMY_LIST_SQL}, aspect) as i from ({COMPARE_PER_ASPECT_SQL})
           where aspect <> 'AVERAGE'),
r as (select *, row_number() over (order by greatest(f1_m1, f1_m2) desc, i) as best_rank,
             row_number() over (order by greatest(f1_m1, f1_m2), i) as worst_rank,
             row_number() over (order by least(f1_m1, f1_m2), i) as low_rank from c)
select aspect, delta > 0.1 as big_gain, delta < 0 as loss, f1_m1 < 0.7 and f1_m2 < 0.7 as both_low,
       f1_m1 < 0.7 or f1_m2 < 0.7 as either_low, best_rank = 1 as best, worst_rank = 1 as worst, low_rank <= 3 as low3
from r
"""
