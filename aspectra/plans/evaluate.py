"""Evaluation and error-analysis jobs: predictions scored against gold rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectra.operators import evaluation as ev
from aspectra.operators import weights
from aspectra.plans import inputs
from aspectra.plans.text import NOISE_WORDS_SQL
from aspectra.session import shared_dir
from aspectra.sources.labelled import GOLD_MENTIONS_SQL, GOLD_ROWS_SQL, TAXONOMY_LIST_SQL
from aspectra.taxonomy import TELECOM, Taxonomy


def evaluated(spark: SparkSession, data_dir: str, final_only: bool = False,
              taxonomy: Taxonomy = TELECOM) -> DataFrame:
    gold = inputs.gold(spark, data_dir, taxonomy)
    return ev.evaluated_rows(gold, inputs.every_prediction(spark, data_dir, final_only), taxonomy)


def _with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.with_errors(evaluated(spark, data_dir, final_only=True))


def detection_per_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.detection_per_aspect(evaluated(spark, data_dir)).select(
        "model", "checkpoint", "aspect", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.detection_metrics(ev.detection_per_aspect(evaluated(spark, data_dir)))


def sentiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.sentiment_metrics(ev.sentiment_confusion_counts(evaluated(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = ev.sentiment_confusion_counts(evaluated(spark, data_dir, final_only=True))
    return ev.classification_report(conf).drop("o")


def sentiment_confusion(spark: SparkSession, data_dir: str, mode: str = "gold") -> DataFrame:
    conf = ev.sentiment_confusion_counts(evaluated(spark, data_dir, final_only=True))
    return ev.sentiment_confusion(conf, mode).drop("aspect_idx", "t_idx", "p_idx")


def most_confused_aspects(spark: SparkSession, data_dir: str, mode: str = "gold") -> DataFrame:
    conf = ev.sentiment_confusion_counts(evaluated(spark, data_dir, final_only=True))
    return ev.most_confused_aspects(ev.sentiment_confusion(conf, mode))


def aspect_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.aspect_errors(_with_errors(spark, data_dir))


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_records(_with_errors(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_summary(_with_errors(spark, data_dir))


def failing_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.failing_aspects(_with_errors(spark, data_dir))


def confused_aspect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confused_aspect_pairs(_with_errors(spark, data_dir))


def sentiment_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.sentiment_error_patterns(_with_errors(spark, data_dir))


def error_by_aspect_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_by_aspect_count(_with_errors(spark, data_dir))


def noise_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.noise_impact(_with_errors(spark, data_dir))


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every kind of example is picked from the same rows, so these are computed once.
    shared_dir(spark)
    ee = _with_errors(spark, data_dir).checkpoint()
    conf = ev.sentiment_confusion_counts(ee)
    confused = ev.most_confused_aspects(ev.sentiment_confusion(conf))
    return ev.error_examples(ee, confused)


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = inputs.gold(spark, data_dir)
    e = ev.evaluated_rows(gold, inputs.every_prediction(spark, data_dir))
    return ev.validation_loss(e, weights.positive_weights(gold), weights.class_weights(gold))


def select_checkpoint(spark: SparkSession, data_dir: str, patience: int = 3) -> DataFrame:
    return ev.select_checkpoint(detection_metrics(spark, data_dir), patience=patience)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.class_weights(inputs.gold(spark, data_dir)).select("aspect", "sentiment", "count", "weight")


def positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights.positive_weights(inputs.gold(spark, data_dir)).drop("aspect_idx")


# Reference SQL (DuckDB dialect) over feedback_labelled and prediction_log,
# stating what the evaluation jobs return; tests compare the jobs with it.
EVALUATED_ROWS_SQL = f"""
select p.model, p.checkpoint, g.feedback_id, g.feedback, g.aspects as gold_aspects, g.sentiments as gold_sentiments,
       case when p.overall_sentiment = 'error' then []::varchar[]
            else list_distinct(list_filter(p.detected_aspects, lambda a: list_contains({TAXONOMY_LIST_SQL}, a)))
       end as pred_aspects,
       case when p.overall_sentiment = 'error' then map([]::varchar[], []::varchar[]) else p.aspect_sentiments end
       as pred_map, p.aspect_detection_scores, p.sentiment_probs
from (select * from prediction_log qualify row_number() over (partition by model, checkpoint, feedback_id) = 1) p
join ({GOLD_ROWS_SQL}) g using (feedback_id)
"""

DETECTION_COUNTS_SQL = f"""
with e as ({EVALUATED_ROWS_SQL}),
t as (select unnest({TAXONOMY_LIST_SQL}) as aspect, generate_subscripts({TAXONOMY_LIST_SQL}, 1) as aspect_pos),
c as (select e.model, e.checkpoint, t.aspect, t.aspect_pos, count(*) as rows,
             count(*) filter (where list_contains(gold_aspects, t.aspect) and list_contains(pred_aspects, t.aspect)) as tp,
             count(*) filter (where not list_contains(gold_aspects, t.aspect) and list_contains(pred_aspects, t.aspect))
             as fp,
             count(*) filter (where list_contains(gold_aspects, t.aspect) and not list_contains(pred_aspects, t.aspect))
             as fn,
             count(*) filter (where list_sort(gold_aspects) = list_sort(pred_aspects)) as exact
      from e, t group by e.model, e.checkpoint, t.aspect, t.aspect_pos)
select *, case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as precision,
       case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as recall,
       case when 2 * tp + fp + fn = 0 then 0.0 else 2 * tp / (2 * tp + fp + fn) end as f1
from c
"""

DETECTION_PER_ASPECT_SQL = f"""
select model, checkpoint::int as checkpoint, aspect, tp::bigint as tp, fp::bigint as fp, fn::bigint as fn,
       (rows - tp - fp - fn)::bigint as tn, precision, recall, f1
from ({DETECTION_COUNTS_SQL})
"""

DETECTION_METRICS_SQL = f"""
with c as ({DETECTION_COUNTS_SQL}),
s as (select model, checkpoint, max(rows) as rows, max(exact) as exact, sum(tp) as tp, sum(fp) as fp, sum(fn) as fn,
             avg(precision) as macro_precision, avg(recall) as macro_recall, avg(f1) as macro_f1
      from c group by model, checkpoint)
select model, checkpoint::int as checkpoint, rows::bigint as rows, (fp + fn) / (rows * 15.0) as hamming_loss,
       case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as micro_precision,
       case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as micro_recall,
       case when 2 * tp + fp + fn = 0 then 0.0 else 2 * tp / (2 * tp + fp + fn) end as micro_f1,
       macro_precision, macro_recall, macro_f1, exact / rows as exact_match
from s
"""

SENTIMENT_PAIRS_SQL = f"""
with e as ({EVALUATED_ROWS_SQL}),
m as (select model, checkpoint, feedback_id, pred_aspects, pred_map, unnest(gold_aspects) as aspect,
             unnest(gold_sentiments) as true_sentiment from e),
k as (select *, list_contains(pred_aspects, aspect) as in_pred,
             coalesce(pred_map[aspect], 'neutral') as pred_sentiment from m)
select model, checkpoint, 'gold' as mode, aspect, true_sentiment, pred_sentiment from k where in_pred
union all
select model, checkpoint, 'cascade' as mode, aspect, true_sentiment,
       case when in_pred then pred_sentiment else 'neutral' end from k
"""

SENTIMENT_METRICS_SQL = f"""
with p as ({SENTIMENT_PAIRS_SQL}),
b as (select * from p union all select model, checkpoint, mode, '_overall', true_sentiment, pred_sentiment from p),
g as (select model, checkpoint, mode, aspect, avg((true_sentiment = pred_sentiment)::int) as accuracy,
             count(*) as n from b group by all),
c as (select model, checkpoint, mode, aspect, s.cls,
             count(*) filter (where true_sentiment = s.cls and pred_sentiment = s.cls) as tp,
             count(*) filter (where true_sentiment <> s.cls and pred_sentiment = s.cls) as fp,
             count(*) filter (where true_sentiment = s.cls and pred_sentiment <> s.cls) as fn,
             count(*) filter (where true_sentiment = s.cls) as support
      from b, (select unnest(list_distinct(list(true_sentiment) || list(pred_sentiment))) as cls from b) s
      group by all),
f as (select *, case when 2 * tp + fp + fn = 0 then 0.0 else 2 * tp / (2 * tp + fp + fn) end as f1 from c),
present as (select model, checkpoint, mode, aspect, avg(f1) filter (where tp + fp + fn > 0) as macro_f1,
                   sum(f1 * support) / sum(support) as weighted_f1 from f group by all)
select g.model, g.checkpoint::int as checkpoint, g.mode, g.aspect, g.accuracy, present.macro_f1,
       present.weighted_f1, g.n::bigint as n
from g join present on g.model = present.model and g.checkpoint is not distinct from present.checkpoint
                    and g.mode = present.mode and g.aspect = present.aspect
"""

ASPECT_ERRORS_SQL = f"""
with e as (select * from ({EVALUATED_ROWS_SQL}) where checkpoint is null),
g as (select model, feedback_id, unnest(gold_aspects) as aspect, unnest(gold_sentiments) as true_sentiment from e),
p as (select model, feedback_id, unnest(pred_aspects) as aspect, pred_map from e),
p2 as (select model, feedback_id, aspect, coalesce(pred_map[aspect], 'neutral') as predicted_sentiment from p),
j as (select coalesce(g.model, p2.model) as model, coalesce(g.feedback_id, p2.feedback_id) as feedback_id,
             coalesce(g.aspect, p2.aspect) as aspect, g.true_sentiment, p2.predicted_sentiment
      from g full join p2 on g.model = p2.model and g.feedback_id = p2.feedback_id and g.aspect = p2.aspect)
select model, feedback_id, aspect, true_sentiment, predicted_sentiment,
       case when predicted_sentiment is null then 'false_negative_aspect'
            when true_sentiment is null then 'false_positive_aspect'
            when (true_sentiment = 'positive' and predicted_sentiment = 'negative')
              or (true_sentiment = 'negative' and predicted_sentiment = 'positive') then 'sentiment_flip'
            when true_sentiment = 'neutral' or predicted_sentiment = 'neutral' then 'neutral_confusion'
            else 'multi_aspect_partial' end as error_type
from j where true_sentiment is distinct from predicted_sentiment
"""

CLASS_WEIGHTS_SQL = f"""
with m as ({GOLD_MENTIONS_SQL}),
a as (select aspect, count(*) as n from m group by aspect),
s as (select unnest(['positive', 'negative', 'neutral']) as sentiment),
c as (select a.aspect, a.n, s.sentiment,
             (select count(*) from m where m.aspect = a.aspect and m.sentiment = s.sentiment) as cnt from a, s)
select aspect, sentiment, cnt::bigint as count, n / (3.0 * greatest(cnt, 1)) as weight from c
"""

POSITIVE_WEIGHTS_SQL = f"""
with g as ({GOLD_ROWS_SQL}),
t as (select unnest({TAXONOMY_LIST_SQL}) as aspect)
select t.aspect, (select count(*) from g where list_contains(g.aspects, t.aspect))::bigint as positives,
       ((select count(*) from g) - (select count(*) from g where list_contains(g.aspects, t.aspect)))::bigint
       as negatives,
       ((select count(*) from g) - (select count(*) from g where list_contains(g.aspects, t.aspect)))
       / greatest((select count(*) from g where list_contains(g.aspects, t.aspect)), 1)::double as pos_weight
from t
"""

WRONG_ROWS_SQL = f"""
select e.*, w.feedback_id is not null as is_wrong
from (select * from ({EVALUATED_ROWS_SQL}) where checkpoint is null) e
left join (select distinct model, feedback_id from ({ASPECT_ERRORS_SQL})) w
       on e.model = w.model and e.feedback_id = w.feedback_id
"""

ERROR_BY_ASPECT_COUNT_SQL = f"""
select model, case when len(gold_aspects) >= 3 then '3+' else len(gold_aspects)::varchar end as aspect_group,
       count(*)::bigint as rows, count(*) filter (where is_wrong)::bigint as wrong,
       count(*) filter (where is_wrong) / count(*) as rate
from ({WRONG_ROWS_SQL}) group by all
"""

NOISE_IMPACT_SQL = f"""
with r as (select model, is_wrong,
                  coalesce(regexp_matches(lower(feedback), '(^|[^\\p{{L}}\\p{{N}}_])({NOISE_WORDS_SQL})($|[^\\p{{L}}\\p{{N}}_])'),
                           false) as noisy
           from ({WRONG_ROWS_SQL})),
a as (select model, count(*) filter (where noisy) as nr, count(*) filter (where noisy and is_wrong) as nw,
             count(*) filter (where not noisy) as cr, count(*) filter (where not noisy and is_wrong) as cw
      from r group by model)
select model, nr::bigint as noisy_rows, case when nr = 0 then 0.0 else nw / nr end as noisy_rate,
       cr::bigint as clean_rows, case when cr = 0 then 0.0 else cw / cr end as clean_rate,
       100.0 * ((case when nr = 0 then 0.0 else nw / nr end) - (case when cr = 0 then 0.0 else cw / cr end))
       as gap_points
from a
"""

FAILING_ASPECTS_SQL = f"""
with e as (select * from ({EVALUATED_ROWS_SQL}) where checkpoint is null),
t as (select unnest({TAXONOMY_LIST_SQL}) as aspect, generate_subscripts({TAXONOMY_LIST_SQL}, 1) as i),
ae as ({ASPECT_ERRORS_SQL}),
g as (select e.model, t.aspect, t.i, count(*) filter (where list_contains(e.gold_aspects, t.aspect)) as gold
      from e, t group by all),
er as (select model, aspect, count(*) as errors from ae group by all),
tt as (select model, aspect, error_type as top_type from ae group by model, aspect, error_type
       qualify row_number() over (partition by model, aspect order by count(*) desc, error_type) = 1),
a as (select g.model, g.aspect, g.i, coalesce(er.errors, 0) as errors, g.gold,
             coalesce(er.errors, 0) / greatest(g.gold, 1) as rate, tt.top_type
      from g left join er on g.model = er.model and g.aspect = er.aspect
             left join tt on g.model = tt.model and g.aspect = tt.aspect)
select model, rank, aspect, errors::bigint as errors, gold::bigint as gold, rate, top_type
from (select *, row_number() over (partition by model order by rate desc, i)::int as rank from a)
where rank <= 5
"""

SENTIMENT_LABELS_SQL = "['positive', 'negative', 'neutral']"

CLASSIFICATION_REPORT_SQL = f"""
with p as (select * from ({SENTIMENT_PAIRS_SQL}) where mode = 'gold' and checkpoint is null),
l as (select unnest({SENTIMENT_LABELS_SQL}) as label),
c as (select m.model, l.label,
             (select count(*) from p where p.model = m.model and true_sentiment = l.label
                                       and pred_sentiment = l.label) as tp,
             (select count(*) from p where p.model = m.model and true_sentiment <> l.label
                                       and pred_sentiment = l.label) as fp,
             (select count(*) from p where p.model = m.model and true_sentiment = l.label
                                       and pred_sentiment <> l.label) as fn
      from (select distinct model from p) m, l),
r as (select model, label, case when tp + fp = 0 then 0.0 else tp / (tp + fp) end as precision,
             case when tp + fn = 0 then 0.0 else tp / (tp + fn) end as recall,
             case when 2 * tp + fp + fn = 0 then 0.0 else 2 * tp / (2 * tp + fp + fn) end as f1,
             (tp + fn) as support from c)
select model, label, precision, recall, f1, support::bigint as support from r
union all
select model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::bigint from r group by model
union all
select model, 'weighted avg',
       case when sum(support) = 0 then 0.0 else sum(precision * support) / sum(support) end,
       case when sum(support) = 0 then 0.0 else sum(recall * support) / sum(support) end,
       case when sum(support) = 0 then 0.0 else sum(f1 * support) / sum(support) end, sum(support)::bigint
from r group by model
"""

SENTIMENT_CONFUSION_SQL = f"""
with p as (select * from ({SENTIMENT_PAIRS_SQL}) where mode = 'gold' and checkpoint is null),
b as (select model, aspect, true_sentiment, pred_sentiment from p
      union all select model, '_overall', true_sentiment, pred_sentiment from p),
models as (select distinct model from ({EVALUATED_ROWS_SQL}) where checkpoint is null),
grid as (select m.model, a.aspect, t.s as true_sentiment, q.s as pred_sentiment
         from models m, (select unnest({TAXONOMY_LIST_SQL} || ['_overall']) as aspect) a,
              (select unnest({SENTIMENT_LABELS_SQL}) as s) t, (select unnest({SENTIMENT_LABELS_SQL}) as s) q),
c as (select model, aspect, true_sentiment, pred_sentiment, count(*) as n from b group by all),
j as (select grid.*, coalesce(c.n, 0) as n from grid left join c
         on grid.model = c.model and grid.aspect = c.aspect and grid.true_sentiment = c.true_sentiment
        and grid.pred_sentiment = c.pred_sentiment)
select model, aspect, true_sentiment, pred_sentiment, n::bigint as n,
       coalesce(n / nullif(sum(n) over (partition by model, aspect, true_sentiment), 0), 0.0) as share
from j
"""

MOST_CONFUSED_ASPECTS_SQL = f"""
with c as (select * from ({SENTIMENT_CONFUSION_SQL}) where aspect <> '_overall'),
a as (select model, aspect, sum(n) as total from c group by model, aspect having sum(n) > 0),
o as (select c.* from c join a using (model, aspect) where true_sentiment <> pred_sentiment),
s as (select model, aspect, sum(share) as score from o group by model, aspect),
w as (select model, aspect, true_sentiment as worst_true, pred_sentiment as worst_pred, share as worst_share
      from o qualify row_number() over (partition by model, aspect order by share desc,
               list_position({SENTIMENT_LABELS_SQL}, true_sentiment),
               list_position({SENTIMENT_LABELS_SQL}, pred_sentiment)) = 1),
r as (select s.model, row_number() over (partition by s.model order by s.score desc,
                                         list_position({TAXONOMY_LIST_SQL}, s.aspect))::int as rank,
             s.aspect, s.score, w.worst_true, w.worst_pred, w.worst_share
      from s join w using (model, aspect))
select * from r where rank <= 3
"""

CONFUSED_ASPECT_PAIRS_SQL = f"""
with e as (select model, feedback_id, gold_aspects, pred_aspects from ({EVALUATED_ROWS_SQL}) where checkpoint is null),
g as (select model, feedback_id, pred_aspects, unnest(gold_aspects) as t from e),
cells as (select model, t, unnest(list_filter(pred_aspects, lambda p: not list_contains(gold_aspects, p))) as p,
                 not list_contains(pred_aspects, t) as missed
          from g join (select model, feedback_id, gold_aspects from e) using (model, feedback_id)),
d as (select model, t, p, sum(1 + missed::int) as n from cells group by all),
tx as (select unnest({TAXONOMY_LIST_SQL}) as aspect, generate_subscripts({TAXONOMY_LIST_SQL}, 1) as i),
u as (select d.model, case when ti.i < pi.i then d.t else d.p end as aspect_a,
             case when ti.i < pi.i then d.p else d.t end as aspect_b, least(ti.i, pi.i) as ia,
             greatest(ti.i, pi.i) as ib, d.n
      from d join tx ti on ti.aspect = d.t join tx pi on pi.aspect = d.p),
m as (select model, aspect_a, aspect_b, ia, ib, max(n) as n from u group by all)
select model, rank, aspect_a, aspect_b, n::bigint as n
from (select *, row_number() over (partition by model order by n desc, ia, ib)::int as rank from m)
where rank <= 5
"""

VALIDATION_LOSS_SQL = f"""
with e as ({EVALUATED_ROWS_SQL}),
w as ({POSITIVE_WEIGHTS_SQL}),
cw as ({CLASS_WEIGHTS_SQL}),
t as (select unnest({TAXONOMY_LIST_SQL}) as aspect),
d as (select e.model, e.checkpoint, e.feedback_id, t.aspect, list_contains(e.gold_aspects, t.aspect) as y,
             least(greatest(coalesce(e.aspect_detection_scores[t.aspect], 0.0), 1e-7), 1 - 1e-7) as p
      from e, t),
dl as (select d.model, d.checkpoint,
              sum(case when y then -w.pos_weight * ln(p) else -ln(1 - p) end) / (count(distinct feedback_id) * 15.0)
              as detection_loss
       from d join w on w.aspect = d.aspect group by d.model, d.checkpoint),
m as (select model, checkpoint, sentiment_probs, pred_aspects, unnest(gold_aspects) as aspect,
             unnest(gold_sentiments) as sentiment from e),
sp as (select m.model, m.checkpoint, cw.weight as c,
              least(greatest(coalesce(m.sentiment_probs[m.aspect][list_position({SENTIMENT_LABELS_SQL}, m.sentiment)],
                                      0.0), 1e-7), 1 - 1e-7) as p
       from m join cw on cw.aspect = m.aspect and cw.sentiment = m.sentiment
       where list_contains(m.pred_aspects, m.aspect)),
sl as (select model, checkpoint, sum(-c * ln(p)) / sum(c) as sentiment_loss from sp group by model, checkpoint)
select dl.model, dl.checkpoint::int as checkpoint, dl.detection_loss, sl.sentiment_loss
from dl left join sl on dl.model = sl.model and dl.checkpoint is not distinct from sl.checkpoint
"""

SELECT_CHECKPOINT_SQL = f"""
with m as (select model, checkpoint, macro_f1 from ({DETECTION_METRICS_SQL}) where checkpoint is not null),
a as (select *, row_number() over (partition by model order by checkpoint) as rn,
             max(macro_f1) over (partition by model order by checkpoint
                                 rows between unbounded preceding and 1 preceding) as before from m),
b as (select *, before is null or macro_f1 > before as improved from a),
c as (select *, rn - max(case when improved then rn end) over (partition by model order by checkpoint
                                                             rows between unbounded preceding and current row)
             as streak from b),
d as (select *, coalesce(max(streak) over (partition by model order by checkpoint
                                           rows between unbounded preceding and 1 preceding), 0) as stop_before
      from c),
r as (select * from d where stop_before < 3)
select model, checkpoint, macro_f1, improved,
       rn = max(case when improved then rn end) over (partition by model) as selected
from r
"""

SENTIMENT_ERROR_PATTERNS_SQL = f"""
with ae as (select a.*, list_position({TAXONOMY_LIST_SQL}, a.aspect) as i from ({ASPECT_ERRORS_SQL}) a
            where true_sentiment is not null and predicted_sentiment is not null),
pt as (select *, case when true_sentiment = 'positive' and predicted_sentiment = 'negative' then 'positive_as_negative'
                      when true_sentiment = 'negative' and predicted_sentiment = 'neutral' then 'negative_as_neutral'
                      when true_sentiment = 'neutral' and predicted_sentiment in ('positive', 'negative')
                           then 'neutral_as_other' end as pattern from ae),
g as (select feedback_id, feedback from ({GOLD_ROWS_SQL})),
x as (select pt.model, pt.pattern, pt.feedback_id, pt.i, substring(g.feedback, 1, 100) as snippet
      from pt join g using (feedback_id) where pattern is not null),
models as (select distinct model from ({EVALUATED_ROWS_SQL}) where checkpoint is null),
names as (select unnest(['positive_as_negative', 'negative_as_neutral', 'neutral_as_other']) as pattern)
select m.model, n.pattern,
       (select count(*) from x where x.model = m.model and x.pattern = n.pattern)::bigint as n,
       coalesce((select list(snippet order by feedback_id, i) from
                 (select * from x where x.model = m.model and x.pattern = n.pattern
                  order by feedback_id, i limit 5)), []::varchar[]) as examples
from models m, names n
"""

ERROR_SUMMARY_SQL = f"""
with ae as ({ASPECT_ERRORS_SQL}),
r as (select e.model, e.feedback_id, length(e.feedback) as len, len(e.gold_aspects) as k,
             coalesce(regexp_matches(lower(e.feedback),
                      '(^|[^\\p{{L}}\\p{{N}}_])({NOISE_WORDS_SQL})($|[^\\p{{L}}\\p{{N}}_])'), false) as noisy,
             (select count(*) from ae where ae.model = e.model and ae.feedback_id = e.feedback_id) as n_err,
             (select count(*) from ae where ae.model = e.model and ae.feedback_id = e.feedback_id
                and ae.error_type in ('false_negative_aspect', 'false_positive_aspect')) as n_det
      from ({EVALUATED_ROWS_SQL}) e where e.checkpoint is null),
c as (select *, case when k >= 3 then 'multi_aspect_challenge' when n_det > 0 and n_det < n_err then 'both_errors'
                     when n_det > 0 then 'aspect_detection_error' else 'sentiment_error' end as category
      from r where n_err > 0),
o as (select r.model, count(*) as rows, count(*) filter (where n_err > 0) as records,
             count(*) filter (where n_err > 0 and noisy) as noisy_records,
             avg(len) filter (where n_err > 0) as mean_len_errors, avg(len) as mean_len_all from r group by r.model),
t as (select model, error_type as item, count(*) as n from ae group by model, error_type),
g as (select model, category as item, count(*) as n from c group by model, category)
select model, 'overall' as kind, 'error_rate' as item, records::bigint as n,
       case when rows = 0 then 0.0 else records / rows end as value from o
union all select model, 'overall', 'noisy_errors', noisy_records::bigint,
       case when records = 0 then 0.0 else noisy_records / records end from o
union all select model, 'overall', 'mean_len_errors', records::bigint, mean_len_errors::double from o
union all select model, 'overall', 'mean_len_all', rows::bigint, mean_len_all::double from o
union all select model, 'type', item, n::bigint, n / sum(n) over (partition by model) from t
union all select model, 'category', item, n::bigint, n / sum(n) over (partition by model) from g
"""
