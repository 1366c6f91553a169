"""Evaluation and error analysis of predictions against gold labels.

`evaluated_rows` joins gold rows to prediction rows once, on feedback_id,
with both sides hash-partitioned by that key so the join adds no shuffle.
Each joined row then carries `cells`: one struct per taxonomy aspect with
its gold and predicted presence and sentiment.  That array is the per-row
full outer join of gold and predicted mentions on (id, aspect), computed
without any mention-level join.  Every metric below is an aggregation over
those cells with partial aggregation; rankings and zero-filled grids are
built on the small aggregated tables.

Conventions: F1 = 2tp / (2tp + fp + fn) and 0/0 = 0; detection macro
averages cover all taxonomy aspects; sentiment macro-F1 covers the classes
present in gold or predictions and weighted-F1 weights by gold support.
Error rows (overall_sentiment 'error') predict nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.functions import text
from aspectra.operators.common import explode_values, safe_ratio
from aspectra.taxonomy import TELECOM, Taxonomy

KEYS = ("model", "checkpoint")
DETECTION_ERRORS = ("false_negative_aspect", "false_positive_aspect")
SENTIMENT_ERRORS = ("sentiment_flip", "neutral_confusion", "multi_aspect_partial")
OVERALL = "_overall"


# ---------------------------------------------------------------- the join
def evaluated_rows(gold: DataFrame, predictions: DataFrame, taxonomy: Taxonomy = TELECOM,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows that have a prediction row, one per (model, checkpoint, feedback_id).

    `keep` names extra gold columns to carry along (for example a split)."""
    names = taxonomy.aspects_col()
    empty_list = F.array().cast("array<string>")
    empty_map = F.create_map().cast("map<string,string>")
    err = F.col("overall_sentiment") == "error"
    p = predictions.select(
        "model", "checkpoint", "feedback_id",
        F.when(err, empty_list).otherwise(F.array_distinct(F.filter(
            F.coalesce("detected_aspects", empty_list), lambda a: F.array_contains(names, a)))).alias("pred_aspects"),
        F.when(err, empty_map).otherwise(F.coalesce("aspect_sentiments", empty_map)).alias("pred_map"),
        "aspect_detection_scores", "sentiment_probs", err.alias("is_error"))
    g = gold.select("feedback_id", "feedback", F.col("aspects").alias("gold_aspects"),
                    F.col("aspect_sentiments").alias("gold_map"), *keep)
    e = p.join(g, "feedback_id")
    default = F.lit(taxonomy.default_sentiment)

    def cell(a: Column, i: Column) -> Column:
        in_pred = F.array_contains("pred_aspects", a)
        return F.struct(
            a.alias("aspect"), i.alias("aspect_idx"),
            F.array_contains("gold_aspects", a).alias("in_gold"),
            F.try_element_at("gold_map", a).alias("true_sentiment"),
            in_pred.alias("in_pred"),
            F.when(in_pred, F.coalesce(F.try_element_at("pred_map", a), default)).alias("pred_sentiment"))

    return e.withColumn("cells", F.transform(names, cell))


def error_type(c: Column) -> Column:
    t, p = c["true_sentiment"], c["pred_sentiment"]
    return (F.when(c["in_gold"] & ~c["in_pred"], "false_negative_aspect")
            .when(~c["in_gold"] & c["in_pred"], "false_positive_aspect")
            .when(((t == "positive") & (p == "negative")) | ((t == "negative") & (p == "positive")), "sentiment_flip")
            .when((t == "neutral") | (p == "neutral"), "neutral_confusion")
            .otherwise("multi_aspect_partial"))


def _differs(c: Column) -> Column:
    return (c["in_gold"] != c["in_pred"]) | (c["in_gold"] & c["in_pred"] & ~c["true_sentiment"].eqNullSafe(c["pred_sentiment"]))


def with_errors(e: DataFrame) -> DataFrame:
    """Add `aspect_errors` (taxonomy order) and `error_category` per row."""
    errors = F.transform(F.filter("cells", _differs), lambda c: F.struct(
        c["aspect"].alias("aspect"),
        F.when(c["in_gold"], c["true_sentiment"]).alias("true_sentiment"),
        F.when(c["in_pred"], c["pred_sentiment"]).alias("predicted_sentiment"),
        error_type(c).alias("error_type")))
    e = e.withColumn("aspect_errors", errors)
    det = F.exists("aspect_errors", lambda x: x["error_type"].isin(*DETECTION_ERRORS))
    sent = F.exists("aspect_errors", lambda x: x["error_type"].isin(*SENTIMENT_ERRORS))
    category = (F.when(F.size("aspect_errors") == 0, F.lit(None).cast("string"))
                .when(F.size("gold_aspects") >= 3, "multi_aspect_challenge")
                .when(det & sent, "both_errors").when(det, "aspect_detection_error")
                .otherwise("sentiment_error"))
    return e.withColumn("error_category", category).withColumn("is_wrong", F.size("aspect_errors") > 0)


# ---------------------------------------------------------------- detection
def detection_per_aspect(e: DataFrame, taxonomy: Taxonomy = TELECOM, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """2x2 detection counts and precision, recall, F1 per model, checkpoint (or other `keys`) and aspect.

    One wide aggregation counts tp, fp and fn of every aspect, rows and exact
    set matches in a single pass; the result is unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.array_sort("gold_aspects") == F.array_sort("pred_aspects")).alias("exact")]
    for i in range(taxonomy.n_aspects):
        c = F.col("cells")[i]
        aggs += [F.count_if(c["in_gold"] & c["in_pred"]).alias(f"tp{i}"),
                 F.count_if(~c["in_gold"] & c["in_pred"]).alias(f"fp{i}"),
                 F.count_if(c["in_gold"] & ~c["in_pred"]).alias(f"fn{i}")]
    wide = e.groupBy(*keys).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(a).alias("aspect"), F.lit(i).alias("aspect_idx"),
                                 F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
                        for i, a in enumerate(taxonomy.aspects)])
    long = wide.select(*keys, "rows", "exact", F.inline(entries))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(
        *keys, "aspect", "aspect_idx", "rows", "exact", tp, fp, fn,
        (F.col("rows") - tp - fp - fn).alias("tn"),
        safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def detection_metrics(per_aspect: DataFrame, taxonomy: Taxonomy = TELECOM, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Hamming loss, micro and macro precision/recall/F1 and exact-set accuracy."""
    a = per_aspect.groupBy(*keys).agg(
        F.first("rows").alias("rows"), F.first("exact").alias("exact"),
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return a.select(
        *keys, F.col("rows").cast("long").alias("rows"),
        safe_ratio(fp + fn, F.col("rows") * taxonomy.n_aspects).alias("hamming_loss"),
        safe_ratio(tp, tp + fp).alias("micro_precision"), safe_ratio(tp, tp + fn).alias("micro_recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("micro_f1"),
        "macro_precision", "macro_recall", "macro_f1",
        safe_ratio(F.col("exact"), F.col("rows")).alias("exact_match"))


# ---------------------------------------------------------------- sentiment
def sentiment_confusion_counts(e: DataFrame, taxonomy: Taxonomy = TELECOM, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Counts per (model, checkpoint or other `keys`, mode, aspect, true, predicted sentiment).

    Mode 'gold' pairs gold mentions that were predicted; mode 'cascade' pairs
    every gold mention, a missed one predicted as the default sentiment.
    """
    default = F.lit(taxonomy.default_sentiment)
    m = e.select(*keys, F.explode(F.filter("cells", lambda c: c["in_gold"])).alias("c"))
    c = F.col("c")
    modes = F.filter(F.array(
        F.when(c["in_pred"], F.struct(F.lit("gold").alias("mode"), c["pred_sentiment"].alias("p"))),
        F.struct(F.lit("cascade").alias("mode"), F.coalesce(c["pred_sentiment"], default).alias("p"))),
        lambda x: x.isNotNull())
    pairs = m.select(*keys, c["aspect"].alias("aspect"), c["true_sentiment"].alias("t"),
                     F.explode(modes).alias("x"))
    return pairs.groupBy(*keys, F.col("x.mode").alias("mode"), "aspect", "t", F.col("x.p").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))


def _with_overall(conf: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    overall = conf.groupBy(*keys, "mode", "t", "p").agg(F.sum("n").alias("n")).withColumn("aspect", F.lit(OVERALL))
    return conf.unionByName(overall.select(conf.columns))


def _class_stats(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Per class: gold support st, predicted support sp and true positives tp."""
    rows = conf.select(*keys, F.explode(F.array(
        F.struct(F.col("t").alias("cls"), F.col("n").alias("st"), F.lit(0).cast("long").alias("sp"),
                 F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0).cast("long").alias("tp")),
        F.struct(F.col("p").alias("cls"), F.lit(0).cast("long").alias("st"), F.col("n").alias("sp"),
                 F.lit(0).cast("long").alias("tp")))).alias("x"))
    return rows.groupBy(*keys, F.col("x.cls").alias("cls")).agg(
        F.sum("x.st").alias("st"), F.sum("x.sp").alias("sp"), F.sum("x.tp").alias("tp"))


def sentiment_metrics(conf: DataFrame, by: tuple[str, ...] = KEYS) -> DataFrame:
    """Accuracy, macro-F1, weighted-F1 and n per aspect and pooled ('_overall')."""
    keys = [*by, "mode", "aspect"]
    s = _class_stats(_with_overall(conf, by), keys).where((F.col("st") + F.col("sp")) > 0)
    f1 = safe_ratio(2 * F.col("tp"), F.col("st") + F.col("sp"))
    a = s.groupBy(*keys).agg(
        F.sum("tp").alias("tp"), F.sum("st").alias("n"), F.avg(f1).alias("macro_f1"),
        F.sum(f1 * F.col("st")).alias("wf1"))
    return a.select(*keys, safe_ratio(F.col("tp"), F.col("n")).alias("accuracy"), "macro_f1",
                    safe_ratio(F.col("wf1"), F.col("n")).alias("weighted_f1"), F.col("n").cast("long").alias("n"))


def classification_report(conf: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages
    (mode gold, pooled over aspects, finished models only)."""
    c = conf.where(F.col("checkpoint").isNull() & (F.col("mode") == "gold"))
    s = _class_stats(c, ["model"])
    models = c.select("model").distinct()
    grid = explode_values(models, taxonomy.sentiments, "cls", "cls_idx")
    s = grid.join(s, ["model", "cls"], "left").na.fill(0, ["st", "sp", "tp"])
    per = s.select("model", F.col("cls").alias("label"), F.col("cls_idx").alias("o"),
                   safe_ratio(F.col("tp"), F.col("sp")).alias("precision"),
                   safe_ratio(F.col("tp"), F.col("st")).alias("recall"),
                   safe_ratio(2 * F.col("tp"), F.col("st") + F.col("sp")).alias("f1"),
                   F.col("st").cast("long").alias("support"))
    avg = per.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"), F.sum("support").alias("total"))
    macro = avg.select("model", F.lit("macro avg").alias("label"), F.lit(100).alias("o"),
                       F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                       F.col("total").cast("long").alias("support"))
    weighted = avg.select("model", F.lit("weighted avg").alias("label"), F.lit(101).alias("o"),
                          safe_ratio(F.col("wp"), F.col("total")).alias("precision"),
                          safe_ratio(F.col("wr"), F.col("total")).alias("recall"),
                          safe_ratio(F.col("wf"), F.col("total")).alias("f1"),
                          F.col("total").cast("long").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def sentiment_confusion(conf: DataFrame, mode: str = "gold", taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """All 3x3 cells per model (finished runs) and aspect, plus '_overall', with
    row shares of each true class."""
    c = _with_overall(conf.where(F.col("checkpoint").isNull() & (F.col("mode") == mode)))
    models = conf.where(F.col("checkpoint").isNull()).select("model").distinct()
    grid = models.select("model", F.posexplode(F.array(*[F.lit(a) for a in (*taxonomy.aspects, OVERALL)])).alias(
        "aspect_idx", "aspect"))
    grid = explode_values(grid, taxonomy.sentiments, "true_sentiment", "t_idx")
    grid = explode_values(grid, taxonomy.sentiments, "pred_sentiment", "p_idx")
    counts = c.groupBy("model", "aspect", F.col("t").alias("true_sentiment"), F.col("p").alias("pred_sentiment")).agg(
        F.sum("n").alias("n"))
    j = grid.join(counts, ["model", "aspect", "true_sentiment", "pred_sentiment"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("long"))
    row_total = F.sum("n").over(Window.partitionBy("model", "aspect", "true_sentiment"))
    return j.select("model", "aspect", "true_sentiment", "pred_sentiment", "n",
                    safe_ratio(F.col("n"), row_total).alias("share"), "aspect_idx", "t_idx", "p_idx")


def most_confused_aspects(confusion: DataFrame, top: int = 3) -> DataFrame:
    """Aspects ranked by the sum of off-diagonal shares, with their worst cell."""
    c = confusion.where(F.col("aspect") != OVERALL)
    off = F.col("t_idx") != F.col("p_idx")
    a = c.groupBy("model", "aspect", "aspect_idx").agg(
        F.sum("n").alias("pairs"),
        F.sum(F.when(off, F.col("share")).otherwise(0.0)).alias("score"),
        F.min_by(F.struct("true_sentiment", "pred_sentiment", "share"),
                 F.when(off, F.struct((-F.col("share")).alias("s"), "t_idx", "p_idx"))).alias("worst"))
    a = a.where(F.col("pairs") > 0)
    w = Window.partitionBy("model").orderBy(F.desc("score"), "aspect_idx")
    r = a.select("*", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= top)
    return r.select("model", "rank", "aspect", "score", F.col("worst.true_sentiment").alias("worst_true"),
                    F.col("worst.pred_sentiment").alias("worst_pred"), F.col("worst.share").alias("worst_share"))


# ---------------------------------------------------------------- errors
def aspect_errors(ee: DataFrame) -> DataFrame:
    """One row per disagreeing (model, id, aspect) of finished models."""
    x = ee.where(F.col("checkpoint").isNull()).select("model", "feedback_id", F.explode("aspect_errors").alias("x"))
    return x.select("model", "feedback_id", "x.aspect", "x.true_sentiment", "x.predicted_sentiment", "x.error_type")


def error_records(ee: DataFrame) -> DataFrame:
    """One nested record per wrongly predicted row of finished models."""
    return ee.where(F.col("checkpoint").isNull() & F.col("is_wrong")).select(
        "model", "feedback_id", "feedback", F.length("feedback").cast("int").alias("feedback_length"),
        F.col("gold_aspects").alias("true_aspects"), F.col("pred_aspects").alias("predicted_aspects"),
        "aspect_errors", "error_category", text.detect_noise("feedback").alias("noise_present"))


def error_summary(ee: DataFrame) -> DataFrame:
    """Error rate, error type and category counts, noisy errors and text lengths per model."""
    f = ee.where(F.col("checkpoint").isNull()).select(
        "model", "is_wrong", "error_category", "aspect_errors",
        F.length("feedback").alias("len"), text.detect_noise("feedback").alias("noisy"))
    overall = f.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_wrong").alias("records"),
        F.count_if(F.col("is_wrong") & F.col("noisy")).alias("noisy_records"),
        F.avg(F.when(F.col("is_wrong"), F.col("len"))).alias("mean_len_errors"), F.avg("len").alias("mean_len_all"))
    o = overall.select("model", F.lit("overall").alias("kind"), F.inline(F.array(
        F.struct(F.lit("error_rate").alias("item"), F.col("records").alias("n"),
                 safe_ratio(F.col("records"), F.col("rows")).alias("value")),
        F.struct(F.lit("noisy_errors").alias("item"), F.col("noisy_records").alias("n"),
                 safe_ratio(F.col("noisy_records"), F.col("records")).alias("value")),
        F.struct(F.lit("mean_len_errors").alias("item"), F.col("records").alias("n"),
                 F.col("mean_len_errors").cast("double").alias("value")),
        F.struct(F.lit("mean_len_all").alias("item"), F.col("rows").alias("n"),
                 F.col("mean_len_all").cast("double").alias("value")))))
    types = f.select("model", F.explode("aspect_errors.error_type").alias("item")).groupBy("model", "item").agg(
        F.count(F.lit(1)).alias("n"))
    types = types.select("model", F.lit("type").alias("kind"), "item", "n",
                         safe_ratio(F.col("n"), F.sum("n").over(Window.partitionBy("model"))).alias("value"))
    cats = f.where("is_wrong").groupBy("model", F.col("error_category").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    cats = cats.select("model", F.lit("category").alias("kind"), "item", "n",
                       safe_ratio(F.col("n"), F.sum("n").over(Window.partitionBy("model"))).alias("value"))
    return o.unionByName(types).unionByName(cats).withColumn("n", F.col("n").cast("long"))


def failing_aspects(ee: DataFrame, top: int = 5) -> DataFrame:
    """Aspects with the highest errors / max(gold mentions, 1) and their commonest error type."""
    cells = ee.where(F.col("checkpoint").isNull()).select("model", F.explode("cells").alias("c"))
    c = F.col("c")
    per = cells.groupBy("model", c["aspect"].alias("aspect"), c["aspect_idx"].alias("aspect_idx"),
                        F.when(_differs(c), error_type(c)).alias("etype")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(c["in_gold"]).alias("g"))
    a = per.groupBy("model", "aspect", "aspect_idx").agg(
        F.sum(F.when(F.col("etype").isNotNull(), F.col("n")).otherwise(0)).alias("errors"),
        F.sum("g").alias("gold"),
        F.min_by(F.col("etype"), F.when(F.col("etype").isNotNull(), F.struct((-F.col("n")).alias("n"), "etype"))).alias(
            "top_type"))
    a = a.withColumn("rate", F.col("errors") / F.greatest(F.col("gold"), F.lit(1)))
    w = Window.partitionBy("model").orderBy(F.desc("rate"), "aspect_idx")
    return a.select("model", F.row_number().over(w).cast("int").alias("rank"), "aspect",
                    F.col("errors").cast("long").alias("errors"), F.col("gold").cast("long").alias("gold"),
                    "rate", "top_type").where(F.col("rank") <= top)


def confused_aspect_pairs(ee: DataFrame, top: int = 5, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Directed true x predicted aspect confusion counted per row, then the most
    confused unordered pairs (each pair reports its larger direction)."""
    f = ee.where(F.col("checkpoint").isNull()).select(
        "model", "gold_aspects", F.array_except("gold_aspects", "pred_aspects").alias("missed"),
        F.array_except("pred_aspects", "gold_aspects").alias("spurious"))
    cells = F.flatten(F.transform("spurious", lambda p: F.transform("gold_aspects", lambda t: F.struct(
        t.alias("t"), p.alias("p"), (1 + F.array_contains("missed", t).cast("int")).alias("w")))))
    d = f.select("model", F.explode(cells).alias("x")).groupBy("model", F.col("x.t").alias("t"), F.col("x.p").alias("p")).agg(
        F.sum("x.w").alias("n"))
    ti, pi = taxonomy.aspect_index(F.col("t")), taxonomy.aspect_index(F.col("p"))
    d = d.select("model", F.when(ti < pi, F.col("t")).otherwise(F.col("p")).alias("aspect_a"),
                 F.when(ti < pi, F.col("p")).otherwise(F.col("t")).alias("aspect_b"),
                 F.least(ti, pi).alias("ia"), F.greatest(ti, pi).alias("ib"), "n")
    pairs = d.groupBy("model", "aspect_a", "aspect_b", "ia", "ib").agg(F.max("n").alias("n"))
    w = Window.partitionBy("model").orderBy(F.desc("n"), "ia", "ib")
    return pairs.select("model", F.row_number().over(w).cast("int").alias("rank"), "aspect_a", "aspect_b",
                        F.col("n").cast("long").alias("n")).where(F.col("rank") <= top)


PATTERNS = {
    "positive_as_negative": lambda t, p: (t == "positive") & (p == "negative"),
    "negative_as_neutral": lambda t, p: (t == "negative") & (p == "neutral"),
    "neutral_as_other": lambda t, p: (t == "neutral") & p.isin("positive", "negative"),
}


def _first_k(df: DataFrame, keys: list[str], order: list[str], k: int, value: Column) -> DataFrame:
    """The first k values per group in `order`.  `row_number() <= k` lets
    Spark keep only k rows per group and partition before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    r = df.select(*keys, *order, value.alias("_v"), F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= k)
    return r.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*order, "_v"))).alias("_items"))


def sentiment_error_patterns(ee: DataFrame, examples: int = 5, snippet_chars: int = 100) -> DataFrame:
    """Counts and the first example texts of typical sentiment mistakes."""
    x = ee.where(F.col("checkpoint").isNull()).select(
        "model", "feedback_id", "feedback", F.explode("cells").alias("c")).where(_differs(F.col("c")))
    t, p = F.col("c.true_sentiment"), F.col("c.pred_sentiment")
    pattern = F.lit(None).cast("string")
    for name, rule in reversed(list(PATTERNS.items())):
        pattern = F.when(F.col("c.in_gold") & F.col("c.in_pred") & rule(t, p), F.lit(name)).otherwise(pattern)
    x = x.select("model", "feedback_id", F.col("c.aspect_idx").alias("aspect_idx"), "feedback",
                 pattern.alias("pattern")).where(F.col("pattern").isNotNull())
    counts = x.groupBy("model", "pattern").agg(F.count(F.lit(1)).alias("n"))
    firsts = _first_k(x, ["model", "pattern"], ["feedback_id", "aspect_idx"], examples,
                      text.truncate_chars(F.col("feedback"), snippet_chars))
    models = ee.where(F.col("checkpoint").isNull()).select("model").distinct()
    grid = explode_values(models, list(PATTERNS), "pattern", "pattern_idx")
    return (grid.join(counts, ["model", "pattern"], "left").join(firsts, ["model", "pattern"], "left")
            .select("model", "pattern", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.transform("_items", lambda i: i["_v"]), F.array().cast("array<string>")).alias(
                        "examples")))


def error_by_aspect_count(ee: DataFrame) -> DataFrame:
    """Row error rate by number of gold aspects (0, 1, 2, 3+)."""
    k = F.size("gold_aspects")
    group = F.when(k >= 3, F.lit("3+")).otherwise(k.cast("string"))
    a = ee.where(F.col("checkpoint").isNull()).groupBy("model", group.alias("aspect_group")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_wrong").alias("wrong"))
    return a.select("model", "aspect_group", "rows", "wrong", safe_ratio(F.col("wrong"), F.col("rows")).alias("rate"))


def noise_impact(ee: DataFrame) -> DataFrame:
    """Error rates of noisy and clean texts and their gap in points."""
    noisy = text.detect_noise("feedback")
    a = ee.where(F.col("checkpoint").isNull()).groupBy("model").agg(
        F.count_if(noisy).alias("noisy_rows"), F.count_if(noisy & F.col("is_wrong")).alias("nw"),
        F.count_if(~noisy).alias("clean_rows"), F.count_if(~noisy & F.col("is_wrong")).alias("cw"))
    nr, cr = safe_ratio(F.col("nw"), F.col("noisy_rows")), safe_ratio(F.col("cw"), F.col("clean_rows"))
    return a.select("model", "noisy_rows", nr.alias("noisy_rate"), "clean_rows", cr.alias("clean_rate"),
                    (F.lit(100.0) * (nr - cr)).alias("gap_points"))


def error_examples(ee: DataFrame, confused: DataFrame, per_aspect: int = 3, short_words: int = 10) -> DataFrame:
    """Example wrong texts, ordered by feedback_id: the first ids with a sentiment
    error on each most-confused aspect, and the first flip, neutral confusion
    and short error."""
    f = ee.where(F.col("checkpoint").isNull())
    x = f.select("model", "feedback_id", "feedback", F.explode("aspect_errors").alias("x"))
    sent_err = x.where(F.col("x.error_type").isin(*SENTIMENT_ERRORS)).select(
        "model", F.col("x.aspect").alias("aspect"), "feedback_id", "feedback")
    slots = confused.select("model", "aspect", F.concat(F.lit("aspect:"), F.col("aspect")).alias("slot"))
    by_aspect = _first_k(sent_err.join(F.broadcast(slots), ["model", "aspect"]), ["model", "slot"], ["feedback_id"],
                         per_aspect, F.col("feedback"))
    flip = x.where(F.col("x.error_type") == "sentiment_flip").select(
        "model", F.lit("first_flip").alias("slot"), "feedback_id", "feedback")
    neutral = x.where(F.col("x.error_type") == "neutral_confusion").select(
        "model", F.lit("first_neutral").alias("slot"), "feedback_id", "feedback")
    short = f.where(F.col("is_wrong") & (text.word_count("feedback") < short_words)).select(
        "model", F.lit("first_short").alias("slot"), "feedback_id", "feedback")
    firsts = _first_k(flip.unionByName(neutral).unionByName(short), ["model", "slot"], ["feedback_id"], 1,
                      F.col("feedback"))
    models = f.select("model").distinct()
    fixed = explode_values(models, ["first_flip", "first_neutral", "first_short"], "slot")
    grid = slots.select("model", "slot").unionByName(fixed)
    found = by_aspect.unionByName(firsts)
    j = grid.join(found, ["model", "slot"], "left")
    empty_ids = F.array().cast("array<bigint>")
    empty_txt = F.array().cast("array<string>")
    return j.select("model", "slot",
                    F.coalesce(F.transform("_items", lambda i: i["feedback_id"]), empty_ids).alias("ids"),
                    F.coalesce(F.transform("_items", lambda i: i["_v"]), empty_txt).alias("texts"))


# ---------------------------------------------------------------- losses
def _clip(p: Column, eps: float = 1e-7) -> Column:
    return F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(eps)), F.lit(1.0 - eps))


def validation_loss(e: DataFrame, pos_weights: DataFrame, class_weights: DataFrame,
                    taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Weighted detection and sentiment cross-entropy per model and checkpoint.

    Detection: mean over rows and aspects of -(w y ln p + (1 - y) ln(1 - p)),
    with the positive weights of each aspect.  Sentiment: over gold mentions
    that were predicted, sum of -c ln p over sum of c with the class weights.
    Per-row terms are summed per aspect first, so the weights join only the
    small aggregated table.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, a in enumerate(taxonomy.aspects):
        c = F.col("cells")[i]
        p = _clip(F.try_element_at("aspect_detection_scores", F.lit(a)))
        aggs += [F.sum(F.when(c["in_gold"], -F.log(p)).otherwise(0.0)).alias(f"s1_{i}"),
                 F.sum(F.when(~c["in_gold"], -F.log(1 - p)).otherwise(0.0)).alias(f"s0_{i}")]
    wide = e.groupBy(*KEYS).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("aspect_idx"), F.col(f"s1_{i}").alias("s1"),
                                 F.col(f"s0_{i}").alias("s0")) for i in range(taxonomy.n_aspects)])
    det = wide.select(*KEYS, "rows", F.inline(entries)).join(
        F.broadcast(pos_weights.select("aspect_idx", "pos_weight")), "aspect_idx", "left")
    det = det.groupBy(*KEYS).agg(
        (F.sum(F.coalesce("pos_weight", F.lit(1.0)) * F.col("s1") + F.col("s0")) /
         (F.first("rows") * taxonomy.n_aspects)).alias("detection_loss"))

    pairs = e.select(*KEYS, "sentiment_probs", F.explode(
        F.filter("cells", lambda c: c["in_gold"] & c["in_pred"])).alias("c"))
    idx = taxonomy.sentiment_index(F.col("c.true_sentiment"))
    prob = F.try_element_at(F.try_element_at("sentiment_probs", F.col("c.aspect")), idx + 1)
    sent = pairs.groupBy(*KEYS, F.col("c.aspect").alias("aspect"), F.col("c.true_sentiment").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(-F.log(_clip(prob))).alias("nll"))
    sent = sent.join(F.broadcast(class_weights.select("aspect", "sentiment", "weight")), ["aspect", "sentiment"], "left")
    sent = sent.groupBy(*KEYS).agg(
        F.try_divide(F.sum(F.col("weight") * F.col("nll")), F.sum(F.col("weight") * F.col("n"))).alias("sentiment_loss"))
    return det.join(sent, [det["model"] == sent["model"], det["checkpoint"].eqNullSafe(sent["checkpoint"])],
                    "left").select(det["model"], det["checkpoint"], "detection_loss", "sentiment_loss")


def select_checkpoint(metrics: DataFrame, patience: int = 3) -> DataFrame:
    """Epoch with the best validation macro-F1, read in order with early stopping."""
    m = metrics.where(F.col("checkpoint").isNotNull()).select("model", "checkpoint", "macro_f1")
    w = Window.partitionBy("model").orderBy("checkpoint")
    before = F.max("macro_f1").over(w.rowsBetween(Window.unboundedPreceding, -1))
    m = m.withColumn("improved", before.isNull() | (F.col("macro_f1") > before))
    m = m.withColumn("_rn", F.row_number().over(w))
    m = m.withColumn("_last", F.max(F.when(F.col("improved"), F.col("_rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    m = m.withColumn("_streak", F.col("_rn") - F.col("_last"))
    m = m.withColumn("_stop_before", F.coalesce(F.max("_streak").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
    read = m.where(F.col("_stop_before") < patience)
    best = F.max(F.when(F.col("improved"), F.col("_rn"))).over(Window.partitionBy("model"))
    return read.select("model", "checkpoint", "macro_f1", "improved", (F.col("_rn") == best).alias("selected"))
