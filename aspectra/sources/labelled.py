"""Labelled feedback: decoding, the gold-row rule and the mention table.

Labelled feedback arrives with its two label columns as JSON text (as in a
CSV export) or already nested.  `gold_rows` applies the cleaning rule every
labelled-data job shares:

* one row per `feedback_id` (repeats of an id are copies);
* text not null, not the literal 'nan' and not blank;
* `aspects` a non-empty JSON list and `aspect_sentiments` a non-empty JSON
  object (strict JSON: single quotes and truncated text are malformed).

Its gold mentions are the distinct list entries that exactly name a taxonomy
aspect, in list order; each mention's sentiment is its value in
`aspect_sentiments` when that is exactly one of the taxonomy sentiments, else
the default (neutral).  The long mention table `explode_mentions` is the
central fact table of the profiling, splitting and evaluation jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.functions import jsondecode, text
from aspectra.sources.jsonarray import read_array_records
from aspectra.taxonomy import TELECOM, Taxonomy

# Cell values that spreadsheets and data frames write for a missing value.
NULL_MARKERS = ("", "nan", "NaN", "NA", "N/A", "n/a", "NULL", "null", "None", "<NA>")

LABELLED_CSV_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("aspects", T.StringType()),
    T.StructField("aspect_sentiments", T.StringType()),
    T.StructField("source_channel", T.StringType()),
])


def _is_nested(df: DataFrame, name: str) -> bool:
    return not isinstance(df.schema[name].dataType, T.StringType)


def decoded_labels(df: DataFrame) -> DataFrame:
    """Add `_aspect_list` (array<string>) and `_sentiment_entries`
    (array<struct<key,value>>) decoded from the label columns; null when a
    column is null or malformed."""
    if _is_nested(df, "aspects"):
        aspect_list = F.col("aspects").cast("array<string>")
    else:
        aspect_list = jsondecode.json_list("aspects")
    if _is_nested(df, "aspect_sentiments"):
        entries = F.map_entries(F.col("aspect_sentiments").cast("map<string,string>"))
    else:
        entries = jsondecode.json_object_entries("aspect_sentiments")
    return df.withColumn("_aspect_list", aspect_list).withColumn("_sentiment_entries", entries)


def feedback_is_valid(c: Column) -> Column:
    return c.isNotNull() & (c != "nan") & ~text.is_blank(c)


def labels_are_valid() -> Column:
    return (F.coalesce(F.size("_aspect_list"), F.lit(0)) > 0) & (
        F.coalesce(F.size("_sentiment_entries"), F.lit(0)) > 0)


def gold_mention_columns(taxonomy: Taxonomy = TELECOM) -> dict[str, Column]:
    """Gold aspects and their sentiments from the decoded label columns."""
    names = taxonomy.aspects_col()
    sentiments = taxonomy.sentiments_col()
    aspects = F.array_distinct(F.filter(F.col("_aspect_list"), lambda x: F.array_contains(names, x)))

    def sentiment_of(a: Column) -> Column:
        last = F.try_element_at(F.filter(F.col("_sentiment_entries"), lambda e: e["key"] == a), F.lit(-1))
        value = last["value"]
        return F.when(F.array_contains(sentiments, value), value).otherwise(F.lit(taxonomy.default_sentiment))

    return {"aspects": aspects, "sentiments": F.transform(aspects, sentiment_of)}


def gold_rows(labelled: DataFrame, taxonomy: Taxonomy = TELECOM) -> DataFrame:
    """Clean labelled rows, one per feedback_id.

    Columns: feedback_id, feedback, word_count, aspects array<string> (gold mentions
    in list order), sentiments array<string> (aligned with aspects),
    aspect_sentiments map<string,string>, source_channel.  All are derived before
    repeats are removed, so a job that reads only counts or labels never shuffles
    the texts.  The result is hash-partitioned by feedback_id, which later per-id
    steps reuse without another shuffle.
    """
    decoded = decoded_labels(labelled).where(feedback_is_valid(F.col("feedback")) & labels_are_valid())
    cols = gold_mention_columns(taxonomy)
    return (decoded
            .withColumn("_gold_aspects", cols["aspects"])
            .withColumn("_gold_sentiments", cols["sentiments"])
            .select(
                "feedback_id", "feedback", text.word_count("feedback").alias("word_count"),
                F.col("_gold_aspects").alias("aspects"),
                F.col("_gold_sentiments").alias("sentiments"),
                F.map_from_arrays("_gold_aspects", "_gold_sentiments").alias("aspect_sentiments"),
                "source_channel")
            .dropDuplicates(["feedback_id"]))


def explode_mentions(gold: DataFrame, taxonomy: Taxonomy = TELECOM, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per gold mention: feedback_id, pos, aspect, aspect_idx, sentiment."""
    z = gold.select("feedback_id", *keep, F.posexplode(F.arrays_zip("aspects", "sentiments")).alias("pos", "m"))
    return z.select(
        "feedback_id", *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("m.aspects").alias("aspect"),
        taxonomy.aspect_index(F.col("m.aspects")).alias("aspect_idx"),
        F.col("m.sentiments").alias("sentiment"))


def read_labelled_csv(spark: SparkSession, path: str, null_values: tuple[str, ...] = ()) -> DataFrame:
    """Read a labelled CSV export (label columns as JSON text).

    Quoted fields may hold commas, quotes and line breaks.  `null_values`
    lists cell values to read as null for the text and channel columns.
    """
    df = (spark.read.schema(LABELLED_CSV_SCHEMA)
          .option("header", True).option("multiLine", True)
          # Only unquoted empty fields are null; a quoted "" stays an empty string.
          .option("nullValue", "\u0000")
          .option("escape", '"').option("encoding", "UTF-8")
          .csv(path))
    for name in ("feedback", "source_channel"):
        if null_values:
            df = df.withColumn(name, F.when(~F.col(name).isin(*null_values), F.col(name)))
    return df


def read_labelled_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read labelled records from JSON (one array document or JSON Lines).

    Label fields may be nested JSON or JSON text; both come back as JSON text
    so that one decoding rule applies.  A record without feedback_id may call it id.
    """
    schema = T.StructType([*LABELLED_CSV_SCHEMA.fields, T.StructField("id", T.LongType())])
    raw = spark.read.schema(schema).option("multiLine", multi_line).option("encoding", "UTF-8").json(path)
    return raw.withColumn("feedback_id", F.coalesce("feedback_id", "id")).drop("id")


def read_labelled_array(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON array per file, in any layout.

    The result is that of `read_labelled_json`, but a large file is split among tasks.
    """
    schema = T.StructType([*LABELLED_CSV_SCHEMA.fields, T.StructField("id", T.LongType())])
    raw = read_array_records(spark, path).select(F.from_json("record", schema).alias("r")).select("r.*")
    return raw.withColumn("feedback_id", F.coalesce("feedback_id", "id")).drop("id")


def decoded_records(labelled: DataFrame) -> DataFrame:
    """Every labelled row with `aspects` as a list and `aspect_sentiments` as a map; null where not strictly valid."""
    return labelled.withColumns({"aspects": jsondecode.json_list("aspects"), "aspect_sentiments": jsondecode.json_object("aspect_sentiments")})


def write_labelled_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write labelled rows as CSV with the nested label columns as JSON text."""
    out = df
    for name in ("aspects", "aspect_sentiments"):
        if name in df.columns and _is_nested(df, name):
            out = out.withColumn(name, F.to_json(F.col(name)))
    # CSV writers trim values by default; text keeps its padding here.
    writer = (out.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


# Reference SQL (DuckDB dialect) for the gold-row rule over feedback_labelled:
# one row per feedback_id with usable text and non-empty strict-JSON labels,
# and the gold mentions (first occurrences of taxonomy aspects, in list order)
# with their sentiments.  Tests and the profile jobs' reference SQL build on it.
UNICODE_SPACE_SQL = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
NON_SPACE_RUN_SQL = r"[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+"

TAXONOMY_LIST_SQL = ("['network_coverage', 'internet_speed', 'call_quality', 'customer_support', 'billing', "
                     "'recharge_plans', 'data_balance', 'roaming', 'sim_activation', 'mobile_app_experience', "
                     "'ott_bundle_services', 'pricing', 'value_for_money', 'data_validity', '5g_experience']")

GOLD_ROWS_SQL = f"""
select feedback_id, feedback, source_channel, gold as aspects,
       list_transform(gold, lambda a: case when sentiment_map[a] in ('positive', 'negative', 'neutral')
                                           then sentiment_map[a] else 'neutral' end) as sentiments
from (
    select *, list_filter(aspect_list, lambda x, i: list_contains({TAXONOMY_LIST_SQL}, x)
                                                    and list_position(aspect_list, x) = i) as gold
    from (
        select feedback_id, feedback, source_channel,
               case when json_valid(aspects) and json_type(aspects) = 'ARRAY'
                    then json_extract_string(aspects, '$[*]') end as aspect_list,
               case when json_valid(aspect_sentiments) and json_type(aspect_sentiments) = 'OBJECT'
                    then aspect_sentiments::json::map(varchar, varchar) end as sentiment_map
        from feedback_labelled
        qualify row_number() over (partition by feedback_id) = 1
    )
    where feedback is not null and feedback <> 'nan'
      and regexp_replace(feedback, '{UNICODE_SPACE_SQL}+', '', 'g') <> ''
      and len(aspect_list) > 0 and cardinality(sentiment_map) > 0
)
"""

GOLD_MENTIONS_SQL = f"""
select feedback_id, pos, aspect, (list_position({TAXONOMY_LIST_SQL}, aspect) - 1)::int as aspect_idx,
       sentiments[pos + 1] as sentiment
from (select feedback_id, sentiments, unnest(aspects) as aspect,
             (generate_subscripts(aspects, 1) - 1)::int as pos from ({GOLD_ROWS_SQL}))
"""
