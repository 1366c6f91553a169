"""Text normalisation jobs over labelled feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.functions import lexicon, text
from aspectra.operators import normalize
from aspectra.plans import inputs
from aspectra.sources.labelled import UNICODE_SPACE_SQL
from aspectra.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feedback_labelled row, one per feedback_id."""
    return inputs.labelled(spark, data_dir).select("feedback_id", "feedback").dropDuplicates(["feedback_id"])


def lemma_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_entries")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _texts(spark, data_dir).select("feedback_id", text.clean_text("feedback").alias("clean"))


def tokenize_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.tokens_pipeline(_texts(spark, data_dir)).select("feedback_id", "tokens")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.tokens_pipeline(_texts(spark, data_dir)).select("feedback_id", F.col("kept").alias("tokens"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    t = normalize.tokens_pipeline(_texts(spark, data_dir)).select("feedback_id", "kept")
    out = normalize.lemmatize(t, normalize.lemma_lookup(lemma_entries(spark, data_dir)))
    return out.select("feedback_id", F.col("lemmas").alias("tokens"))


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    out = normalize.preprocess(_texts(spark, data_dir), lemma_entries(spark, data_dir))
    return out.select("feedback_id", F.col("lemmas").alias("tokens"), "processed_text")


def preprocess_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.trace(_texts(spark, data_dir), lemma_entries(spark, data_dir))


def detect_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return _texts(spark, data_dir).select("feedback_id", text.detect_noise("feedback").alias("noisy"))


# Reference SQL (DuckDB dialect) over feedback_labelled for the row-wise text
# rules; tests compare the jobs with it.
NOISE_WORDS_SQL = "plz|ur|u|v|tbh|ngl|asap|omg|cant|wont|isnt|intrenet|custmer|prblm|reacharg|amazng|frustrting"

DETECT_NOISE_SQL = f"""
select feedback_id,
       coalesce(regexp_matches(lower(feedback), '(^|[^\\p{{L}}\\p{{N}}_])({NOISE_WORDS_SQL})($|[^\\p{{L}}\\p{{N}}_])'),
                false) as noisy
from feedback_labelled qualify row_number() over (partition by feedback_id) = 1
"""

CLEAN_TEXT_SQL = f"""
select feedback_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           lower(coalesce(feedback, '')),
           'https?://[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+|www\\.[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+', '', 'g'),
           '<[^>]+>', '', 'g'),
           '[^a-z0-9''\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]', '', 'g'),
           '{UNICODE_SPACE_SQL}+', ' ', 'g'),
           '^{UNICODE_SPACE_SQL}+|{UNICODE_SPACE_SQL}+$', '', 'g') as clean
from feedback_labelled qualify row_number() over (partition by feedback_id) = 1
"""


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


_EXPANSIONS_SQL = "map {" + ", ".join(
    f"'{k}': {_sql_list(v.split())}" for k, v in lexicon.ABBREVIATIONS.items()
    if k not in lexicon.DOMAIN_TERMS) + "}"
_STOP_SQL = _sql_list(sorted(set(lexicon.ENGLISH_STOPWORDS) - set(lexicon.KEEP_WORDS) - set(lexicon.DOMAIN_TERMS)))
_PROTECTED_SQL = _sql_list(lexicon.DOMAIN_TERMS)

TOKENIZE_EXPAND_SQL = f"""
with c as ({CLEAN_TEXT_SQL}),
w as (select feedback_id, case when clean = '' then []::varchar[] else string_split(clean, ' ') end as words from c),
s as (select feedback_id, flatten(list_transform(words, lambda t:
          case when t = 'cannot' then ['can', 'not'] when t = 'gonna' then ['gon', 'na']
               when t = 'wanna' then ['wan', 'na']
               when length(t) > 3 and suffix(t, 'n''t') then [left(t, length(t) - 3), 'n''t']
               when length(t) > 3 and (suffix(t, '''re') or suffix(t, '''ve') or suffix(t, '''ll'))
                    then [left(t, length(t) - 3), right(t, 3)]
               when length(t) > 2 and (suffix(t, '''s') or suffix(t, '''m') or suffix(t, '''d'))
                    then [left(t, length(t) - 2), right(t, 2)]
               else [t] end)) as parts from w)
select feedback_id, flatten(list_transform(parts, lambda t: coalesce({_EXPANSIONS_SQL}[t], [t]))) as tokens from s
"""

REMOVE_STOPWORDS_SQL = f"""
select feedback_id, list_filter(tokens, lambda t: not list_contains({_STOP_SQL}, t)) as tokens
from ({TOKENIZE_EXPAND_SQL})
"""

LEMMA_CHOICE_SQL = """
select word, arg_min(lemma, list_position(['n', 'v', 'a', 'r'], pos)) as lemma
from lemma_entries where pos in ('n', 'v', 'a', 'r') group by word
"""

LEMMATIZE_SQL = f"""
with k as ({REMOVE_STOPWORDS_SQL}),
u as (select feedback_id, unnest(tokens) as token, generate_subscripts(tokens, 1) as i from k),
l as (select u.feedback_id, u.i,
             case when list_contains({_PROTECTED_SQL}, u.token) then u.token else coalesce(c.lemma, u.token) end as lemma
      from u left join ({LEMMA_CHOICE_SQL}) c on c.word = u.token)
select k.feedback_id, coalesce((select list(lemma order by i) from l where l.feedback_id = k.feedback_id),
                                []::varchar[]) as tokens
from k
"""

PREPROCESS_CORPUS_SQL = f"""
select feedback_id, tokens, array_to_string(tokens, ' ') as processed_text from ({LEMMATIZE_SQL})
"""
