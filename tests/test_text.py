"""Text rules: cleaning, tokenising, stopwords, lemmas and noise flags."""

import pytest
from pyspark.sql import functions as F

from aspectra.functions import text
from aspectra.operators import normalize


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_clean_text_rules(spark):
    assert one(spark, text.clean_text, "Slow/BAD <b>5G</b> https://x.example/a !!") == "slowbad 5g"
    assert one(spark, text.clean_text, None) == ""
    # no-break and ideographic spaces are whitespace; full-width letters vanish
    assert one(spark, text.clean_text, "good 　signal\r\n\tNOW ＡＢ") == "good signal now"
    assert one(spark, text.clean_text, "visit www.example.com now") == "visit now"
    assert one(spark, text.clean_text, "café don't") == "caf don't"


def test_clean_text_is_idempotent(spark):
    samples = ["Hello,   World!!", "<p>A&amp;B</p> http://a.b/c", "ＦＵＬＬ width", "x y"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    once = df.select(text.clean_text("t").alias("c"))
    twice = once.select(text.clean_text("c").alias("c2"), "c")
    assert all(r["c"] == r["c2"] for r in twice.collect())


def test_tokenize_expand(spark):
    tok = lambda c: text.tokenize_expand(text.clean_text(c))
    assert one(spark, tok, "plz fix ur sim asap") == ["please", "fix", "your", "sim", "as", "soon", "as", "possible"]
    assert one(spark, tok, "I don't know, it's gonna fail") == [
        "i", "do", "n't", "know", "it", "'s", "gon", "na", "fail"]
    assert one(spark, tok, "cant cannot") == ["cannot", "can", "not"]
    assert one(spark, tok, "") == []


def test_remove_stopwords_keeps_negations_and_repeats(spark):
    f = lambda c: text.remove_stopwords(text.tokenize_expand(text.clean_text(c)))
    assert one(spark, f, "The network is not very good but the the wifi is") == [
        "network", "not", "very", "good", "but", "wifi"]
    # cannot survives: it is not on the standard list
    assert one(spark, f, "I cant call") == ["cannot", "call"]


# The lemma table goes to every executor, or is joined when it has more words than allowed.
@pytest.mark.parametrize("max_words", [100, 0])
def test_lemmatize_priority_and_protected_terms(spark, max_words):
    entries = spark.createDataFrame(
        [("calls", "v", "call-v"), ("calls", "n", "call"), ("better", "a", "good"), ("recharge", "n", "recharg"),
         ("better", "a", "good")], "word string, pos string, lemma string")
    lookup = normalize.lemma_lookup(entries)
    df = spark.createDataFrame([(1, ["calls", "better", "recharge", "other"]), (2, [])],
                               "feedback_id long, kept array<string>")
    out = {r["feedback_id"]: r["lemmas"] for r in normalize.lemmatize(df, lookup, max_words=max_words).collect()}
    assert out[1] == ["call", "good", "recharge", "other"]
    assert out[2] == []


@pytest.mark.parametrize("max_words", [100, 0])
def test_lemmatize_keeps_null_and_empty_lists(spark, max_words):
    entries = spark.createDataFrame([("drops", "n", "drop"), ("went", "v", "go")], "word string, pos string, lemma string")
    df = spark.createDataFrame([(1, ["went", "drops", "went"]), (2, None), (3, []), (4, ["went", None, "x"])],
                               "feedback_id long, kept array<string>")
    for lookup, first in ((entries, ["go", "drop", "go"]), (entries.limit(0), ["went", "drops", "went"])):
        out = {r["feedback_id"]: r["lemmas"] for r in normalize.lemmatize(df, normalize.lemma_lookup(lookup), max_words=max_words).collect()}
        assert out[1] == first and out[2] is None and out[3] == [] and out[4][1:] == [None, "x"]


def test_detect_noise_whole_words(spark):
    assert one(spark, text.detect_noise, "Plz help") is True
    assert one(spark, text.detect_noise, "you are great") is False
    assert one(spark, text.detect_noise, "u_r") is False
    assert one(spark, text.detect_noise, "éu") is False
    assert one(spark, text.detect_noise, None) is False


def test_word_count_unicode_whitespace(spark):
    assert one(spark, text.word_count, "a b　c  d") == 4
    assert one(spark, text.word_count, None) == 0
