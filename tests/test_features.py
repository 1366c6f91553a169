"""TF-IDF laws, WordPiece encoding against a brute-force reference, the
result-file round trip and failure isolation."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from aspectra.operators import encoding, tfidf
from aspectra.sources import results

DOCS = [(1, "slow internet slow speed"), (2, "slow internet today"), (3, "billing issue billing"),
        (4, ""), (5, None), (6, "internet speed issue")]


def docs(spark):
    return spark.createDataFrame(DOCS, "feedback_id long, processed_text string")


def brute_vocabulary(min_df=2, cap=10_000):
    df, total = {}, {}
    for _, t in DOCS:
        tok = [w for w in (t or "").split() if len(w) >= 2]
        terms = tok + [f"{a} {b}" for a, b in zip(tok, tok[1:])]
        for term in terms:
            total[term] = total.get(term, 0) + 1
        for term in set(terms):
            df[term] = df.get(term, 0) + 1
    kept = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-total[t], t))[:cap]
    n = len(DOCS)
    return {t: (df[t], total[t], math.log((1 + n) / (1 + df[t])) + 1) for t in kept}


def test_vocabulary_matches_brute_force(spark):
    counts = tfidf.term_counts(docs(spark))
    got = {r["term"]: (r["df"], r["total"], r["idf"]) for r in tfidf.fit_vocabulary(counts, len(DOCS)).collect()}
    want = brute_vocabulary()
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][:2] == want[t][:2] and got[t][2] == pytest.approx(want[t][2])


def test_vocabulary_cap_breaks_ties_by_term(spark):
    counts = tfidf.term_counts(docs(spark))
    got = [r["term"] for r in tfidf.fit_vocabulary(counts, len(DOCS), max_features=2).collect()]
    assert sorted(got) == sorted(list(brute_vocabulary(cap=2)))


def test_transform_rows_have_unit_norm(spark):
    counts = tfidf.term_counts(docs(spark))
    w = tfidf.transform(counts, tfidf.fit_vocabulary(counts, len(DOCS)))
    norms = w.groupBy("feedback_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert norms and all(r["n"] == pytest.approx(1.0) for r in norms)
    assert w.where(F.col("weight") <= 0).count() == 0
    assert w.repartition(3).groupBy().sum("weight").first()[0] == pytest.approx(w.groupBy().sum("weight").first()[0])


VOCAB = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "[MASK]": 4, "net": 10, "##work": 11, "work": 12,
         "!": 13, "5": 14, "##g": 15, "is": 16, "down": 17, "##s": 18}


def brute_pieces(word):
    """Greedy longest-first, written as a search over all split points."""
    out, start = [], 0
    while start < len(word):
        for end in range(len(word), start, -1):
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in VOCAB:
                out.append(VOCAB[piece])
                start = end
                break
        else:
            return [VOCAB["[UNK]"]]
    return out


def test_wordpiece_matches_brute_force(spark):
    texts = ["Network is DOWN!", "5G works", "networks!!", "zzz net", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    got = {r["id"]: (r["input_ids"], r["attention_mask"]) for r in encoding.encode(df, "t", VOCAB, 8).collect()}
    splits = {0: ["network", "is", "down", "!"], 1: ["5g", "works"], 2: ["networks", "!", "!"], 3: ["zzz", "net"],
              4: [], 5: []}
    for i, words in splits.items():
        pieces = list(itertools.chain.from_iterable(brute_pieces(w) for w in words))[:6]
        ids = [2] + pieces + [3]
        want = ids + [0] * (8 - len(ids))
        assert got[i][0] == want
        assert got[i][1] == [1] * len(ids) + [0] * (8 - len(ids))


def test_export_round_trip_keeps_quotes_and_line_breaks(spark, scratch):
    # Made-up prediction rows with awkward text for the test.
    pred = spark.createDataFrame(
        [(1, ["billing", "roaming"], {"billing": "negative", "roaming": "neutral"}, {"billing": 0.91, "roaming": 0.5},
          "negative", 3.5),
         (2, [], {}, {}, "neutral", 1.0), (3, [], {}, {}, "neutral", 2.0)],
        "feedback_id long, detected_aspects array<string>, aspect_sentiments map<string,string>, "
        "confidence_scores map<string,double>, overall_sentiment string, inference_time_ms double")
    texts = spark.createDataFrame([(1, 'He said "no", then\r\nleft, 100%'), (2, None), (3, "  padded\ttext  ")],
                                  "feedback_id long, feedback string")
    path = os.path.join(scratch, "out.csv")
    results.write_csv(results.flatten(pred, texts), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = {r["feedback_id"]: r for r in results.read_csv(spark, path).collect()}
    assert back[1]["feedback"] == 'He said "no", then\r\nleft, 100%'
    assert back[1]["detected_aspects"] == "billing, roaming"
    assert back[1]["aspect_sentiments"] == '{"billing":"negative","roaming":"neutral"}'
    assert back[2]["aspect_count"] == 0
    assert back[3]["feedback"] == "  padded\ttext  "
    assert back[2]["detected_aspects"] == "" and back[2]["feedback"] is None
    parsed = {r["feedback_id"]: r for r in results.parse(results.read_csv(spark, path)).collect()}
    assert parsed[1]["detected_aspects"] == ["billing", "roaming"]
    assert parsed[1]["confidence_scores"] == {"billing": 0.91, "roaming": 0.5}
    assert parsed[2]["detected_aspects"] == []


def test_parse_skips_malformed_json(spark):
    flat = spark.createDataFrame([(1, " a ,, b ", "{'a': 'x'}", '{"a": 0.5'), (2, None, None, "[]")],
                                 "feedback_id long, detected_aspects string, aspect_sentiments string, "
                                 "confidence_scores string")
    got = {r["feedback_id"]: r for r in results.parse(flat).collect()}
    assert got[1]["detected_aspects"] == ["a", "b"]
    assert got[1]["aspect_sentiments"] is None and got[1]["confidence_scores"] is None
    assert got[2]["detected_aspects"] == [] and got[2]["confidence_scores"] is None
