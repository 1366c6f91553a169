"""Labelled feedback sources: strict JSON decoding, the gold-row rule and
lossless CSV / JSON round trips."""

import json
import os

from pyspark.sql import functions as F

from aspectra.sources import labelled

# Made-up labelled rows for the test, dirty in the ways exports are.
ROWS = [
    (1, 'Network "drops"\r\nevery day, plz fix', '["network_coverage", "call_quality"]',
     '{"network_coverage": "negative", "call_quality": "Negative"}', "app_review"),
    (1, 'Network "drops"\r\nevery day, plz fix', '["network_coverage", "call_quality"]',
     '{"network_coverage": "negative", "call_quality": "Negative"}', "app_review"),
    (2, "nan", '["billing"]', '{"billing": "positive"}', "survey"),
    (3, "  ", '["billing"]', '{"billing": "positive"}', "survey"),
    (4, "bill ok", "['billing']", '{"billing": "positive"}', "survey"),
    (5, "bill ok", '["billing"', '{"billing": "positive"}', None),
    (6, "bill ok", '"billing"', '{"billing": "positive"}', "twitter"),
    (7, "wifi bad", '["wifi_quality", "Billing", "roaming", "roaming"]', '{"roaming": "mixed"}', "email"),
    (8, "ok", "[]", '{"billing": "positive"}', "survey"),
    (9, "ok", '["pricing"]', "{}", "survey"),
    (10, None, '["pricing"]', '{"pricing": "neutral"}', "survey"),
    (11, "  spaced out  ", '["pricing"]', '{"pricing": "neutral"}', " survey "),
]


def frame(spark):
    return spark.createDataFrame(ROWS, labelled.LABELLED_CSV_SCHEMA)


def test_gold_rows_rule(spark):
    gold = {r["feedback_id"]: r for r in labelled.gold_rows(frame(spark)).collect()}
    assert sorted(gold) == [1, 7, 11]
    assert gold[1]["aspects"] == ["network_coverage", "call_quality"]
    assert gold[1]["sentiments"] == ["negative", "neutral"]
    # Unknown names are ignored and repeats count once.
    assert gold[7]["aspects"] == ["roaming"] and gold[7]["sentiments"] == ["neutral"]


def test_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "labelled.csv")
    gold = labelled.gold_rows(frame(spark))
    labelled.write_labelled_csv(gold.select("feedback_id", "feedback", "aspects", "aspect_sentiments",
                                            "source_channel"), path)
    back = labelled.gold_rows(labelled.read_labelled_csv(spark, path))
    key = ["feedback_id", "feedback", "aspects", "sentiments", "source_channel"]
    assert sorted(map(tuple, back.select(*key).collect())) == sorted(map(tuple, gold.select(*key).collect()))


def test_json_array_and_lines(spark, scratch):
    records = [{"feedback_id": 1, "feedback": "slow data", "aspects": ["internet_speed"],
                "aspect_sentiments": {"internet_speed": "negative"}, "source_channel": "twitter"},
               {"feedback_id": 2, "feedback": "fine", "aspects": '["billing"]',
                "aspect_sentiments": '{"billing": "positive"}', "source_channel": "survey"}]
    doc = os.path.join(scratch, "doc.json")
    with open(doc, "w", encoding="utf-8") as f:
        json.dump(records[:1], f)
    lines = os.path.join(scratch, "lines.json")
    with open(lines, "w", encoding="utf-8") as f:
        f.write(json.dumps(records[1]) + "\n")
    a = labelled.gold_rows(labelled.read_labelled_json(spark, doc)).collect()
    b = labelled.gold_rows(labelled.read_labelled_json(spark, lines, multi_line=False)).collect()
    assert a[0]["aspects"] == ["internet_speed"] and a[0]["sentiments"] == ["negative"]
    assert b[0]["aspects"] == ["billing"] and b[0]["sentiments"] == ["positive"]


def test_mention_table_positions(spark):
    m = labelled.explode_mentions(labelled.gold_rows(frame(spark))).where(F.col("feedback_id") == 1).collect()
    assert [(r["pos"], r["aspect"], r["aspect_idx"]) for r in m] == [(0, "network_coverage", 0), (1, "call_quality", 2)]


def test_array_with_a_record_on_each_line_is_split_among_tasks(spark, scratch):
    from aspectra.sources import labelled

    lines = [f'{{"id": {i}, "feedback": "a }} b, [{i}]", "aspects": ["billing"]}}' for i in range(2000)]
    path = f"{scratch}/array.json"
    with open(path, "w") as file:
        file.write("[" + "\n,".join(lines) + "\n]\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        found = labelled.read_labelled_array(spark, path)
        assert found.rdd.getNumPartitions() > 1
        assert sorted(map(repr, found.collect())) == sorted(map(repr, labelled.read_labelled_json(spark, path).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
