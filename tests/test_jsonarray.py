"""Records of JSON arrays in several layouts, with files cut anywhere."""

import json
import os

import pytest

from aspectra.sources.jsonarray import read_array_records

# Made-up records with braces, quotes and backslashes where they mislead.
RECORDS = [{"id": i, "text": t, "map": {"a": {"b": [i, {}]}}, "list": [{"x": "}"}, "]"]}
           for i, t in enumerate(["plain", 'say "}" or "{"', "back\\slash\\", '\\"}{[', "", "línea\n}\n{", "日本" * 40, None] * 12)]


@pytest.mark.parametrize("split_bytes", [97, 1000, 10_000_000])
@pytest.mark.parametrize("indent", [None, 2])
def test_records_survive_any_split(spark, scratch, split_bytes, indent):
    for name, part in (("a", RECORDS[:70]), ("b", RECORDS[70:]), ("c", [])):
        with open(os.path.join(scratch, f"{name}.json"), "w", encoding="utf-8") as file:
            json.dump(part, file, indent=indent, ensure_ascii=False)
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        frame = read_array_records(spark, scratch)
        found = [json.loads(r["record"]) for r in frame.collect()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sorted(found, key=lambda r: r["id"]) == RECORDS
