"""URL rules, WARC archives, license scans and packing on small made-up rows."""

import glob
import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aspectra.llm import licenses, packing, urls, warc


def test_url_verdicts(spark):
    pages = [(1, "https://WWW.Example.com/en/a?x#y", "x"), (2, "http://example.com/en/", "x"), (3, "http://a.net/es/1", "x"), (4, "http://a.net/de/", "x"),
             (5, "http://best-casino.net/", "x"), (6, "http://notexample.com/en/", "x"), (7, "http://example.com", "x"), (8, "no scheme", "x"), (9, None, "x"), (9, None, "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, rule string")
    found = urls.judge_urls(frame, urls.SITE_RULES, urls.PATTERN_RULES, {}).collect()
    assert [(r["page_id"], r["rule"], r["verdict"]) for r in found] == [
        (1, "www.example.com/en/", "allow"), (2, "example.com/en/", "block"), (3, "net/es/", "block"), (4, None, "allow"), (5, None, "block"),
        (6, "com/", "allow"), (7, None, "allow"), (8, None, "allow"), (9, None, "allow"), (9, None, "allow")]
    assert (found[0]["host"], found[0]["path"]) == ("www.example.com", "/en/a")
    assert urls.judge_urls(frame.limit(0), urls.SITE_RULES, [], {}).count() == 0


def parse_warc(data):
    """The records of a WARC file, read one after the other by their stated lengths: (fields, block, all bytes)."""
    found, at = [], 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        version, *lines = data[at:end - 4].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        stop = end + int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[stop:stop + 4] == b"\r\n\r\n"
        found.append((fields, data[end:stop], data[at:stop + 4]))
        at = stop + 4
    return found


def test_archive_gives_back_every_record(spark, scratch):
    long, short = "<p>é</p>" * 40, "short"
    # The last page quotes the bytes that part two records, one with a stated length of its own.
    quote = "a\r\n\r\nWARC/1.1\r\nContent-Length: 9999\r\n\r\nb\r\n\r\nWARC/1.1\r\n" + "é" * 99
    pages = [(5, "http://a/\r\nX: y", long, 1), (3, "http://b/é", long, 1), (8, None, long, 1), (1, "http://c/", short, 1), (2, "http://c/", short, 1), (4, "u", None, 1),
             (None, "v", long, 1), (9, "w", quote, 1)]
    folder = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, payload int"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    archive = warc.read_archive(spark, folder)
    found = {r["page_id"]: r for r in archive.collect()}
    assert len(found) == len(pages)
    for page, _, html, _ in pages:
        payload, row = (html or "").encode(), found[page]
        assert bytes(row["payload"]) == payload and row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        [(fields, block, _)] = parse_warc(bytes(row["record"]))
        message, body = block.split(b"\r\n\r\n", 1)
        assert message.startswith(b"HTTP/1.1 200 OK\r\n") and message.endswith(b"Content-Length: %d" % len(payload))
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Target-URI"} <= set(fields)
        revisits = html == long and page != 3
        assert fields["WARC-Type"] == ("revisit" if revisits else "response") and body == (b"" if revisits else payload)
        assert fields.get("WARC-Refers-To") == ("<urn:page:3>" if revisits else None) and ("WARC-Profile" in fields) == revisits

    warc.export_warc(archive, os.path.join(scratch, "files"))
    files = sorted(glob.glob(os.path.join(scratch, "files", "part-*")))
    written = [record for name in files for record in parse_warc(open(name, "rb").read())]
    assert sorted(raw for _, _, raw in written) == sorted(bytes(r["record"]) for r in found.values())
    read = [(r["record_id"], bytes(r["header"]) + bytes(r["block"]) + b"\r\n\r\n") for r in warc.read_warc(spark, os.path.join(scratch, "files")).collect()]
    assert sorted(read) == sorted((fields["WARC-Record-ID"], raw) for fields, _, raw in written)


def test_files_are_read_in_parts(spark, scratch):
    pages = [(i, "u", f"{i}\r\n\r\nWARC/1.1\r\n" * (i % 7)) for i in range(300)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    archive = warc.read_archive(spark, f"{scratch}/archive").coalesce(1)
    warc.export_warc(archive, f"{scratch}/files")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = sorted(bytes(r["header"]) + bytes(r["block"]) + b"\r\n\r\n" for r in warc.read_warc(spark, f"{scratch}/files").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted(bytes(r["record"]) for r in archive.collect())


def test_license_labels(spark):
    texts = ["Released under the MIT License.", "GNU Lesser General Public License v3", "mit-license, Apache\nLICENSE and the general public license", "All rights reserved.",
             "SPDX-License-Identifier: CC-BY-NC-4.0", "plain words", "", None, "permit license"]
    found = licenses.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")).collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found] == [
        (5, 1, 3, 3, "mit", "mit"), (6, 1, 2, 2, "gpl", "gpl,lgpl-3.0"), (9, 3, 0, 6, "apache,gpl,mit", "apache,gpl,mit"), (3, 0, None, None, "", "proprietary"),
        (8, 0, None, None, "", "cc-by-nc-4.0"), (2, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (2, 0, None, None, "", "")]


def test_very_many_mentions_in_one_text(spark):
    text = "Uses the MIT License. GNU Lesser General Public License v3, Apache License 2.0; " * 20_000
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_base"], row["labels"]) == (60_000, "apache,apache-2.0,gpl,lgpl-3.0,mit")


def spellings(expression):
    """Everything that an expression of groups, alternatives, character sets and optional parts matches."""
    def alternatives(at):
        found, now = set(), {""}
        while at < len(expression) and expression[at] != ")":
            if expression[at] == "|":
                found, now, at = found | now, {""}, at + 1
                continue
            if expression[at] == "(":
                part, at = alternatives(at + 3)
            elif expression[at] == "[":
                end = expression.index("]", at)
                part, at = set(expression[at + 1:end]), end
            else:
                part = {expression[at]}
            at += 1
            if expression[at:at + 1] == "?":
                part, at = part | {""}, at + 1
            now = {a + b for a in now for b in part}
        return found | now, at

    return sorted(alternatives(0)[0])


def test_each_spelling_of_a_license_is_found(spark):
    rows = [(label, f"{use} {name}.") for label, _, names in licenses.NAMES for name in spellings(names) for use in ("Released under the", "SPDX-License-Identifier:")]
    rows += [(label, f"({text})") for _, label, _, notice, _ in licenses.NOTICES for text in spellings(notice)]
    found = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")).collect()
    labels = {r["doc_id"]: r["labels"].split(",") for r in found}
    assert [row for i, row in enumerate(rows) if row[0] not in labels[i]] == []


def test_packing_round_trip(spark):
    texts = ["hello world " * n for n in (0, 1, 3, 5, 9, 40, 41, 200)] * 6 + [None, "<|endoftext|> é 日本", "a" * 3000]
    rows = [(i % 40, t, "x") for i, t in enumerate(texts)]
    definition = packing.read_tokenizer()
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset string"), definition, 64, keep_ids=True).collect()
    plain = Tokenizer.from_str(definition)
    want = sorted(tuple(plain.encode(t or "", add_special_tokens=False).ids + [0]) for t in texts)
    sequences = {}
    for r in packed:
        assert r["length"] == len(r["ids"]) <= 64 and (r["piece"] == 0 or r["length"] == 64)
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert sum(r["length"] for r in packed) == sum(map(len, want))
    for i, text in [(i, t) for i, t, _ in rows if [x for x, _, _ in rows].count(i) == 1]:
        pieces = sorted((r["piece"], r["start"], r["ids"]) for r in packed if r["doc_id"] == i)
        ids = [x for _, _, part in pieces for x in part]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [start for _, start, _ in pieces] == [sum(len(part) for _, _, part in pieces[:n]) for n in range(len(pieces))]
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_gaps_are_filled_wherever_lengths_allow(seed):
    rng = np.random.default_rng(seed)
    left = np.zeros(41, np.int64)
    left[rng.integers(1, 41, 9)] = rng.integers(1, 4, 9)
    sums = packing.SumIndex(left)
    while left.any():
        pieces = np.repeat(np.arange(41), left).tolist()
        possible = {sum(some) for n in (1, 2, 3) for some in itertools.combinations(pieces, n)}
        for gap in range(1, 41):
            found = sums.complement(gap)
            assert (found is not None) == (gap in possible)
            assert found is None or (sum(found) == gap and all(found.count(x) <= left[x] for x in found))
        left[rng.choice(np.flatnonzero(left))] -= 1


@pytest.mark.parametrize("seed", range(5))
def test_recipes_use_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(x): int(n) for x, n in zip(rng.integers(1, 101, 30), rng.integers(1, 50, 30))}
    recipes = packing.plan_recipes(counts, 100)
    used = {}
    for members, times in recipes:
        assert sum(members) <= 100 and times > 0
        for x in members:
            used[x] = used.get(x, 0) + times
    assert used == counts
