"""License detection by ordered signature rules.

Texts are reduced to lower-case words.  Every match of a rule holds one of the
rule's keywords, so its regular expression runs only on texts that have one, and
texts without any keyword are not even reduced.  Where detections overlap, one that lies
inside another of higher priority is dropped, so `gnu lesser general public
license` is not reported as the general one.

Beside the rules, three base phrases are counted wherever their words stand
consecutively; their labels always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.arrays import running_sum

from aspectra.llm.urls import LOWER, UPPER

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Label, keywords, and how the license is named in running text (words only, punctuation is gone).
# Each spelling holds one of the keywords, which are parted by | and start where a word does.
NAMES = [
    ("mit", "mit|expat|x11", r"mit|expat|x11"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)? (?:version |v)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)? (?:version |v)?1 1"),
    ("gpl-2.0", "gpl|general public license", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl|general public license", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl|lesser general public license", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lgpl|lesser general public license", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl|affero general public license", r"(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?3(?: 0)?"),
    ("gfdl", "gnu free documentation", r"gnu free documentation"),
    ("bsd-2-clause", "bsd|freebsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mpl|mozilla public license", r"(?:mpl|mozilla public license)(?: version| v)? ?1 1"),
    ("mpl-2.0", "mpl|mozilla public license", r"(?:mpl|mozilla public license)(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "epl|eclipse public license", r"(?:epl|eclipse public license)(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "epl|eclipse public license", r"(?:epl|eclipse public license)(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "eupl|european union public", r"(?:eupl|european union public licen[cs]e)(?: version| v)? ?1 2"),
    ("cddl-1.0", "cddl|common development and distribution", r"(?:cddl|common development and distribution license)(?: version| v)? ?1(?: 0)?"),
    ("cpl-1.0", "common public license", r"common public license(?: version| v)? ?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)? ?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic(?: license)? ?1(?: 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("libpng", "libpng", r"libpng"),
    ("boost-1.0", "boost software", r"boost software(?: license)?(?: version| v)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0-1.0", "cc0|cc zero|creative commons zero", r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?"),
    ("ofl-1.1", "sil open font license", r"sil open font license(?: version)?(?: 1 1)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2.0", "psf|python software foundation", r"(?:psf|python software foundation)(?: license)?(?: version)?(?: 2(?: 0)?)?"),
    ("php-3.01", "php", r"php(?: license)?(?: version)? 3 01"),
    ("ruby", "ruby", r"ruby"),
    ("openssl", "openssl", r"openssl"),
    ("ncsa", "ncsa|university of illinois", r"(?:ncsa|university of illinois ncsa open source)"),
    ("odbl-1.0", "odbl|open database license", r"(?:odbl|open database license)(?: version| v)?(?: 1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution"),
    ("pddl-1.0", "public domain", r"public domain dedication and license"),
    ("bsl-1.1", "business source license", r"business source license(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server side public license", r"server side public license(?: version| v)?(?: 1)?"),
    ("elastic-2.0", "elastic license", r"elastic license(?: version)?(?: 2 0)?"),
    ("openrail", "openrail|open rail", r"(?:bigscience |creativeml )?open ?rail(?: m)?"),
]
# Creative Commons licenses are named by their parts, in four versions and two spellings.
PARTS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
for parts in (["by"], ["by", "sa"], ["by", "nd"], ["by", "nc"], ["by", "nc", "sa"], ["by", "nc", "nd"]):
    for version in ("2.0", "2.5", "3.0", "4.0"):
        number = version.replace(".", " ")
        NAMES.append((f"cc-{'-'.join(parts)}-{version}", "cc by|creative commons attribution",
                      rf"(?:cc {' '.join(parts)}|creative commons {' '.join(PARTS[p] for p in parts)})(?: license)?(?: version| v)? {number}"))

# Whole notices that name no license; priority, label, keywords, expression, confidence.
NOTICES = [
    (1, "proprietary", "all rights reserved", r"all rights reserved", 0.6),
    (2, "proprietary", "proprietary and confidential|confidential and proprietary", r"(?:proprietary and confidential|confidential and proprietary)(?: copyright)?", 0.8),
    (2, "public-domain", "public domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain", 0.9),
    (3, "mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    (3, "isc", "permission to use copy", r"permission to use copy modify and or distribute this software for any purpose", 1.0),
    (3, "bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification", 1.0),
    (3, "zlib", "this software is provided", r"this software is provided as is without any express or implied warranty in no event", 0.9),
    (3, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 1.0),
]

# How a name is used, from the surest sign to the weakest: priority, expression around the name, confidence.
USES = [
    (6, "spdx license identifier (?:{name})", 1.0),
    (5, "(?:licensed|released|distributed|published|available|offered|provided) (?:under|by) (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?", 0.95),
    (4, "(?:{name}) licen[cs]ed?", 0.85),
    (4, "licen[cs]e (?:is |type |name )?(?:the )?(?:{name})", 0.75),
]


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """All rules in order: priority, label, keywords, regular expression over lower-case words, confidence."""
    named = [(priority, label, keywords, around.format(name=name), sure) for label, keywords, name in NAMES for priority, around, sure in USES]
    # A name that says `license` itself needs no more around it.
    named += [(3, label, keywords, name, 0.8) for label, keywords, name in NAMES if "licen" in name]
    return [(p, label, keywords, f"(?<![^ ])(?:{expression})(?![^ ])", sure) for p, label, keywords, expression, sure in named + NOTICES]


def _may_mention() -> str:
    """A regular expression that finds any rule's keyword in an unchanged text."""
    every = {k for _, _, keywords, _, _ in signature_rules() for k in keywords.split("|")}
    # The base phrases end in `license`.
    shortest = sorted(k for k in every | {"license"} if not any(k != other and k.startswith(other) for other in every))
    return f"(?i)(?<![^{SEPARATORS[1:-2]}])(?:{'|'.join(k.replace(' ', SEPARATORS) for k in shortest)})"


def _spans(text: Column, rule: Column) -> Column:
    """Where a rule's expression matches: start and end in characters, with the rule's own fields."""
    matched = F.call_function("regexp_extract_all", text, rule["regex"], F.lit(0))

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.call_function("split", text, rule["regex"]), F.lit(1), F.size(hits))
        ends = running_sum(F.zip_with(gaps, hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long")))
        return F.zip_with(ends, hits, lambda end, hit: F.struct(
            rule["priority"].alias("priority"), F.length(hit).alias("size"), rule["place"].alias("place"),
            (end - F.length(hit)).alias("start"), rule["label"].alias("label"), rule["sure"].alias("sure")))

    return F.flatten(F.transform(F.filter(F.array(matched), lambda hits: F.size(hits) > 0), placed))


def _detections(text: Column) -> Column:
    """Detections of all rules of which a keyword occurs, without those inside one of higher rank."""
    groups: dict[str, list[Column]] = {}
    for i, (p, label, keywords, expression, sure) in enumerate(signature_rules()):
        groups.setdefault(keywords, []).append(F.struct(F.lit(p).alias("priority"), F.lit(-i).alias("place"), F.lit(label).alias("label"),
                                                        F.lit(expression).alias("regex"), F.lit(sure).alias("sure")))
    rules = F.array(*[F.struct(F.array(*[F.lit(f" {k}") for k in keywords.split("|")]).alias("keywords"), F.array(*same).alias("rules"))
                      for keywords, same in groups.items()])
    possible = F.filter(rules, lambda g: F.exists(g["keywords"], lambda k: F.startswith(text, F.substring(k, 2, 99)) | F.contains(text, k)))
    return F.flatten(F.transform(F.flatten(F.transform(possible, lambda g: g["rules"])), lambda r: _spans(text, r)))


def _undominated(found: Column) -> Column:
    """Distinct labels and best confidence of the detections that lie in none of higher rank: labels, sure.

    In order of start, with longer, higher and later rules first, whatever a
    detection can lie in comes before it.  So one pass is enough that knows, for
    each priority, how far detections of at least that priority have reached.
    """
    top = max(p for p, *_ in signature_rules())
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), (-x["start"] - x["size"]).alias("back"), (-x["priority"]).alias("low"), (-x["place"]).alias("after"),
        x["label"].alias("label"), x["sure"].alias("sure"))))

    def step(state: Column, x: Column) -> Column:
        end, inside = -x["back"], F.get(state["reach"], -x["low"]) >= -x["back"]
        reach = F.array(*[F.when(-x["low"] >= p, F.greatest(F.get(state["reach"], F.lit(p)), end)).otherwise(F.get(state["reach"], F.lit(p))) for p in range(top + 1)])
        grown = F.when(F.array_contains(state["labels"], x["label"]), state["labels"]).otherwise(F.array_append(state["labels"], x["label"]))
        return F.when(inside, state).otherwise(F.struct(reach.alias("reach"), grown.alias("labels"), F.greatest(state["sure"], x["sure"]).alias("sure")))

    start = F.struct(F.array(*[F.lit(-1).cast("long")] * (top + 1)).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure"))
    return F.aggregate(ordered, start, step)


def _base_places(words: Column) -> Column:
    """Start (in words) and label of each base phrase."""
    at = F.filter(F.transform(words, lambda w, i: F.when(w == "license", i)), lambda i: i.isNotNull())
    before = lambda i, n: F.when(i >= n, F.get(words, i - n))
    place = lambda i, n, label: F.struct((i - n).cast("long").alias("start"), F.lit(label).alias("label"))
    return F.filter(F.transform(at, lambda i: F.when(before(i, 1) == "mit", place(i, 1, "mit"))
                                .when(before(i, 1) == "apache", place(i, 1, "apache"))
                                .when((before(i, 1) == "public") & (before(i, 2) == "general"), place(i, 2, "gpl"))), lambda x: x.isNotNull())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License mentions of each text: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    `n_base` counts the places of base phrases and `first_word` and `last_word`
    are their smallest and largest start.  Label lists are distinct, sorted and
    joined by commas, empty when there is none.  The score is the confidence of
    the surest detection, 0 without any.  A null text counts as empty.  One row
    comes back for each input row; other input columns are ignored.
    """
    # Only the first and the last piece of a split can be empty.
    pieces = F.split(F.coalesce("text", F.lit("")), SEPARATORS)
    empty = (F.get("pieces", F.lit(0)) == "").cast("int") + ((F.size("pieces") > 1) & (F.element_at("pieces", -1) == "")).cast("int")
    mentions = F.coalesce("text", F.lit("")).rlike(_may_mention())
    none = "array<struct<start: bigint, label: string>>"
    return (documents.select("doc_id", pieces.alias("pieces"), mentions.alias("mentions"))
            .select("doc_id", (F.size("pieces") - empty).cast("long").alias("n_words"),
                    F.when(F.col("mentions"), F.transform(F.filter("pieces", lambda w: w != ""), lambda w: F.translate(w, UPPER, LOWER))).alias("words"))
            .select("doc_id", "n_words", F.coalesce(_base_places(F.col("words")), F.array().cast(none)).alias("base"), F.array_join("words", " ").alias("plain"))
            .select("doc_id", "n_words", "base", _detections(F.col("plain")).alias("found"))
            .select("doc_id", "n_words", "base", _undominated(F.col("found")).alias("found"))
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
                    F.array_max("base.start").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base.label", F.coalesce("found.labels", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.greatest(F.when(F.size("base") > 0, 0.85).otherwise(0.0), F.coalesce("found.sure", F.lit(0.0))).alias("score")))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License mentions of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
