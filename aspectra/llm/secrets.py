"""Find credentials in texts: by their form, and by how random a string is.

Known forms are assignments to a name such as `password`, access key ids and
long hexadecimal runs.  Other secrets are just random strings.  So every long run
of letters, digits and the signs of common encodings is tested.  Its encoding is
inferred from its characters, and three tests ask whether it could be an ordinary
string:

* chi-squared: ordinary strings repeat some characters far more often than an
  even use of the encoding's alphabet does;
* runs: they stay with one kind of character (small, capital, digit) for longer;
* serial correlation: in sequences and patterns each character depends on the last.

A string is a secret only if all three say no, so its p-value is the largest of
theirs.  The more strings a text holds, the more would pass by chance.
Therefore the share of false finds is controlled over the strings of each text
(Benjamini and Hochberg), with weights in proportion to length, since the tests
can tell more of longer strings.

Everything is built-in SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.arrays import running_sum

# Kinds in the order in which spans that start at the same place are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
VALUE_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
LONG_RUN = r"[A-Za-z0-9+/_=-]{20,}"

FALSE_SHARE = 0.05
KIND_CHANGES = 0.15  # chance that the next character of an ordinary string is of another kind
ORDERED = 0.8  # serial correlation from which on a string counts as ordered

# Pattern, alphabet, and for ordinary strings written in it the chance that two characters are equal and its spread.
DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + SMALL[:6], 0.12, 0.003),
    (r"^[A-Z2-7]+$", SMALL + DIGITS[2:8], 0.065, 0.0015),
    (r"", SMALL.upper() + SMALL + DIGITS + "+/", 0.065, 0.0015),
]


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, from left to right: an array of start, end (in characters) and hit."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    ends = running_sum(F.zip_with(gaps, hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long")))
    found = F.zip_with(ends, hits, lambda end, hit: F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,hit:string>>"))


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds z, to about four places."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def ordinary_chance(text: Column) -> Column:
    """The p-value of a string of at least 20 characters: small if it is random."""
    def tested(alphabet: str, repeats: float, spread: float) -> Column:
        size, n = len(alphabet), F.length(text).cast("double")
        written = text if size == 64 else F.lower(text)
        symbols = F.split(F.translate(written, "-_=", "+/"), "")
        uses = F.transform(F.array(*[F.lit(c) for c in alphabet]), lambda c: (n - F.length(F.replace(F.translate(written, "-_", "+/"), c, F.lit("")))).cast("double"))
        chi = size * _total(F.transform(uses, lambda u: u * u)) / n - n
        expected = size * (1 + (n - 1) * repeats) - n
        deviation = 2 * size / n * F.sqrt(n * (n - 1) / 2 * repeats * (1 - repeats) + n * (n - 1) * (n - 2) * spread)
        uneven = upper_tail((expected - chi) / deviation)

        # A capital at the start of a word is no run of its own.
        kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[A-Z]?[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
        changes = F.length(kinds) - 1
        long_runs = upper_tail((changes - (n - 1) * KIND_CHANGES) / F.sqrt((n - 1) * KIND_CHANGES * (1 - KIND_CHANGES)))

        codes = F.transform(symbols, lambda c: F.position(c, F.lit(alphabet)).cast("double"))
        return F.struct(F.greatest(uneven, long_runs).alias("p"), codes.alias("codes"))

    chosen = F.lit(None)
    for pattern, *encoding in reversed(ENCODINGS):
        chosen = F.when(text.rlike(pattern), tested(*encoding)).otherwise(chosen)

    def with_order(test: Column) -> Column:
        codes, n = test["codes"], F.size(test["codes"])
        mean = _total(codes) / n
        square = _total(F.transform(codes, lambda x: (x - mean) * (x - mean)))
        both = _total(F.zip_with(F.slice(codes, F.lit(1), n - 1), F.slice(codes, F.lit(2), n - 1), lambda x, y: (x - mean) * (y - mean)))
        # A string of one single character is as ordered as can be.
        correlation = F.least(F.coalesce(F.abs(F.try_divide(both, square)), F.lit(1.0)), F.lit(0.999999))
        return F.greatest(test["p"], upper_tail((F.atanh(F.lit(ORDERED)) - F.atanh(correlation)) * F.sqrt(n - 3)))

    return F.transform(F.array(chosen), with_order)[0]


def random_strings(candidates: Column) -> Column:
    """Those matches that are random, with the share of false finds in the text controlled."""
    mean = _total(F.transform(candidates, lambda c: F.length(c["hit"]).cast("double"))) / F.size(candidates)
    weighted = F.transform(candidates, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["hit"].alias("hit"),
                                                          (ordinary_chance(c["hit"]) * mean / F.length(c["hit"])).alias("p")))

    def controlled(tests: Column) -> Column:
        ordered = F.array_sort(F.transform(tests, lambda t: t["p"]))
        passing = F.filter(ordered, lambda p, i: p <= FALSE_SHARE * (i + 1) / F.size(tests))
        # Everything up to the largest passing value passes.
        return F.transform(F.array(F.coalesce(F.array_max(passing), F.lit(-1.0))), lambda most: F.filter(tests, lambda t: t["p"] <= most))[0]

    found = F.flatten(F.transform(F.array(weighted), controlled))
    return F.transform(found, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["hit"].alias("hit")))


def listed(*found: tuple[str, Column]) -> Column:
    """Spans as kind:start:end, by start and then kind."""
    def of_kind(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    spans = F.concat(*[of_kind(kind, spans) for kind, spans in found])
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each text: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    `spans` lists what was found as kind:start:end, in characters and with the
    end exclusive; `base_sha256` is the digest of that list without the random
    strings.  A random string may also be found by its form and is then listed
    under each kind.  Null and empty texts hold nothing.  Repeated rows are
    scanned one by one, and other columns are ignored.
    """
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    assigned = F.filter(matches(F.col("_text"), ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["hit"], ASSIGNMENT, 2)) >= VALUE_CHARS)
    found = found.select("doc_id", assigned.alias(ASSIGN), matches(F.col("_text"), ACCESS_KEY).alias(ACCESS), matches(F.col("_text"), HEX_RUN).alias(HEX),
                         matches(F.col("_text"), LONG_RUN).alias("candidates"))
    found = found.withColumn(RANDOM, F.when(F.size("candidates") > 0, random_strings(F.col("candidates"))).otherwise(F.col("candidates")))
    base = [(kind, F.col(kind)) for kind in (ASSIGN, ACCESS, HEX)]
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)],
                        F.sha2(listed(*base), 256).alias("base_sha256"), listed(*base, (RANDOM, F.col(RANDOM))).alias("spans"))


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
