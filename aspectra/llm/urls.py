"""URL filtering by pattern rules that are looked up through their rarest literal token.

A rule is a pattern over `host/path`, or a host with all its subdomains and a
path prefix.  Every rule must contain at least one literal token, a run of
letters and digits that the URL must hold as a whole.  The rule is filed under
the token that is rarest among all URLs, so a URL's own tokens fetch the few
rules that can match, and only those run as regular expressions.

The rule index is a constant array of hash buckets inside the query, so URLs
are judged where they are read: no shuffle, no join and no Python.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A rule with its verdict, `allow` or `block`.

    With `site` set, `pattern` is `host/path`: it fits the host and all its
    subdomains when the path starts with the rule's path.  Otherwise it is
    searched for anywhere in `host/path`, case ignored; `*` stands for any
    characters and `^` for one that is no letter or digit, or for an end.
    """
    pattern: str
    verdict: str
    site: bool = False

    def regex(self) -> str:
        if self.site:
            host, slash, path = self.pattern.partition("/")
            return rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(slash + path)}"
        separator = r"(?:^|[^A-Za-z0-9]|$)"
        return "(?i)" + "".join({"*": ".*", "^": separator}.get(c, re.escape(c)) for c in self.pattern)

    def tokens(self) -> list[str]:
        """Lower-case literal tokens that any matching URL holds as whole tokens."""
        text = f"/{self.pattern}" if self.site else self.pattern
        found = re.finditer(r"[A-Za-z0-9]+", text)
        # At the edges of a pattern or beside `*` the URL's token may go on.
        return [m[0].lower() for m in found if m.start() > 0 and text[m.start() - 1] != "*" and m.end() < len(text) and text[m.end()] != "*"]


SITE_RULES = [
    UrlRule("com/", "allow", True), UrlRule("example.com/en/", "block", True), UrlRule("www.example.com/en/", "allow", True),
    UrlRule("net/es/", "block", True), UrlRule("net/fr/", "block", True),
]

# Subjects that a text corpus leaves out, as they show in host names and paths.
BLOCKED_WORDS = ["casino", "poker", "bets", "betting", "gambling", "jackpot", "slots", "pills", "viagra", "pharmacy", "porn", "xxx",
                 "escort", "adult", "torrent", "warez", "keygen", "payday", "replica"]
PATTERN_RULES = [UrlRule(f"^{word}^", "block") for word in BLOCKED_WORDS]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both are empty for null or without `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(address: Column) -> Column:
    """The distinct lower-case letter-and-digit tokens of an address."""
    return F.array_distinct(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+"))


def token_counts(addresses: DataFrame, column: str, tokens: list[str]) -> dict[str, int]:
    """In how many rows each of the given tokens occurs; counted over all rows."""
    wanted = addresses.select(F.explode(F.array_intersect(url_tokens(F.col(column)), F.array(*map(F.lit, tokens)))).alias("token"))
    return {r["token"]: r["count"] for r in wanted.groupBy("token").count().collect()}


def _rule_index(rules: list[UrlRule], counts: dict[str, int]) -> tuple[Column, int]:
    """Hash buckets of (token, rule) entries as one constant array."""
    size = 1 << max(3, (2 * len(rules)).bit_length())
    buckets: list[list[Column]] = [[] for _ in range(size)]
    for rule in rules:
        tokens = rule.tokens()
        if not tokens:
            raise ValueError(f"rule {rule.pattern!r} has no whole literal token to be looked up by")
        rarest = min(tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
        buckets[zlib.crc32(rarest.encode()) % size].append(F.struct(
            F.lit(rarest).alias("token"), F.lit(rule.regex()).alias("regex"), F.lit(rule.site).alias("site"),
            F.lit(len(rule.pattern)).alias("length"), F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    kind = "array<struct<token: string, regex: string, site: boolean, length: int, rule: string, verdict: string>>"
    return F.array(*[F.array(*b).cast(kind) if b else F.array().cast(kind) for b in buckets]), size


def judge_urls(pages: DataFrame, site_rules: list[UrlRule], pattern_rules: list[UrlRule], counts: dict[str, int]) -> DataFrame:
    """Judge each page's URL: page_id, host, path, rule, verdict, pattern.

    The longest fitting site rule decides.  Where none fits, `rule` is null and
    the URL is blocked if a pattern rule matches (the longest is named in
    `pattern`) and allowed otherwise.  Null URLs and those without `://` have an
    empty host and path and are allowed.  One row comes back for each input
    row; other input columns are ignored.
    """
    index, size = _rule_index(site_rules + pattern_rules, counts)
    host, path = url_parts(F.col("url"))
    address = F.concat("host", "path")
    fetched = F.flatten(F.transform(url_tokens(address), lambda token: F.filter(
        F.get(index, (F.crc32(token) % size).cast("int")), lambda rule: rule["token"] == token)))
    matches = F.filter(fetched, lambda rule: F.call_function("rlike", address, rule["regex"]))
    longest = lambda site: F.array_max(F.transform(
        F.filter("matches", lambda r: r["site"] == F.lit(site)),
        lambda r: F.struct(r["length"].alias("length"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .select("page_id", "host", "path", matches.alias("matches"))
            .select("page_id", "host", "path", longest(True).alias("site"), longest(False).alias("found"))
            .select("page_id", "host", "path", F.col("site.rule").alias("rule"),
                    F.coalesce("site.verdict", "found.verdict", F.lit("allow")).alias("verdict"), F.col("found.rule").alias("pattern")))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules and, where none fits, by the blocked words."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    host, path = url_parts(F.col("url"))
    tokens = sorted({t for rule in SITE_RULES + PATTERN_RULES for t in rule.tokens()})
    counts = token_counts(pages.select(F.concat(host, path).alias("address")), "address", tokens)
    return judge_urls(pages, SITE_RULES, PATTERN_RULES, counts)
