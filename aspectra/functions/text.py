"""Text rules as Spark column expressions.

All rules run inside the JVM as regular expressions and array functions, so
they stay inside whole-stage code generation where possible.  Whitespace is
Unicode whitespace (tab to carriage return, 0x1C to space, 0x85 and every
Unicode space separator), which is wider than Java's `\\s` and Spark's `trim`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from aspectra.functions import lexicon

WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
NON_WS = r"[^\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
URL = rf"https?://{NON_WS}+|www\.{NON_WS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def is_blank(c) -> Column:
    """True for null or whitespace-only text."""
    col = _col(c)
    return col.isNull() | (F.regexp_replace(col, rf"{WS}+", "") == "")


def word_count(c) -> Column:
    """Number of runs of non-whitespace characters; 0 for null."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(rf"{NON_WS}+")), F.lit(0)).cast("int")


def clean_text(c) -> Column:
    """Lower-case, drop URLs, tags and symbols, collapse whitespace.

    Null gives ''.  Symbols are deleted, not replaced, so 'slow/bad' becomes
    'slowbad'; letters outside a-z (accented, full-width) vanish.
    """
    t = F.lower(F.coalesce(_col(c), F.lit("")))
    t = F.regexp_replace(t, URL, "")
    t = F.regexp_replace(t, r"<[^>]+>", "")
    t = F.regexp_replace(t, rf"[^a-z0-9'\t-\r\x{{1c}}-\x{{20}}\x{{85}}\p{{Z}}]", "")
    t = F.regexp_replace(t, rf"{WS}+", " ")
    return strip_ws(t)


def _literal_map(mapping: Mapping[str, list[str]]) -> Column:
    keys = sorted(mapping)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.array(*[F.lit(w) for w in mapping[k]]) for k in keys]),
    )


def tokenize_expand(clean: Column,
                    abbreviations: Mapping[str, str] = lexicon.ABBREVIATIONS,
                    domain_terms: Iterable[str] = lexicon.DOMAIN_TERMS) -> Column:
    """Word tokens of cleaned text with clitics split and abbreviations expanded.

    Tokens are the space-separated words; a trailing n't, 's, 're, 've, 'll,
    'm or 'd becomes its own token, and cannot, gonna and wanna split into
    can not, gon na and wan na.  Each token found in `abbreviations` is then
    replaced, once, by the words of its expansion; domain terms never change.
    """
    t = clean
    t = F.regexp_replace(t, r"(?<=[^ ])(n't)(?= |$)", " $1")
    t = F.regexp_replace(t, r"(?<=[^ ])('(?:s|re|ve|ll|m|d))(?= |$)", " $1")
    t = F.regexp_replace(t, r"(?<![^ ])cannot(?![^ ])", "can not")
    t = F.regexp_replace(t, r"(?<![^ ])gonna(?![^ ])", "gon na")
    t = F.regexp_replace(t, r"(?<![^ ])wanna(?![^ ])", "wan na")
    # Asked of `clean`, which is empty when `t` is, so that `t` is only computed once.
    tokens = F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(t, " "))
    protected = set(domain_terms)
    expand = {k: v.split() for k, v in abbreviations.items() if k not in protected}
    if not expand:
        return tokens
    table = _literal_map(expand)
    return F.flatten(F.transform(tokens, lambda w: F.coalesce(F.try_element_at(table, w), F.array(w))))


def effective_stopwords(stopwords: Iterable[str] = lexicon.ENGLISH_STOPWORDS,
                        keep_words: Iterable[str] = lexicon.KEEP_WORDS,
                        domain_terms: Iterable[str] = lexicon.DOMAIN_TERMS) -> list[str]:
    return sorted(set(stopwords) - set(keep_words) - set(domain_terms))


def remove_stopwords(tokens: Column,
                     stopwords: Iterable[str] = lexicon.ENGLISH_STOPWORDS,
                     keep_words: Iterable[str] = lexicon.KEEP_WORDS,
                     domain_terms: Iterable[str] = lexicon.DOMAIN_TERMS) -> Column:
    """Drop stopwords, keeping keep-words and domain terms; order and repeats stay.

    The membership test is an `isin` over literals, which Spark evaluates as a
    hash-set lookup, not a scan of the list per token."""
    stop = effective_stopwords(stopwords, keep_words, domain_terms)
    return F.filter(tokens, lambda w: ~w.isin(*stop))


def removed_stopwords(tokens: Column, **kwargs) -> Column:
    """The tokens `remove_stopwords` drops, in order with repeats."""
    stop = effective_stopwords(**kwargs)
    return F.filter(tokens, lambda w: w.isin(*stop))


def noise_pattern(words: Iterable[str] = lexicon.NOISE_WORDS) -> str:
    alternation = "|".join(sorted(set(words), key=lambda w: (-len(w), w)))
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"


def detect_noise(c, words: Iterable[str] = lexicon.NOISE_WORDS) -> Column:
    """True when the lower-cased text holds a noise word as a whole word."""
    col = _col(c)
    return F.coalesce(F.lower(col).rlike(noise_pattern(words)), F.lit(False))


def top_word_tokens(c) -> Column:
    """Word list used for frequent-word tables: URLs dropped, symbols become spaces."""
    t = F.lower(F.coalesce(_col(c), F.lit("")))
    t = F.regexp_replace(t, URL, "")
    t = F.regexp_replace(t, rf"[^a-z0-9\t-\r\x{{1c}}-\x{{20}}\x{{85}}\p{{Z}}]", " ")
    return F.filter(F.split(strip_ws(t), rf"{WS}+"), lambda w: F.length(w) > 0)


def truncate_chars(c, n: int) -> Column:
    """First n characters (code points)."""
    return F.substring(_col(c), 1, n)
