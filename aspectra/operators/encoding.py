"""Token-id encoding of texts for transformer-style models.

Words are found in Spark SQL: the lower-cased text is split on Unicode
whitespace, and every punctuation or ASCII symbol character is a word of its
own.  Each word is then split greedily into the longest vocabulary token and
then the longest '##' continuations; a word that cannot be split is [UNK].
That greedy loop is the only per-row Python, an Arrow-batched pandas UDF over
word arrays, holding the vocabulary as a dictionary (its size is checked
before it is shipped).  [CLS] and [SEP] framing, truncation, padding and the
attention mask are array expressions again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_LENGTH = 128
MAX_VOCABULARY = 2_000_000
SPECIAL = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
PUNCT = r"[\p{P}\x{21}-\x{2f}\x{3a}-\x{40}\x{5b}-\x{60}\x{7b}-\x{7e}]"
WORD = rf"{PUNCT}|(?:(?!{PUNCT})[^\t-\r\x{{1c}}-\x{{20}}\x{{85}}\p{{Z}}])+"


def words(text: Column) -> Column:
    """Lower-cased words and single punctuation marks of a text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)


def load_vocabulary(vocab: DataFrame, max_size: int = MAX_VOCABULARY) -> dict[str, int]:
    """The (token, token_id) table as a dictionary, refused beyond `max_size`."""
    head = vocab.select("token", "token_id").limit(max_size + 1).collect()
    if len(head) > max_size:
        raise ValueError(f"vocabulary has more than {max_size} tokens")
    table = {r["token"]: int(r["token_id"]) for r in head}
    missing = [t for t in SPECIAL if t not in table]
    if missing:
        raise ValueError(f"vocabulary lacks {missing}")
    return table


def wordpiece(word_list: list[str], table: dict[str, int], unk: int, limit: int, longest: int | None = None) -> list[int]:
    """Greedy longest-match-first pieces of each word, at most `limit` ids."""
    # No piece can be longer than the longest token, so a long word costs no more per character than a short one.
    longest = longest or max(map(len, table))
    out: list[int] = []
    for w in word_list:
        start, pieces = 0, []
        while start < len(w):
            end = min(len(w), start + longest)
            found = None
            while end > start:
                piece = w[start:end] if start == 0 else "##" + w[start:end]
                if piece in table:
                    found = table[piece]
                    break
                end -= 1
            if found is None:
                pieces = [unk]
                break
            pieces.append(found)
            start = end
        out.extend(pieces)
        if len(out) >= limit:
            return out[:limit]
    return out


def piece_ids_udf(table: dict[str, int], limit: int):
    unk = table["[UNK]"]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def piece_ids(batch: pd.Series) -> pd.Series:
        return batch.map(lambda ws: wordpiece(list(ws) if ws is not None else [], table, unk, limit))

    return piece_ids


def encode(df: DataFrame, text_col: str, table: dict[str, int], max_length: int = MAX_LENGTH) -> DataFrame:
    """Add input_ids ([CLS] pieces [SEP], cut to `max_length` keeping [SEP]
    last, padded with [PAD]) and attention_mask (1 for non-padding)."""
    body = max_length - 2
    pieces = piece_ids_udf(table, body)(words(F.col(text_col)))
    cls, sep, pad = (F.lit(table[t]).cast("int") for t in ("[CLS]", "[SEP]", "[PAD]"))
    framed = F.concat(F.array(cls), pieces, F.array(sep))
    pad_n = F.greatest(F.lit(0), F.lit(max_length) - F.size("_framed"))
    out = df.withColumn("_framed", framed)
    return out.withColumn("input_ids", F.concat("_framed", F.array_repeat(pad, pad_n))).withColumn(
        "attention_mask", F.concat(F.array_repeat(F.lit(1).cast("tinyint"), F.size("_framed")),
                                   F.array_repeat(F.lit(0).cast("tinyint"), pad_n))).drop("_framed")
