"""Token counts of the parts of a document that is encoded once, as a whole.

Encoding parts one by one counts tokens that the whole text never has. Here the
parts are joined, encoded together, and every token goes to parts by where its
characters lie. Tokens of a byte-level vocabulary are stretches of the text's
bytes, so their ends are running sums of token lengths; part borders lie between
characters, so comparing bytes and comparing characters is the same.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blanks as the split pattern counts them. It can't go through hundreds of thousands of them at once.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "share")


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content, and the bytes in each of its tokens."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text. A long row of blanks is one piece of the split pattern, without the last blank if a word follows."""
    tokens, start = [], 0
    for blanks in LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        tokens += encoding.encode_ordinary(text[start : blanks.start()])
        tokens += encoding._encode_single_piece(text[blanks.start() : end])
        start = end
    return tokens + encoding.encode_ordinary(text[start:])


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each part, from the token ends and the part borders, both from 0 on.

    ``first``: a token belongs to the part with its first character; ``last``:
    with its last; ``share``: it is divided by length.
    """
    if rule == "share":
        return np.diff(np.interp(borders, ends, np.arange(len(ends))))
    starts_before = np.searchsorted(ends[:-1], borders) if rule == "first" else np.searchsorted(ends[1:], borders, side="right")
    return np.diff(starts_before)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def count_tokens(docs: DataFrame, rank_file: str, rule: str = "first") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``part_tokens`` (one number per part) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``parts``, an array of texts that follow one
    another without a gap. The counts add up to ``n_tokens``. Null parts count
    as empty and get 0; a null array is one without parts. Texts of any length are encoded whole.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = "double" if rule == "share" else "bigint"

    @F.pandas_udf(f"n_tokens bigint, part_tokens array<{kind}>")
    def counted(documents: pd.Series) -> pd.DataFrame:
        encoding, lengths = encoding_of(shared.value)
        rows = []
        for parts in documents:
            texts = [part or "" for part in parts]
            tokens = np.array(encode(encoding, "".join(texts)), np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths[tokens])])
            borders = np.cumsum([0, *(len(text.encode()) for text in texts)])
            rows.append((len(tokens), attribute(ends, borders, rule)))
        return pd.DataFrame(rows, columns=["n_tokens", "part_tokens"])

    parts = F.coalesce("parts", F.array().cast("array<string>"))
    return docs.select("doc_id", counted(parts).alias("counted")).select("doc_id", "counted.*")
