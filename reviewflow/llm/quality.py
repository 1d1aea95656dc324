"""Quality rules: repetition counts, and how well a text compresses.

Repetitive text compresses far better than prose, noise hardly at all. Short
texts compress less, so every length has its own band of accepted ratios. The
whole text and each fixed chunk of it must lie in the band for their length: a
chunk shows a spoilt stretch that a long clean text would hide. The last chunk
ends with the text and may overlap the one before, so no byte is left out.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
CHUNK_BYTES = 4096
# Up to so many bytes: the lowest and highest ratio of raw to compressed bytes. Prose gains with length from about
# 1.2 to 2.5, random letters and digits never pass 1.4, and a phrase said over and over soon passes 8.
BANDS = ((200, 0.6, 3.0), (500, 1.1, 4.0), (1_000, 1.3, 5.0), (4_096, 1.45, 6.0), (float("inf"), 1.45, 8.0))


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``width`` words found twice or more, the first one included."""
    windows = list(zip(*(islice(words, i, None) for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def duplicate_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def in_band(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the compression ratio suits the length; an empty text has none and passes."""
    if not data:
        return True
    ratio = len(data) / len(compressor.compress(data))
    lowest, highest = next((low, high) for most, low, high in BANDS if len(data) <= most)
    return lowest <= ratio <= highest


def compresses_well(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """The whole text and all of its chunks, which cover every byte of a text longer than one, are in their bands."""
    last = len(data) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last > 0 else []
    return in_band(data, compressor) and all(in_band(data[i : i + CHUNK_BYTES], compressor) for i in starts)


def judge(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    words = data.split()
    repeats = repeated_words(words)
    failed = len(words) < FEWEST_WORDS or 100 * repeats > MOST_REPEATED_PERCENT * len(words)
    letters = sum(len(word.decode()) for word in words) if not data.isascii() else sum(map(len, words))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), letters, symbols, duplicate_lines(data), repeats, failed, not failed and compresses_well(data, compressor)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``).

    Words are cut at ASCII blanks. ``base_failed``: fewer than ten words, or
    over a fifth of them repeated. ``kept`` needs the compression bands as
    well. Null and empty texts have no words and fail.
    """

    @F.pandas_udf(
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"
    )
    def judged(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
        return pd.DataFrame([judge(text, compressor) for text in texts], columns=names)

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", judged(text).alias("judged")).select("doc_id", "judged.*")
