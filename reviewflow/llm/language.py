"""Language of a text, from the words and letter groups of labelled documents.

A known word counts with its log frequency in every language. An unseen word
falls back to its character n-grams, the longest length first, until one of
that length is known. Words add up; the best sum names the language.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.running import hash_position

UNDECIDED = "und"
WORD = re.compile(r"[^\W\d_]+")
NGRAM_LENGTHS = (4, 3, 2, 1)
# The model is bounded by the documents it learns from, per language.
SAMPLE_DOCUMENTS = 1_000
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
COUNTS = pa.schema({"lang": pa.string(), "word": pa.string(), "count": pa.int64()})
# Words whose n-grams are held at a time while they are counted.
WORDS_AT_ONCE = 20_000


class LanguageModel:
    """Log frequencies by language of words and n-grams, with ``languages`` in alphabetical order.

    ``counts`` has a language, a word and its count there in each row. Words stay in Arrow
    arrays: as Python objects, those of a large sample take many times the room.
    """

    def __init__(self, counts: list[tuple[str, str, int]] | pa.Table) -> None:
        if not isinstance(counts, pa.Table):
            counts = pa.Table.from_pylist([dict(zip(COUNTS.names, row)) for row in counts], COUNTS)
        self.languages = sorted(counts["lang"].unique().to_pylist())
        langs = pc.index_in(counts["lang"], pa.array(self.languages, pa.string())).to_numpy()
        times = counts["count"].to_numpy().astype(np.float64)
        words = counts["word"].combine_chunks()
        encoded = words.dictionary_encode()
        self.words = encoded.dictionary
        table = np.zeros((len(self.words), len(self.languages)))
        np.add.at(table, (encoded.indices.to_numpy(), langs), times)
        self.word_scores = log_frequencies(table)
        self.grams = {n: count_ngrams(words, langs, times, n) for n in NGRAM_LENGTHS} if len(words) else {}

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row per word: its own log frequencies, or the mean of those of its longest known n-grams, or zeros."""
        places = pc.index_in(pa.array(words, pa.string()), self.words).fill_null(-1).to_numpy()
        scores = np.where(places[:, None] >= 0, self.word_scores[places], 0.0)
        unseen = np.flatnonzero(places < 0)
        for n, (known, gram_scores) in self.grams.items():
            grams, owner = ngrams([words[i] for i in unseen], n)
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            hit = known[at] == grams
            at, owner = at[hit], owner[hit]
            found = np.bincount(owner, minlength=len(unseen))
            for lang in range(len(self.languages)):
                sums = np.bincount(owner, gram_scores[at, lang], len(unseen))
                scores[unseen, lang] = sums / np.maximum(found, 1)
            unseen = unseen[found == 0]
        return scores

    def predict(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        """For each text its language and that one's probability among all, taken as equally common at first."""
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        used = [np.fromiter(map(numbers.__getitem__, WORD.findall(text.lower()) if text else ()), np.int32) for text in texts]
        if not self.languages or not numbers:
            return [(UNDECIDED, 0.0) for _ in used]
        words = list(numbers)
        scores = self.score_words(words)
        with_letter = np.array([any(map(str.isalpha, word)) for word in words])
        found = []
        for which in used:
            if not with_letter[which].any():
                found.append((UNDECIDED, 0.0))
                continue
            totals = scores[which].sum(axis=0)
            odds = np.exp(totals - totals.max())
            best = int(odds.argmax())
            found.append((self.languages[best], float(odds[best] / odds.sum())))
        return found


def ngrams(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """All character n-grams of the words, as 64-bit hashes, and the index of each one's word.

    The ends of a word are marked, but for single characters.
    """
    marked = [f"<{word}>" for word in words] if n > 1 else words
    sizes = np.array([len(word) for word in marked], np.int64)
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    start = np.flatnonzero(left >= n)
    grams = np.zeros(len(start), np.uint64)
    for i in range(n):
        grams = grams * HASH_FACTOR + codes[start + i]
    return grams, np.repeat(np.arange(len(words)), sizes)[start]


def count_ngrams(words: pa.StringArray, langs: np.ndarray, times: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of words in order, and their log frequencies by language."""
    known, table = np.empty(0, np.uint64), np.zeros((0, langs.max() + 1))
    for start in range(0, len(words), WORDS_AT_ONCE):
        some = slice(start, start + WORDS_AT_ONCE)
        grams, owner = ngrams(words[some].to_pylist(), n)
        both = np.union1d(known, grams)
        grown = np.zeros((len(both), table.shape[1]))
        grown[np.searchsorted(both, known)] = table
        np.add.at(grown, (np.searchsorted(both, grams), langs[some][owner]), times[some][owner])
        known, table = both, grown
    return known, log_frequencies(table)


def log_frequencies(table: np.ndarray) -> np.ndarray:
    """Logs of each language's smoothed shares of a table of counts, one column per language."""
    smoothed = table + 0.5
    smoothed /= smoothed.sum(axis=0)
    return np.log(smoothed, out=smoothed)


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``); null labels are left out.

    Reads about ``sample_documents`` per language, chosen by a hash of the id
    where they lie, and keeps all their words.
    """
    labelled = docs.where("lang is not null").select("doc_id", "text", "lang")
    held = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # one row per language
    if not held:
        return LanguageModel([])
    shares = F.create_map(*[F.lit(part) for lang, count in held.items() for part in (lang, sample_documents / count)])
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    counts = labelled.where(hash_position("doc_id") < shares[F.col("lang")]).select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    return LanguageModel(counts.toArrow())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc`` (the whole input row), ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    Only ``text`` is used. Null texts and texts without a letter are ``und``
    with score 0, and so is everything if the model knows no language. Equal
    sums go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = shared.value.predict(text.as_py() for text in texts)
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return docs.select(F.struct("*").alias("doc"), predict("text").alias("found")).select("doc", "found.*")
