import random

import numpy as np

from reviewflow.llm import periodic_runs

from .rows import SCHEMA, made_up_words, odd_documents


def runs_by_definition(words):
    """Every maximal stretch of a period, if the period is its smallest and it is long enough."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed_by_definition(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts():
    drawn = random.Random(4)
    texts = ["", " \n ", "one", "a " * 5, "a " * 6, "a " * 400, "a b " * 3, "a b " * 4, "x " + "a b c " * 9 + "y", "É É É É É É"]
    for letters in (2, 3, 5):
        texts += [" ".join(drawn.choice("abcde"[:letters]) for _ in range(drawn.randint(5, 120))) for _ in range(150)]
    for _ in range(60):  # nested and neighbouring periods, and copies of earlier texts
        block = " ".join(drawn.choice("abc") for _ in range(drawn.randint(1, 9))) + " "
        texts.append(drawn.choice(texts) + " " + block * drawn.randint(3, 7) + drawn.choice(texts) + " " + (block * 4 + "z ") * drawn.randint(1, 6))
    return texts


def test_finds_the_runs_of_the_definition():
    texts = made_up_texts()
    counts, runs, short = periodic_runs.mark_runs([text.encode() for text in texts])
    found = np.split(runs.T, np.cumsum(counts)[:-1])
    for text, rows, collapsed in zip(texts, found, short):
        expected = runs_by_definition(text.split())
        assert [tuple(row) for row in rows] == expected, text
        assert collapsed.decode() == collapsed_by_definition(text.split(), expected)


def test_long_rows_of_one_word_and_of_copies_stay_quick():
    text = made_up_words(20_000, 3)
    counts, runs, short = periodic_runs.mark_runs([b"a " * 300_000, f"{text} {text}".encode(), (text + " ").encode() * 5])
    assert counts.tolist() == [1, 0, 1]
    assert runs.T.tolist() == [[0, 300_000, 1], [0, 100_000, 20_000]]
    assert short == [b"a", f"{text} {text}".encode(), text.encode()]


def test_a_clash_of_hashes_changes_nothing(monkeypatch):
    texts = [text.encode() for text in made_up_texts()[:200]]
    expected = periodic_runs.mark_runs(texts)[1].tolist()
    monkeypatch.setattr(periodic_runs, "PRIME", 65537)
    assert periodic_runs.mark_runs(texts)[1].tolist() == expected


def test_every_row_gets_its_runs(spark):
    docs = odd_documents(spark)
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    assert all(row["runs"] == [] for row in rows)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
    long = spark.createDataFrame([(1, "x" * periodic_runs.BYTES_AT_ONCE, None, None)], SCHEMA)  # no text is left after it
    assert [row["runs"] for row in periodic_runs.collapse_runs(long).collect()] == [[]]
    repeated = spark.createDataFrame([(1, "so  it goes " * 5, None, None)], SCHEMA)
    row = periodic_runs.collapse_runs(repeated).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 15, 3)]
    assert row["collapsed"] == "so it goes"
