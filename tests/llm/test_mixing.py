import pytest

from reviewflow.llm import mixing

from .rows import made_up_words


def targets_by_rounds(sizes, weights, epochs):
    """Share out, clamp what is above its cap, and share the rest again until nothing is."""
    capped = {}
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        free = {s: w for s, w in weights.items() if s not in capped}
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: epochs * sizes[s] for s, share in shares.items() if share > epochs * sizes[s]}
        if not above:
            return capped | shares
        capped |= above


@pytest.mark.parametrize("sizes", [[10, 10, 1_000], [1, 2, 3, 4, 5_000, 70], [5], [100, 100, 100], [0, 50, 900]])
def test_targets_against_repeated_sharing(spark, sizes):
    named = {chr(97 + i): size for i, size in enumerate(sizes)}
    weights = {source: i % 3 + 1 for i, source in enumerate(named)}
    sources = spark.createDataFrame(list(named.items()), "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.fill_targets(mixing.cycled_weights(sources)).collect()}
    assert found == pytest.approx(targets_by_rounds(named, weights, 3))


def test_sources_come_near_their_targets(spark):
    rows = [(i, made_up_words(20 + i % 60, i), "abc"[min(i % 10, 2)]) for i in range(1_500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = mixing.mix_copies(docs).selectExpr("doc.source AS source", "size * copies AS taken", "target", "copies").cache()
    for r in taken.groupBy("source").agg({"taken": "sum", "target": "max", "copies": "max"}).collect():
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.02)
        assert r["max(copies)"] <= 3
    again = mixing.mix_copies(docs.repartition(7)).selectExpr("doc.doc_id", "copies").collect()
    assert sorted(again) == sorted(mixing.mix_copies(docs).selectExpr("doc.doc_id", "copies").collect())
