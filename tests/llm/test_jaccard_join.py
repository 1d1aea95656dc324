import random

import pytest

from reviewflow.llm import jaccard_join

from .rows import SCHEMA, made_up_words, odd_documents


def shingles_by_definition(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_definition(rows, width, percent):
    sets = {doc_id: shingles_by_definition(text, width) for doc_id, text, *_ in rows}
    root = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc_id: low if r == high else r for doc_id, r in root.items()}
    return sorted((doc_id, len(own), root[doc_id]) for doc_id, own in sets.items())


def made_up_families(families, copies, seed):
    """Texts with some words changed in each copy, from hardly any to a third, and a passage that many share."""
    drawn = random.Random(seed)
    passage, rows = made_up_words(40, seed), []
    for family in range(families):
        words = made_up_words(drawn.choice([3, 8, 30, 120, 300]), 1000 * seed + family).split()
        for _ in range(copies):
            copy = list(words)
            for _ in range(drawn.randint(0, len(words) // 20)):
                copy[drawn.randrange(len(copy))] = made_up_words(1, drawn.randrange(10**9))
            rows.append((len(rows) * 7 % 10_007, " ".join(copy) + (" " + passage if drawn.random() < 0.5 else ""), None, None))
    return rows


@pytest.mark.parametrize("part", [2_000_000, 15_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    monkeypatch.setattr(jaccard_join, "REGION_DOCUMENTS", part // 1_500)
    for rows, width, percent in ((made_up_families(30, 12, 1), 4, 85), (made_up_families(2, 150, 2), 2, 70)):
        found = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA), width, percent)
        assert sorted(map(tuple, found.collect())) == groups_by_definition(rows, width, percent)


def test_linked_sets_share_a_segment():
    drawn = random.Random(5)
    classes = jaccard_join.size_classes(85)
    for size in (7, 12, 40, 250, 3000):
        for seed in range(20):
            both = drawn.sample(range(2**60), size)
            changed = 15 * size // 100
            left, right = both[: size - changed // 2], both[changed - changed // 2 :]
            sets = [jaccard_join.np.array(sorted(side), "uint64") for side in (left, right)]
            keys = [set(jaccard_join.segment_keys(own, classes, 85, seed).tolist()) for own in sets]
            assert left == right or keys[0] & keys[1]


def test_keys_take_little_room():
    drawn = random.Random(6)
    classes = jaccard_join.size_classes(85)
    sets = [jaccard_join.np.array(sorted(drawn.sample(range(2**60), size)), "uint64") for size in range(100, 1000, 20)]
    assert 4 * sum(len(jaccard_join.segment_keys(own, classes, 85, 0)) for own in sets) < sum(map(len, sets))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = [tuple(row) for row in jaccard_join.similar_groups(docs).collect()]
    assert len(found) == docs.count()
    assert {row[0]: row[2] for row in found if row[0] is not None} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, -9: -9}
    assert jaccard_join.similar_groups(docs.limit(0)).collect() == []


def test_keys_are_not_moved_to_leave_copies_out(spark, monkeypatch, capsys):
    connected = jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: (links.explain(), connected(links))[1])
    docs = spark.createDataFrame(made_up_families(3, 4, 3) * 2, SCHEMA)
    assert jaccard_join.similar_groups(docs).count() == 24
    below_keys = capsys.readouterr().out.split("Generate explode(", 1)[1].split("Physical Plan")[0]
    assert "Join" not in below_keys


def test_copies_with_and_without_id_keep_their_links(spark):
    words = made_up_words(100, 9)
    rows = [(None, words, None, None), (5, words, None, None), (4, words, None, None), (None, words, None, None), (9, words + " end", None, None)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert [row["component_id"] for row in found] == [4] * 5
