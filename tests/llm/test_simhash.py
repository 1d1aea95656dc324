import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from reviewflow.llm import simhash

from .rows import SCHEMA, made_up_words


def fingerprint_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    width = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ("", " \n", "One", "One two", "a b c a b c a b c", "É é\x0b\x1fÀ x y", made_up_words(300, 5)):
        assert simhash.simhash(text.encode(), 3) % 2**64 == fingerprint_by_definition(text)


def components_by_brute_force(points, distance):
    roots = list(range(len(points)))
    for _ in points:
        for i, point in enumerate(points):
            for j, other in enumerate(points):
                if (point ^ other).bit_count() <= distance:
                    roots[i] = min(roots[i], roots[j])
    return roots


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    drawn = random.Random(3)
    points = {drawn.getrandbits(64) for _ in range(12)}
    for _ in range(70):  # chains and clusters: flip one to three bits of earlier points
        point = drawn.choice(sorted(points))
        for bit in drawn.sample(range(64), drawn.randint(1, 3)):
            point ^= 1 << bit
        points.add(point)
    points = [p - 2**64 if p >= 2**63 else p for p in sorted(points)]
    for distance in (1, 2):
        distinct = spark.createDataFrame([(p,) for p in points], "fingerprint bigint")
        linked = [(points.index(r["left"]), points.index(r["right"])) for r in simhash.fingerprint_links(distinct, distance).collect()]
        roots = np.arange(len(points))
        left, right = np.array(linked).T
        roots = simhash.merge_labels(roots, left, right)
        assert roots.tolist() == components_by_brute_force([p % 2**64 for p in points], distance)


def test_tree_search_finds_every_pair():
    drawn = np.random.default_rng(1)
    points = np.unique(drawn.integers(0, 2**10, 300).astype(np.uint64))
    root = np.where(np.arange(len(points)) < 50, 0, 50)
    found = {(int(a), int(b)) for left, right in simhash.search_trees(points, root, 2) for a, b in zip(left, right)}
    near = {
        (i, j)
        for i in range(len(points))
        for j in range(i)
        if root[i] == root[j] and int(points[i] ^ points[j]).bit_count() <= 2
    }
    assert found == near


def test_one_document_of_each_group_stays(spark):
    text = made_up_words(4_000, 7)
    rows = [(i, f"{text} {i}", None, None) for i in (5, 3, 8)] + [(1, made_up_words(80, 8), None, None), (9, None, None, None), (7, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    near = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert near == {5: 3, 3: 3, 8: 3, 1: 1, 9: 7, 7: 7}
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()} == {3, 1, 7}
