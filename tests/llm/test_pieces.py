import random
from functools import lru_cache

import pytest

from reviewflow.llm import pieces


def best_sum(text, scores, unknown):
    @lru_cache(None)
    def best_from(start):
        if start == len(text):
            return 0.0
        sums = [scores[text[start:end]] + best_from(end) for end in range(start + 1, len(text) + 1) if text[start:end] in scores]
        return max(sums + ([] if text[start] in scores else [unknown + best_from(start + 1)]))

    return best_from(0)


def sum_of(ids, model):
    total, i = 0.0, 0
    while i < len(ids):
        if ids[i] >= 256:
            total, i = total + model.scores[ids[i]], i + 1
        else:  # a character in bytes counts once
            total, i = total + model.unknown, i + int(pieces.CHAR_WIDTHS[ids[i] >> 4])
    return total


@pytest.mark.parametrize("seed", range(40))
def test_best_split_against_all_splits(seed):
    drawn = random.Random(seed)
    scores = {"".join(drawn.choices("ab é漢", k=drawn.randint(1, 4))): -drawn.randint(1, 40) / 4 for _ in range(12)}
    model = pieces.PieceModel({p.replace(" ", "▁"): (256 + i, s) for i, (p, s) in enumerate(scores.items())}, list(range(256)))
    texts = ["".join(drawn.choices("ab é漢𝄞▁", k=drawn.randint(0, 12))) for _ in range(8)]
    for text, ids in zip(texts, model.encode(texts)):
        assert model.decode(ids) == text
        if text:
            assert sum_of(ids.tolist(), model) == pytest.approx(best_sum(" " + text, scores, model.unknown))


def test_double_array_holds_exactly_its_keys():
    keys = sorted({"".join(random.Random(i).choices("abc", k=i % 5 + 1)).encode(): i for i in range(80)}.items())
    base, check, ends = pieces.build_double_array(keys)

    def walk(key):
        state = 0
        for byte in key:
            following = base[state] + byte + 1
            if check[following] != state:
                return -1
            state = following
        return ends[state]

    assert [walk(key) for key, _ in keys] == [i for _, i in keys]
    assert walk(b"abcabc") == walk(b"d") == -1


def test_round_trip_with_a_public_vocabulary():
    model = pieces.load_pieces(pieces.default_model_file())
    texts = ["", " ", "  two  blanks ", "line\n\nline\t", "▁ marker", "漢字 𝄞 \x00", "word " * 500, "x" * 3_000]
    encoded = model.encode(texts)
    assert [model.decode(ids) for ids in encoded] == texts
    assert len(encoded[0]) == 0
    assert all((ids < 32_000).all() for ids in encoded)
