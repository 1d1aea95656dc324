import random

import pytest

from reviewflow.llm import token_counts


def by_walking(parts, rule, encoding):
    """Give every token to parts by its own bytes, one after another."""
    owner = [i for i, part in enumerate(parts) for _ in part.encode()]
    counts, at = [0.0] * len(parts), 0
    for token in encoding.encode_ordinary("".join(parts)):
        mine = owner[at : at + len(encoding.decode_single_token_bytes(token))]
        at += len(mine)
        for i in [mine[0]] if rule == "first" else [mine[-1]] if rule == "last" else mine:
            counts[i] += 1 / len(mine) if rule == "share" else 1
    return counts


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_every_token_goes_where_its_characters_lie(spark, rule):
    drawn = random.Random(6)
    rows = [(i, ["".join(drawn.choices("the end é漢\n", k=drawn.randint(0, 9))) for _ in range(drawn.randint(1, 6))]) for i in range(30)]
    counted = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id bigint, parts array<string>"), token_counts.default_rank_file(), rule)
    found = {r["doc_id"]: r for r in counted.collect()}
    with open(token_counts.default_rank_file(), "rb") as file:
        encoding, _ = token_counts.encoding_of(file.read())
    for i, parts in rows:
        assert found[i]["part_tokens"] == pytest.approx(by_walking(parts, rule, encoding))
        assert sum(found[i]["part_tokens"]) == pytest.approx(found[i]["n_tokens"])


def test_an_unknown_rule_is_refused(spark):
    with pytest.raises(ValueError):
        token_counts.count_tokens(spark.range(1), token_counts.default_rank_file(), "middle")


def test_long_rows_of_blanks_are_counted():
    with open(token_counts.default_rank_file(), "rb") as file:
        encoding, lengths = token_counts.encoding_of(file.read())
    for blank in (" ", "\n", "\u3000", " \n"):
        for before, after in (("", ""), ("a b ", "c d"), ("x!", "\n"), ("", ".5"), ("one", "")):
            text = before + blank * 1500 + after
            assert token_counts.encode(encoding, text) == encoding.encode_ordinary(text)
        text = "start" + blank * 2_000_000 + "end"
        assert lengths[token_counts.encode(encoding, text)].sum() == len(text.encode())
