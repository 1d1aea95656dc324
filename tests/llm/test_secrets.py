"""All credentials here are made up for the tests."""

import random
import string

import pytest

from reviewflow.llm import secret_scan


@pytest.fixture(scope="module")
def ratio(spark):
    text = "The quick settings page shows every account name and the default values that a user can change at any time"
    docs = spark.createDataFrame([(i, text) for i in range(50)], "doc_id bigint, text string")
    return secret_scan.train_ratio(secret_scan.labelled_strings(docs, random_strings=1_000))


def found(text, ratio):
    return [(text[start:end], kind) for start, end, kind in secret_scan.find_secrets(text, ratio)]


def test_patterns_find_their_spans(ratio):
    assert found('é API_Key" : "abc-12/x" token=short', ratio) == [('API_Key" : "abc-12/x', "assign")]
    assert found("password = five5", ratio) == []
    assert found("AKIA" + "A1" * 8 + " AKIAA1", ratio) == [("AKIA" + "A1" * 8, "access")]
    digits = "0f" * 12
    assert found(f"{digits} {digits[1:]}", ratio)[0] == (digits, "hex")
    assert [kind for _, kind in found(f"secret:{digits}", ratio)] == ["assign", "hex"]


def test_held_out_random_strings_are_told_from_names(ratio):
    drawn = random.Random(5)
    keys = ["".join(drawn.choices(string.ascii_letters + string.digits, k=32)) for _ in range(300)]
    caught = sum(found(f"see {key}.", ratio) == [(key, "random")] for key in keys)
    assert caught >= 0.95 * len(keys)
    names = ["default_account_settings", "ChangeEveryAccountName", "shows/the/user/settings", "-" * 40, "2024-01-01/2024-12-31/names", "ACCOUNT_NAME_DEFAULT"]
    assert [name for name in names if found(name, ratio)] == []


def test_random_keys_are_found_from_16_characters_on_and_behind_ordinary_words(ratio):
    drawn = random.Random(6)
    keys = ["".join(drawn.choices(string.ascii_letters + string.digits, k=16)) for _ in range(300)]
    path = "shows/the/user/settings/and/the/default/account/name/"
    assert sum(found(f"see {key}.", ratio) == [(key, "random")] for key in keys) >= 0.95 * len(keys)
    assert sum(found(path + key, ratio) == [(key, "random")] for key in keys) >= 0.95 * len(keys)
    two = f"{path}{keys[0]}/{path}{keys[1]}/{path}"
    assert found(two, ratio) == [(keys[0], "random"), (keys[1], "random")]
    assert found("4094-0092-4358-9165 and user/settings/4094009243589165", ratio) == []
