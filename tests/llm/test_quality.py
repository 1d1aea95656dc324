import base64
import random

import zstandard

from reviewflow.llm import quality

from .rows import made_up_words

PROSE = (
    "The river had risen during the night, and by morning the lower fields lay under water. Farmers led their cattle "
    "to the hill behind the church, where the schoolmaster counted heads and handed out bread. Nobody could remember "
    "a flood so early in the year; the old miller said that he had seen one as a boy, but his sister laughed at him.\n"
)


def repeats_by_definition(words, width=5):
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    inside = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(width)}
    return len(inside)


def test_repeated_words_by_definition():
    drawn = random.Random(2)
    for length in (0, 4, 5, 6, 40, 120):
        words = drawn.choices([b"a", b"b"], k=length) + [b"c"] + drawn.choices([b"a", b"b", b"d"], k=length)
        assert quality.repeated_words(words) == repeats_by_definition(words)


def test_duplicate_lines_need_a_word_and_must_be_equal():
    assert quality.duplicate_lines(b"a\n\n\na\n a\n \nb\na") == 2


def test_bands_keep_prose_and_reject_noise_and_drones():
    compressor = zstandard.ZstdCompressor(level=3)
    noise = base64.b64encode(random.Random(1).randbytes(9_000))
    assert quality.compresses_well(PROSE.encode(), compressor)
    assert not quality.compresses_well(noise, compressor)
    assert not quality.compresses_well(b"buy now " * 900, compressor)


def test_a_spoilt_chunk_inside_a_long_clean_text_is_found():
    compressor = zstandard.ZstdCompressor(level=3)
    clean = made_up_words(20_000, 3).encode()
    assert quality.compresses_well(clean, compressor)
    assert not quality.compresses_well(clean[:50_000] + b"ha " * 3_000 + clean[50_000:], compressor)


def test_noise_at_the_end_of_a_long_clean_text_is_found():
    compressor = zstandard.ZstdCompressor(level=3)
    clean = made_up_words(1_000, 3).encode()[:4_200]
    noise = base64.b64encode(random.Random(4).randbytes(2_925))  # made up for the test
    assert quality.compresses_well(clean, compressor)
    assert quality.in_band(clean + noise, compressor)
    assert not quality.compresses_well(clean + noise, compressor)
