"""Word hashes against splitting the text."""

import random

import pytest

from oddsmith.llm.grams import BLOCK, distinct, word_hashes


@pytest.mark.parametrize("letters", [b"ab \n", b"abcdefgh\t\x0b\x1c\x85\xa0 ", b"ab", b" ", b"a" * 3000 + b" ", b"a" * 5 * BLOCK + b" "])
@pytest.mark.parametrize("size", [0, 1, 5, BLOCK, 4 * BLOCK])
def test_equal_words_have_equal_hashes_and_others_differ(letters, size):
    text = bytes(random.Random(size).choices(letters, k=size))
    words, hashes = text.split(), word_hashes(text).tolist()
    assert len(words) == len(hashes)
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_distinct_values_are_sorted():
    assert distinct(word_hashes(b"b a b a")).tolist() == sorted(set(word_hashes(b"a b").tolist()))
    assert len(distinct(word_hashes(b""))) == 0
