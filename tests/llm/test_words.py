"""Test word splitting and hashing, using Python's built-in string methods as a reference."""

import itertools
import random

import numpy as np
import pyarrow as pa

from reelmerge.llm.words import hash_strings, split_words
from tests.llm.support import thue_morse


def test_split_words_matches_builtin_split():
    rng = random.Random(1)
    texts = [
        None,
        *(
            "".join(rng.choices("aZé\x00\x1c\xa0 \t\n\x0b\x0c\r", k=n % 9))
            for n in range(500)
        ),
    ]
    words, offsets = split_words(pa.array(["left out", *texts])[1:])
    actual = [
        words[start:stop].to_pylist() for start, stop in itertools.pairwise(offsets)
    ]
    assert actual == [(text or "").encode().lower().split() for text in texts]
    assert len(split_words(pa.array([], pa.string()))[0]) == 0


def test_hash_depends_on_every_byte_and_ignores_adjacent_values():
    values = [
        "",
        "\0",
        "\0" * 8,
        "\0" * 9,
        "aaaaaaaabbbbbbbb",
        "bbbbbbbbaaaaaaaa",
        thue_morse("ab"),
        thue_morse("ba"),
    ]
    values += ["x" * position + "y" + "x" * (30 - position) for position in range(31)]
    hashes = hash_strings(pa.array(values))
    assert len({*hashes, *hash_strings(pa.array(values), seed=1)}) == 2 * len(values)
    assert np.array_equal(
        hashes, [hash_strings(pa.array([value]))[0] for value in values]
    )
