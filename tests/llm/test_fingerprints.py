"""Test winnowing against a brute-force reference and verify its match guarantees."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmerge.llm import fingerprints
from reelmerge.llm.arrays import RollingHash, to_code_points
from reelmerge.llm.fingerprints import (
    serialize_fingerprint,
    compute_fingerprint,
    parse_fingerprint,
    fingerprint_similarity,
    shared_hash_positions,
    winnow,
)
from tests.llm.support import make_df, random_text
from tests.support import collect_rows


def winnow_by_brute_force(text: str, k: int, window: int) -> list[tuple[int, int]]:
    k, hasher = min(k, len(text)), RollingHash()
    kgrams = (
        [text[start : start + k] for start in range(len(text) - k + 1)] if text else []
    )
    hashes = [int(hasher.grams(to_code_points(kgram), k)[0]) for kgram in kgrams]
    sort_keys = [
        (value >> fingerprints.POSITION_BITS, -position)
        for position, value in enumerate(hashes)
    ]
    window_starts = range(max(len(hashes) - window + 1, min(len(hashes), 1)))
    selected_positions = {
        -min(sort_keys[start : start + window])[1] for start in window_starts
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (2, 4), (3, 7), (20, 31)])
def test_every_window_selects_its_rightmost_minimum(monkeypatch, k, window):
    monkeypatch.setattr(fingerprints, "WINDOWS_PER_STEP", 16)
    rng = random.Random(k)
    for length in [*range(12), 49, 50, 51, 300]:
        for alphabet in ("a", "ab", "abc \N{GRINNING FACE}"):
            text = "".join(rng.choices(alphabet, k=length))
            hashes, positions = winnow(to_code_points(text), k, window, RollingHash())
            assert list(
                zip(hashes.tolist(), positions.tolist())
            ) == winnow_by_brute_force(text, k, window)


def compare_fingerprints(spark, pairs: list[tuple]) -> list[tuple]:
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    texts_df = make_df(spark, rows, "id int, hashes string, positions string")
    fingerprints_df = texts_df.select(
        "id",
        compute_fingerprint("hashes").alias("left"),
        compute_fingerprint("positions").alias("right"),
    )
    left, right = F.col("left"), F.col("right")
    return collect_rows(
        fingerprints_df.orderBy("id").select(
            fingerprint_similarity(left, right), shared_hash_positions(left, right)
        )
    )


def test_finds_matches_at_guarantee_threshold_but_not_below_noise_threshold(spark):
    def make_overlapping_pair(seed: int, length: int) -> tuple[str, str]:
        passage = random_text(seed, 40)[:length]
        left = (
            f"{random_text(seed, seed, 'qrs')}1{passage}2{random_text(seed, 9, 'qrs')}"
        )
        return left, f"{random_text(seed, 30, 'é中z')}3{passage}4"

    pairs = [
        make_overlapping_pair(seed, length) for length in (50, 19) for seed in range(40)
    ]
    results = compare_fingerprints(spark, pairs)
    assert all(matches for _, matches in results[:40]) and not any(
        matches for _, matches in results[40:]
    )
    for (left, right), (_, matches) in zip(pairs, results):
        assert all(
            left[match["left"] :][:20] == right[match["right"] :][:20]
            for match in matches
        )


def test_similarity_edge_cases(spark):
    long_text = random_text(1, 300_000)
    pairs = [
        (None, ""),
        ("ab", "ab"),
        (long_text, long_text),
        ("", "a"),
        ("ab", "Ab"),
        (long_text, long_text[::-1]),
    ]
    scores = [
        score
        for score, _ in compare_fingerprints(
            spark, [*pairs, (long_text, long_text[: len(long_text) // 2])]
        )
    ]
    assert np.allclose(scores, [1, 1, 1, 0, 0, 0, 0.5], atol=0.01)
    assert compare_fingerprints(spark, []) == []


def test_fingerprint_serialization_round_trip(spark):
    docs_df = make_df(
        spark, enumerate([None, "", "a", random_text(1, 400), random_text(2, 100_000)])
    )
    serialized_df = docs_df.select(
        compute_fingerprint("text").alias("selected")
    ).withColumn("written", serialize_fingerprint(F.col("selected")))
    for original, serialized, parsed in collect_rows(
        serialized_df.withColumn("read", parse_fingerprint("written"))
    ):
        entries = [
            f"{position}:{value % 2**64:X}"
            for position, value in zip(original["positions"], original["hashes"])
        ]
        assert parsed == original and serialized == " ".join(entries)
