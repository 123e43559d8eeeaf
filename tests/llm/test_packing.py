"""Test encoding against the reference tokenizer, bin completion against brute force, and packing round trips."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmerge.llm import jobs, packing, tokens
from reelmerge.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from reelmerge.llm.packing import pack_documents
from tests.llm.support import (
    make_df,
    load_reference_tokenizer,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "s",
    "re",
    "'",
    ".",
    ",",
    "!",
    "<",
    "1",
    "é",
]


def test_per_word_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    definition = tokens.read_tokenizer()
    reference_tokenizer = load_reference_tokenizer()
    rng = random.Random(1)
    assert tokens.supports_word_splitting(definition)
    encoder = tokens.Encoder(definition, by_words=True)
    for _ in range(10):
        texts = [
            "".join(rng.choices([*FRAGMENTS, "中", "<|endoftext|>"], k=size % 14))
            for size in range(400)
        ]
        token_ids, offsets = encoder.encode(pa.array([*texts, None]))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in [*texts, ""]
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_invalid_utf8_is_encoded_as_replacement_character():
    token_ids, _ = tokens.Encoder(tokens.read_tokenizer(), by_words=True).encode(
        pa.array([b"one \xff two"])
    )
    assert token_ids.tolist() == load_reference_tokenizer().encode("one � two").ids


def brute_force_min_bins(sizes: list[int], capacity: int, loads: tuple = ()) -> int:
    if not sizes:
        return len(loads)
    size, remaining = sizes[0], sizes[1:]
    choices = {
        tuple(sorted((*loads[:index], load + size, *loads[index + 1 :])))
        for index, load in enumerate(loads)
        if load + size <= capacity
    }
    return min(
        brute_force_min_bins(remaining, capacity, choice)
        for choice in choices | {(*loads, size)}
    )


def test_bin_completion_is_optimal_and_often_beats_best_fit():
    rng, n_improved = random.Random(2), 0
    for _ in range(900):
        sizes = sorted(
            (rng.randint(4, 17) for _ in range(rng.randint(0, 9))), reverse=True
        )
        bins, counts = pack_sizes(np.array(sizes, int), 30, 10**6), np.bincount(
            np.array(sizes, int), minlength=31
        )
        assert sorted(size for sizes in bins for size in sizes) == sorted(sizes)
        assert all(sum(sizes) <= 30 for sizes in bins)
        assert (
            bin_count_lower_bound(counts, 30)
            <= len(bins)
            == brute_force_min_bins(sizes, 30)
        )
        n_improved += len(bins) < len(best_fit_decreasing(counts, 30))
    assert n_improved > 3


@pytest.mark.parametrize("max_steps", [0, 50, 5_000])
def test_step_limited_search_keeps_all_items_and_is_no_worse_than_best_fit(max_steps):
    sizes = np.random.default_rng(3).integers(20, 45, 600)
    bins = pack_sizes(sizes, 100, max_steps)
    assert Counter(size for sizes in bins for size in sizes) == Counter(sizes)
    assert max(map(sum, bins)) <= 100 and len(bins) <= len(
        best_fit_decreasing(np.bincount(sizes, minlength=101), 100)
    )


def assert_valid_packing(
    chunks: list[tuple], docs: list[tuple], seq_len: int, tokenizer
) -> int:
    """Assert that the chunks match the tokenized documents and are packed without gaps. Return the sequence count."""
    expected = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = [
            0,
            *range((len(token_ids) - 1) % seq_len + 1, len(token_ids) + 1, seq_len),
        ]
        expected += [
            (doc_id, i, start, end - start, tuple(token_ids[start:end]))
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    assert Counter(
        (*row[:4], tuple(np.frombuffer(row[4], "<u4"))) for row in chunks
    ) == Counter(expected)
    token_counts = defaultdict(int)
    for *_, size, _, sequence_id, offset, _ in sorted(chunks, key=lambda row: row[5:]):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += size
    assert max(token_counts.values()) <= seq_len
    return len(token_counts)


def test_edge_case_documents_round_trip_across_pools(spark):
    docs = [(doc_id, random_text(doc_id, doc_id % 40)) for doc_id in range(300)]
    docs += [
        (300, None),
        (301, ""),
        (None, "no id"),
        (5, "another text"),
        (302, random_text(0, 30_000)),
        *[(303, "x")] * 90,
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_df(spark, docs), "piece", "ids"),
        2,
        64,
        pool_size=100,
    )
    chunks = collect_rows(packed_df)
    n_sequences = assert_valid_packing(chunks, docs, 64, load_reference_tokenizer())
    assert n_sequences <= sum(row[3] for row in chunks) / 64 * 1.01
    assert len({row[5] >> 32 for row in chunks if row[0] == 303}) > 1


def test_copies_are_numbered_and_packed_into_separate_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "COPIES_PER_LOT", 3)
    copies = [
        (doc_id, copy_index)
        for doc_id in range(120)
        for copy_index in range(1 + doc_id % 4)
    ]
    docs = [(doc_id, random_text(doc_id, doc_id % 30)) for doc_id, _ in copies]
    chunks = collect_rows(pack_documents(make_df(spark, docs), 2, 64))
    assert_valid_packing(chunks, docs, 64, load_reference_tokenizer())
    assert sorted((row[0], row[7]) for row in chunks if row[1] == 0) == copies
    assert (
        len({(row[0], row[7], row[1]) for row in chunks})
        == len({(row[0], row[5]) for row in chunks})
        == len(chunks)
    )


def test_packing_is_independent_of_partitioning(spark):
    docs = [
        (doc_id, random_text(doc_id, 5 + doc_id % 3))
        for doc_id in [*range(200), *range(30), *range(9)]
    ]
    assert_same_rows(
        *[
            pack_documents(make_df(spark, docs, partitions=n), 2, 64, pool_size=64)
            for n in (1, 5)
        ]
    )


def test_non_byte_level_tokenizer_encodes_whole_texts(spark):
    docs = [(1, "Two  WORDS."), (2, random_text(1, 50)), (3, None)]
    filename = "word_bpe_49k.json"
    packed_df = pack_documents(
        make_df(spark, docs), 2, 32, os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
    assert_valid_packing(
        collect_rows(packed_df), docs, 32, load_reference_tokenizer(filename)
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_df(spark, []), 2).isEmpty()


def test_sample_corpus_sequence_count_is_near_lower_bound(spark):
    chunks = jobs.pack_sequences(spark, get_sample_data_dir("sf0.01")).toArrow()
    assert (
        len(set(chunks["sequence_id"].to_pylist()))
        <= math.ceil(sum(chunks["length"].to_pylist()) / 1024) * 1.003
    )
