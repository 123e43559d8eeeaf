"""Test the language model's token counts, probability normalization and generalization to unseen text."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reelmerge.llm import jobs, maxent
from reelmerge.llm.maxent import train_language_model
from tests.llm.support import make_df, random_text, with_clashing_columns, split_words
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(word.encode().lower() for word in split_words(text)), None]


def brute_force_base_scores(train_docs: list[tuple], docs: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    result = []
    for doc_id, text in docs:
        token_freqs = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(math.log10(n + 1) for n in token_freqs) - len(
            token_freqs
        ) * math.log10(counts.total() + len(counts) + 1)
        result.append(
            (doc_id, len(token_freqs), sum(n > 0 for n in token_freqs), base_score)
        )
    return result


def generate_sentences(seed: int, verb_offset: int = 0, object_offset: int = 0) -> str:
    """Generate synthetic text where each subject determines its verb, and each verb the object two words later."""
    rng, words = random.Random(seed), []
    for _ in range(30):
        subject = rng.randrange(8)
        verb = (subject + verb_offset) % 8
        words += [
            f"subject{subject}",
            f"verb{verb}",
            f"filler{rng.randrange(40)}",
            f"object{(verb + object_offset) % 8}",
        ]
    return " ".join([*words, f"once{seed}"])


TRAINING_DOCS = [(seed, generate_sentences(seed)) for seed in range(1_500)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_df(spark, TRAINING_DOCS), hash_bits=11)


def scores(spark, model, texts: list[str]) -> np.ndarray:
    scored_df = model.score(make_df(spark, enumerate(texts))).orderBy("doc_id")
    return np.array(collect_rows(scored_df.select("score", "base_score")))


def test_unseen_grammatical_text_scores_higher_than_ungrammatical(spark, model):
    texts = [
        generate_sentences(seed, *offsets)
        for offsets in [(0, 0), (1, 0), (0, 1)]
        for seed in range(5_000, 5_020)
    ]
    grammatical, wrong_verbs, wrong_objects = np.split(scores(spark, model, texts), 3)
    assert (grammatical[:, 0] > 0.6 * grammatical[:, 1]).all()
    assert (grammatical[:, 0] > wrong_verbs[:, 0] + 20).all() and (
        grammatical[:, 0] > wrong_objects[:, 0] + 10
    ).all()


def test_next_token_probabilities_sum_to_one(model):
    network = maxent._Network(model.classes, model.weights)
    n_ids = model.classes.rare + 1
    for context in ([], [5], [9, n_ids - 1, 3, 60]):
        ids = np.array([[*context, token] for token in range(n_ids)])
        probs = np.ones(ids.size)
        for batch_slice, output in network._steps(
            ids.ravel(), np.arange(n_ids + 1) * ids.shape[1]
        ):
            np.multiply.at(
                probs[batch_slice], output.tokens, output.chances.ravel()[output.taken]
            )
        assert probs.reshape(ids.shape)[:, -1].sum() == pytest.approx(1, abs=1e-5)


def test_zero_weight_model_matches_unigram_baseline(spark, model):
    results = scores(
        spark,
        replace(model, weights=0 * model.weights),
        [generate_sentences(1), "once3 once3 unheard", ""],
    )
    assert np.allclose(results[:, 0], results[:, 1], rtol=1e-6)


def test_model_is_independent_of_row_order(spark, model):
    retrained_model = train_language_model(
        make_df(spark, TRAINING_DOCS[::-1], partitions=5), hash_bits=11
    )
    assert model.train_tokens > 2 * 3 * maxent.TOKENS_PER_ROW << 11 and np.array_equal(
        retrained_model.weights, model.weights
    )


@pytest.mark.parametrize("head_size", [3, 1 << 17])
def test_head_and_tail_token_counts_are_exact_on_edge_cases(spark, head_size):
    train_docs = [
        (1, None),
        (2, ""),
        (None, "The\tTHE é É"),
        *[(3, "x" * 99 + " a\xa0b")] * 2,
        (4, "a " * 50_000),
    ]
    train_docs += [(10 + i, random_text(i, 30, "abc")) for i in range(50)]
    docs = [
        *train_docs,
        (3, "other text"),
        (5, random_text(99, 200_000, "abcd")),
        (None, None),
    ]
    model = train_language_model(
        with_clashing_columns(make_df(spark, train_docs)), 10, head_size, rounds=1
    )
    result = model.score(
        with_clashing_columns(make_df(spark, docs), "word", "n_tokens")
    ).toArrow()
    assert_same_rows(
        result.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        brute_force_base_scores(train_docs, docs),
    )
    assert model.train_tokens == sum(len(tokenize(text)) for _, text in train_docs)
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())
    assert set(result["word"].to_pylist()) == {"spare"}


def test_scoring_and_training_handle_empty_input(spark, model):
    assert model.score(make_df(spark, [])).isEmpty()
    empty_model = train_language_model(make_df(spark, []), hash_bits=8, rounds=1)
    assert collect_rows(empty_model.score(make_df(spark, [(1, "a b")]))) == [
        (1, "a b", 3, 0, 0.0, 0.0)
    ]


def test_held_out_likelihood_exceeds_unigram_baseline(spark):
    held_out = (
        jobs.score_likelihood(spark, get_sample_data_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
    assert (held_out.score > held_out.base_score).mean() > 0.95
