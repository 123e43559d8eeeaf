"""Test source mixing against hand-computed targets and sampling rates solved by bisection."""

import math
import random
import re
from collections import defaultdict

import pytest

from reelmerge.llm import jobs, mixing
from reelmerge.llm.mixing import fixed_weights, plan_mix, explode_copies, cyclic_weights
from tests.llm.support import make_df, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    get_sample_data_dir,
)

DOC_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def generate_corpus(doc_counts: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(5)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (n, "w " * math.ceil(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]


def solve_rates_by_bisection(sizes: list[int], target: float) -> list[float]:
    low, high = -50.0, 2.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [min(3, math.exp(min(tilt * size, 2))) for size in sizes]
        low, high = (
            (tilt, high)
            if sum(rate * size for rate, size in zip(rates, sizes)) < target
            else (low, tilt)
        )
    return rates


def test_rates_follow_exponential_tilt_and_copies_meet_targets(spark):
    docs = generate_corpus({"hot": 1_500, "small": 130, "other": 300, None: 200})
    plan_df = plan_mix(
        make_df(spark, docs, DOC_WITH_SOURCE_SCHEMA),
        fixed_weights({"hot": 2, "small": 1, None: 1.2}, others=1.5),
    )
    rows_by_source = defaultdict(list)
    for source, *values in collect_rows(
        plan_df.select("source", "size", "target", "rate", "copies")
    ):
        rows_by_source[source].append(values)
    for sizes, targets, rates, copies in (
        zip(*rows) for rows in rows_by_source.values()
    ):
        assert rates == pytest.approx(
            solve_rates_by_bisection(sizes, targets[0]), abs=0.01
        )
        assert sum(
            size * n_copies for size, n_copies in zip(sizes, copies)
        ) == pytest.approx(targets[0], rel=0.002)
        assert all(0 <= n_copies <= 3 for n_copies in copies)
        assert sum(
            abs(n_copies - rate) < 1 for n_copies, rate in zip(copies, rates)
        ) > 0.95 * len(rates)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(plan_df))

    reordered_plan_df = plan_mix(
        make_df(spark, docs[::-1], DOC_WITH_SOURCE_SCHEMA, 7),
        fixed_weights({"hot": 2, "small": 1, None: 1.2}, others=1.5),
    )
    assert_same_rows(
        reordered_plan_df.select("doc_id", "copies"), plan_df.select("doc_id", "copies")
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 10, "a": 60, "b": 700, "é": 200, None: 30}
    docs = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    plan_df = plan_mix(
        make_df(spark, docs, DOC_WITH_SOURCE_SCHEMA), cyclic_weights([5, 2, 1])
    )
    # "B" is capped immediately, null after receiving B's excess, and "a" after receiving the excess of both.
    # The remaining 700 words are split 1:5.
    expected = [
        ("B", 10, 30.0),
        ("a", 60, 180.0),
        ("b", 700, 700 / 6),
        ("é", 200, 3_500 / 6),
        (None, 30, 90.0),
    ]
    assert_same_rows(
        plan_df.select("source", "source_size", "target").distinct(), expected
    )


def test_mixing_edge_cases(spark):
    docs = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y", "a"),
        (3, "x\xa0y z", "a"),
        (3, "x\xa0y z", "a"),
    ]
    docs += [(4, "", "wordless"), (5, "w " * 300_000, "unwanted"), (5, "w", None)]
    input_df = with_clashing_columns(
        make_df(spark, docs, DOC_WITH_SOURCE_SCHEMA), "copies", "tilt"
    )
    plan_df = plan_mix(input_df, fixed_weights({"unwanted": -1}, others=1))
    expected = [
        (1, 0, 18.0, 0),
        (2, 0, 18.0, 0),
        (None, 2, 18.0, 3),
        (3, 2, 18.0, 3),
        (3, 2, 18.0, 3),
    ]
    expected += [(4, 0, 0.0, 0), (5, 300_000, 0.0, 0), (5, 1, 3.0, 3)]
    assert_same_rows(plan_df.select("doc_id", "size", "target", "copies"), expected)
    exploded_df = explode_copies(plan_df).select("doc_id", "copy", "key")
    assert_same_rows(
        exploded_df,
        [(doc_id, copy, "spare") for doc_id in (None, 3, 3, 5) for copy in range(3)],
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(
        make_df(spark, [], DOC_WITH_SOURCE_SCHEMA), cyclic_weights([1])
    ).isEmpty()


def test_sample_corpus_sources_meet_targets_within_tolerance(spark):
    mixed_df = jobs.mix_sources(spark, get_sample_data_dir("sf0.01"))
    totals = collect_rows(
        mixed_df.groupBy("source", "source_size", "target").sum("taken")
    )
    assert sum(row[2] for row in totals) == pytest.approx(sum(row[1] for row in totals))
    assert all(
        sampled_size == pytest.approx(target, rel=0.01)
        for _, _, target, sampled_size in totals
    )


def test_raises_when_rates_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="2 sources"):
        plan_mix(
            make_df(spark, generate_corpus({"a": 20, "b": 20}), DOC_WITH_SOURCE_SCHEMA),
            fixed_weights({"a": 3, "b": 1}),
        )
