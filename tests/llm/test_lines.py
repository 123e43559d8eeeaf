"""Test line deduplication against a brute-force search over all runs of consecutive lines."""

import random

import pytest
from pyspark.sql import functions as F

from reelmerge.llm import lines as line_dedup
from reelmerge.llm.lines import (
    RunThreshold,
    line_pages,
    remove_repeated_runs,
    find_repeated_runs,
)
from tests.llm.support import make_df, random_text, with_clashing_columns, split_words
from tests.support import assert_same_rows, collect_rows


def brute_force_remove_repeated_runs(
    docs: list[tuple], threshold: RunThreshold = RunThreshold()
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        non_blank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if split_words(line)
        ]
        removed = set()
        for first in range(len(non_blank_lines)):
            for last in range(first, len(non_blank_lines)):
                run = tuple(line for _, line in non_blank_lines[first : last + 1])
                if run in seen and (
                    len(run) >= threshold.lines
                    or len(split_words(" ".join(run))) >= threshold.enough_words
                ):
                    removed.update(
                        range(
                            non_blank_lines[first][0],
                            [*non_blank_lines, (len(lines),)][last + 1][0],
                        )
                    )
                seen.add(run)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                sorted(removed),
            )
        )
    return result


def run_line_deduplication(
    docs_df, threshold: RunThreshold = RunThreshold()
) -> list[tuple]:
    return sorted(
        collect_rows(
            remove_repeated_runs(docs_df, threshold).select(
                "doc_id", "text", "removed_lines"
            )
        )
    )


def make_numbered_lines(prefix: str, count: int) -> list[str]:
    return [f"{prefix} {i}" for i in range(count)]


@pytest.mark.parametrize(
    ("rule", "page"),
    [(RunThreshold(1), 32), (RunThreshold(3, None), 4), (RunThreshold(5, 9), 3)],
)
def test_line_deduplication_matches_brute_force(spark, monkeypatch, rule, page):
    monkeypatch.setattr(line_dedup, "LINES_PER_PAGE", page)
    rng = random.Random(rule.lines)
    sample_lines = [
        "",
        " ",
        "a",
        "}",
        " a\r",
        "end",
        "else",
        "a longer line",
        "é" * 9,
        random_text(1, 9),
    ]
    doc_lines = [rng.choices(sample_lines, k=rng.randint(1, 25)) for _ in range(59)] + [
        ["again"] * 20
    ]
    doc_lines += [
        [f"own line {i}", *lines[2:-1], "tail"]
        for i, lines in enumerate(doc_lines[:20])
    ]
    docs = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in zip(rng.sample(range(500), 80), doc_lines)
    ]
    assert run_line_deduplication(
        make_df(spark, docs), rule
    ) == brute_force_remove_repeated_runs(docs, rule)


@pytest.mark.parametrize("window", [3, 7])
def test_fingerprints_have_expected_winnowing_density(spark, window):
    pages_df = line_pages(
        make_df(spark, [(1, "\n".join(make_numbered_lines("line", 20_000)))]),
        RunThreshold(window),
    )
    positions_df = (
        pages_df.select("start", F.explode("chosen").alias("offset"))
        .selectExpr("start + offset")
        .distinct()
    )
    assert positions_df.count() / 20_000 == pytest.approx(2 / (window + 1), rel=0.03)


def test_match_extends_to_full_run_and_reports_source(spark):
    run = make_numbered_lines("shared", 100)
    doc_lines = [
        [*make_numbered_lines(prefix, offset), *run, prefix]
        for prefix, offset in (("first", 5), ("next", 40), ("last", 0))
    ]
    runs_df = find_repeated_runs(make_df(spark, enumerate(map("\n".join, doc_lines))))
    result_df = runs_df.selectExpr(
        "key.doc_id", "first", "last", "source.doc_id AS source", "source_first"
    )
    assert_same_rows(result_df, [(1, 40, 139, 0, 5), (2, 0, 99, 0, 5)])


def test_short_line_is_removed_only_within_long_repeated_run(spark):
    passage = random_text(2, 50)
    docs = [
        (1, f"Yes.\n{passage}\nThe end."),
        (2, f"Mine.\nYes.\n\n{passage}\n \nOwn."),
        (3, "Yes.\nThe end."),
    ]
    assert run_line_deduplication(make_df(spark, docs)) == [
        (*docs[0], []),
        (2, "Mine.\nOwn.", [1, 2, 3, 4]),
        (*docs[2], []),
    ]


@pytest.mark.parametrize("weak_half", [0, 1])
def test_partial_hash_collisions_do_not_remove_distinct_lines(
    spark, monkeypatch, weak_half
):
    original_hash_strings = line_dedup.hash_strings
    monkeypatch.setattr(
        line_dedup,
        "hash_strings",
        lambda lines, half: original_hash_strings(lines, half)
        >> 62 * (half == weak_half),
    )
    docs = [
        (i, f"{random_text(i, 50)}\n{random_text(100 + i % 5, 50)}") for i in range(40)
    ]
    assert run_line_deduplication(
        make_df(spark, docs)
    ) == brute_force_remove_repeated_runs(docs)


def test_line_deduplication_edge_cases(spark):
    line = random_text(3, 60)
    long_text = "\n".join(make_numbered_lines("one of very many", 150_000))
    docs = [
        (None, line),
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, line),
        (4, line),
        (5, line),
        (5, f"other\n{line}"),
    ]
    docs += [(6, long_text), (7, f"{long_text}\nlast")]
    input_df = with_clashing_columns(make_df(spark, docs), "removed_lines", "lines")
    result_df = remove_repeated_runs(input_df)
    assert sorted(result_df.columns) == sorted(input_df.columns)
    assert_same_rows(
        result_df.selectExpr("doc_id", "text", "size(removed_lines)", "key"),
        [(*doc, 0, "spare") for doc in [*docs[:6], docs[8]]]
        + [
            (5, "", 1, "spare"),
            (5, "other", 1, "spare"),
            (7, "last", 150_000, "spare"),
        ],
    )


def test_handles_empty_input_and_blank_text(spark):
    assert run_line_deduplication(make_df(spark, [])) == []
    assert run_line_deduplication(make_df(spark, [(1, " ")])) == [(1, " ", [])]
