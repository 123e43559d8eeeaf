"""Test each pipeline stage on a synthetic corpus with injected duplicates and edge cases."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from reelmerge.llm.corpus import SCHEMAS
from tests.llm.support import (
    make_df,
    load_reference_tokenizer,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

PASSAGE = random_text(1_000, 60)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "a"
) -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


CLEAN_DOCS = [
    make_document(n, f"{random_text(n, 50)}\n{random_text(n + 500, 40)}", "abc"[n % 3])
    for n in range(60)
]
JUNK_DOCS = [make_document(100 + n, random_text(n, 80, "#$%&")) for n in range(20)]
INJECTED_DOCS = [
    make_document(200, CLEAN_DOCS[0][1]),
    make_document(201, f"{random_text(201, 40)}\n{PASSAGE}"),
    make_document(202, f"{PASSAGE}\n{random_text(202, 40)}"),
    make_document(203, CLEAN_DOCS[1][1].replace("\n", " ")),
    *[make_document(204, random_text(204, 90), None)] * 2,
    make_document(None, random_text(205, 90)),
    make_document(206, None),
    make_document(207, ""),
    make_document(208, random_text(208, 20_000)),
    make_document(209, CLEAN_DOCS[2][1] + " edited"),
]


def write_data_dir(spark, data_dir, docs: list[tuple]) -> str:
    labels = [(doc[0], 1, 0) for doc in CLEAN_DOCS[:40]] + [
        (doc[0], 0, 0) for doc in JUNK_DOCS[:12]
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    docs = CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS
    data_dir = write_data_dir(spark, tmp_path, docs)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = make_df(
            spark, stage_outputs[-1] if stage_outputs else docs, SCHEMAS["documents"]
        )
        stage_outputs.append(
            collect_rows(
                stage(
                    spark, with_clashing_columns(input_df, "keep", "copies"), data_dir
                )
            )
        )
    filtered, line_deduped, doc_deduped, mixed, segments = stage_outputs

    assert_same_rows(filtered, [doc for doc in CLEAN_DOCS + INJECTED_DOCS if doc[1]])
    assert_same_rows(
        line_deduped,
        [doc for doc in filtered if doc[0] != 202]
        + [make_document(202, random_text(202, 40))],
    )
    assert_same_rows(
        doc_deduped, {doc for doc in line_deduped if doc[0] not in (200, 203, 209)}
    )
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 3
    tokenizer = load_reference_tokenizer()
    expected = Counter(
        (doc[0], token) for doc in mixed for token in [*tokenizer.encode(doc[1]).ids, 2]
    )
    assert (
        Counter(
            (segment[0], token)
            for segment in segments
            for token in np.frombuffer(segment[4], "<u4")
        )
        == expected
    )
    assert (
        len({(row[0], row[7], row[1]) for row in segments})
        == len({(row[0], row[5]) for row in segments})
        == len(segments)
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), segments)


@pytest.mark.parametrize(("number", "rows"), [(1, 3), (2, 3), (3, 0), (4, 3)])
def test_downstream_stages_handle_null_and_empty_text(spark, number, rows):
    docs_df = make_df(
        spark,
        [make_document(1, None, None), make_document(2, ""), (None,) * 5],
        SCHEMAS["documents"],
    )
    assert corpus_pipeline.STAGES[number][1](spark, docs_df, "unused").count() == rows


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
