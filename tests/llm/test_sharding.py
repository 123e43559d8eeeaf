"""Test extendible hashing against recursive splitting, and shard file round trips."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmerge.llm import jobs, sharding
from reelmerge.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    document_hash,
    text_bytes,
    write_shards,
)
from tests.llm.support import make_df, random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir

DOCS = [(doc_id, random_text(doc_id, 1 + doc_id % 50)) for doc_id in range(1_500)]


def assign_shards_recursively(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(size for _, _, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in rows}
    buckets = {
        bit: [row for row in rows if f"{row[1]:0{HASH_BITS}b}".startswith(prefix + bit)]
        for bit in "01"
    }
    return assign_shards_recursively(
        buckets["0"], max_bytes, prefix + "0"
    ) | assign_shards_recursively(buckets["1"], max_bytes, prefix + "1")


def collect_shard_assignments(docs_df, max_bytes: int) -> dict[int, str]:
    return dict(
        collect_rows(
            assign_shards(docs_df, build_directory(docs_df, max_bytes)).select(
                "doc_id", "shard"
            )
        )
    )


@pytest.mark.parametrize("limit", [150, 6_000, 10**6])
def test_only_oversized_buckets_are_split(spark, limit):
    docs_df = make_df(spark, DOCS)
    hashed_rows = collect_rows(docs_df.select("doc_id", document_hash(), text_bytes()))
    assert collect_shard_assignments(docs_df, limit) == assign_shards_recursively(
        hashed_rows, limit
    )


def test_most_shard_assignments_are_stable_as_corpus_grows(spark):
    before = collect_shard_assignments(make_df(spark, DOCS[:1_400]), 5_000)
    after = collect_shard_assignments(make_df(spark, DOCS), 5_000)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0.7
        < sum(after[doc_id] == shard for doc_id, shard in before.items()) / len(before)
        < 1
    )


def test_shard_files_contain_all_rows_and_respect_size_limit(spark, tmp_path):
    docs = [*DOCS[:100], (None, "no id"), (None, None), (200, ""), (201, "é" * 200_000)]
    docs += [(202, "one row, very many times")] * 700 + [
        (203, random_text(seed, 20)) for seed in range(100)
    ]
    docs_df = with_clashing_columns(make_df(spark, docs), "shard", "bytes")
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 2_000)
    assert_same_rows(
        written_df.select("doc_id", "text", "hash"), [(*doc, "spare") for doc in docs]
    )
    sizes, counts = Counter(), Counter()
    for shard, text in collect_rows(written_df.select("shard", "text")):
        sizes[shard] += len((text or "").encode())
        counts[shard] += 1
    assert [(size, counts[shard]) for shard, size in sizes.items() if size > 2_000] == [
        (400_000, 1)
    ]
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(sizes)


def test_sharding_duplicate_rows_is_independent_of_partitioning(spark):
    rows = [(1, "ten bytes.", i % 5) for i in range(12)]
    input_dfs = [
        make_df(spark, rows, "doc_id bigint, text string, other int", partitions)
        for partitions in (1, 4)
    ]
    results = [
        collect_rows(
            assign_shards(df, build_directory(df, 60)).select("shard", "other")
        )
        for df in input_dfs
    ]
    assert_same_rows(*results)
    assert Counter(shard for shard, _ in results[0]) == {"b": 6, "b-1": 6}


def test_sample_corpus_is_split_into_multiple_shards(spark):
    shards_df = (
        jobs.shard_documents(spark, get_sample_data_dir("sf0.1"))
        .groupBy("shard")
        .agg(F.sum("bytes"))
    )
    sizes = [size for _, size in collect_rows(shards_df)]
    assert len(sizes) > 1 and max(sizes) <= jobs.SHARD_BYTES


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(make_df(spark, []), str(tmp_path / "shards"), 100).isEmpty()


def test_directory_scales_to_100_terabytes(spark, monkeypatch):
    # Each synthetic row represents all documents that share a 21-bit hash prefix.
    monkeypatch.setattr(
        sharding, "document_hash", lambda: F.shiftleft("id", HASH_BITS - 21)
    )
    monkeypatch.setattr(
        sharding, "text_bytes", lambda: F.lit(10**14 >> 21).cast("bigint")
    )
    directory = build_directory(spark.range(1 << 21), 64 << 20)
    assert len(directory.starts) == 1 << 21 and set(directory.depths) == {21}
    assert (
        directory.sizes.max() <= 64 << 20
        and directory.sizes.sum() == 10**14 >> 21 << 21
    )


def test_shard_assignments_are_independent_of_pass_size(spark, monkeypatch):
    docs_df = make_df(spark, DOCS)
    expected = collect_shard_assignments(docs_df, 6_000)
    monkeypatch.setattr(sharding, "CELLS_PER_PASS", 8)
    assert collect_shard_assignments(docs_df, 6_000) == expected


def test_rejects_directory_exceeding_max_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BUCKETS", 100)
    with pytest.raises(ValueError, match="too many"):
        build_directory(make_df(spark, DOCS), 150)
