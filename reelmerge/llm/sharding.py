"""Size-bounded sharding with extendible hashing. See Fagin, Nievergelt, Pippenger and Strong (1979).

Each shard contains the documents with a given hash prefix. A shard is split on its next bit only if it
exceeds the size limit, so all other shards keep their names and documents as the corpus grows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.rows import temp_column_name, with_struct_fields
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import with_group_row_index
from reelmerge.workspace import materialize

# The high bits of a hash come from the id and the rest from the text, so a heavily duplicated id can be split.
ID_BITS, TEXT_BITS = 40, 22
HASH_BITS = ID_BITS + TEXT_BITS
# Each scan of the hashes also precomputes byte counts for deeper splits, subject to both of these limits.
BITS_PER_PASS, CELLS_PER_PASS = 4, 1 << 20
# Caps the directory, which is broadcast at 17 bytes per entry. 100 TB in 64 MiB shards uses a quarter of the cap.
MAX_BUCKETS = 1 << 23


@dataclass(frozen=True)
class ShardDirectory:
    """Buckets covering the full hash space, each with a start hash, a prefix length and a size in bytes."""

    starts: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray
    max_bytes: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, hashes, "right") - 1

    def name(self, bucket: int) -> str:
        """Return the shard name: ``b`` followed by the bucket's binary prefix."""
        return (
            "b"
            + format(int(self.starts[bucket]), f"0{HASH_BITS}b")[: self.depths[bucket]]
        )


def document_hash() -> Column:
    id_bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint")), 64 - ID_BITS
    )
    return F.shiftleft(id_bits, TEXT_BITS) + F.shiftrightunsigned(
        F.xxhash64("text"), 64 - TEXT_BITS
    )


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def build_directory(docs: DataFrame, max_bytes: int) -> ShardDirectory:
    """Split buckets one bit at a time until each has at most ``max_bytes`` of UTF-8 text.

    Splitting stops early for a bucket with a single distinct hash (one oversized document or duplicate rows).
    Only per-prefix byte counts are collected. Raises ``ValueError`` if the limit requires too many buckets.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = materialize(
        docs.select(document_hash().alias("hash"), text_bytes().alias("bytes")),
        "hashes",
    )
    leaf_buckets: list[np.ndarray] = []
    starts = np.zeros(1, np.int64)
    histogram_depth = -1
    for depth in range(HASH_BITS + 1):
        if sum(map(len, leaf_buckets)) + len(starts) > MAX_BUCKETS:
            raise ValueError(
                f"shards of {max_bytes} bytes would be too many; raise the limit"
            )
        if depth > histogram_depth:
            lookahead_bits = min(
                BITS_PER_PASS, max(0, (CELLS_PER_PASS // len(starts)).bit_length() - 1)
            )
            histogram_depth = min(HASH_BITS, depth + lookahead_bits)
            histogram = _build_prefix_histogram(hashed, starts, depth, histogram_depth)
        width = 1 << (HASH_BITS - depth)
        sizes, has_single_hash = histogram.within(starts, starts + width)
        is_leaf = (sizes <= max_bytes) | has_single_hash
        leaf_buckets.append(
            np.column_stack([starts, np.full_like(starts, depth), sizes])[is_leaf]
        )
        if is_leaf.all():
            break
        starts = (starts[~is_leaf, None] + [0, width // 2]).ravel()
    buckets = np.concatenate(leaf_buckets)
    starts, depths, sizes = buckets[np.argsort(buckets[:, 0])].T
    return ShardDirectory(
        starts.copy(), depths.astype(np.int8), sizes.copy(), max_bytes
    )


@dataclass(frozen=True)
class _PrefixHistogram:
    """Minimum hash, maximum hash and preceding byte total for each non-empty fixed-length prefix, in sorted order."""

    lowest: np.ndarray
    highest: np.ndarray
    bytes_before: np.ndarray

    def within(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash range's byte count and whether it contains exactly one distinct hash."""
        first = np.searchsorted(self.lowest, starts)
        end = np.searchsorted(self.lowest, stops)
        has_single_hash = end - first == 1
        has_single_hash[has_single_hash] = (self.lowest == self.highest)[
            first[has_single_hash]
        ]
        return self.bytes_before[end] - self.bytes_before[first], has_single_hash


def _build_prefix_histogram(
    hashed: DataFrame, buckets: np.ndarray, depth: int, reach: int
) -> _PrefixHistogram:
    bucket_starts = hashed.sparkSession.createDataFrame(pa.table({"start": buckets}))
    start = F.shiftleft(F.shiftright("hash", HASH_BITS - depth), HASH_BITS - depth)
    prefix_stats = (
        hashed.join(F.broadcast(bucket_starts), start == F.col("start"), "semi")
        .groupBy(F.shiftright("hash", HASH_BITS - reach).alias("prefix"))
        .agg(
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
            F.sum("bytes").alias("bytes"),
        )
        .toArrow()
        .sort_by("prefix")
    )
    cumulative_bytes = np.concatenate(
        [[0], np.cumsum(prefix_stats["bytes"].to_numpy())]
    )
    return _PrefixHistogram(
        prefix_stats["lowest"].to_numpy(),
        prefix_stats["highest"].to_numpy(),
        cumulative_bytes,
    )


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add ``shard``, ``depth`` (prefix length in bits) and ``bytes`` (text size) columns to ``docs``.

    Null text counts as zero bytes, and a null id is hashed like any other. A document that exceeds the
    limit gets its own shard. Duplicate rows that together exceed the limit are numbered in an order derived
    from their other columns and split into overflow pages, named with a numeric suffix on the bucket name.
    Only those rows are shuffled, and assignments do not depend on input order or partitioning.
    """
    directory_broadcast = docs.sparkSession.sparkContext.broadcast(vars(directory))

    @F.arrow_udf("struct<shard: string, depth: int, overflows: boolean>")
    def find_shard(hashes: pa.Array) -> pa.Array:
        lookup = ShardDirectory(**directory_broadcast.value)
        buckets, inverse = np.unique(
            lookup.find(hashes.to_numpy()), return_inverse=True
        )
        names = pa.array(map(lookup.name, buckets), pa.string())
        columns = [
            names,
            lookup.depths[buckets].astype(np.int32),
            lookup.sizes[buckets] > lookup.max_bytes,
        ]
        return pa.StructArray.from_arrays(
            columns, ["shard", "depth", "overflows"]
        ).take(inverse)

    sharded = docs.select(
        F.struct("*").alias("row"),
        text_bytes().alias("bytes"),
        find_shard(document_hash()).alias("found"),
    )
    sharded = sharded.select("row", "bytes", "found.*")
    if directory.sizes.max() > directory.max_bytes:
        sharded = sharded.filter("NOT overflows").unionByName(
            _assign_overflow_pages(sharded.filter("overflows"), directory.max_bytes)
        )
    temp_col = temp_column_name()
    sharded = sharded.select(
        "row.*", F.struct("shard", "depth", "bytes").alias(temp_col)
    )
    return with_struct_fields(sharded, F.col(temp_col)).drop(temp_col)


def _assign_overflow_pages(sharded: DataFrame, max_bytes: int) -> DataFrame:
    numbered = with_group_row_index(
        sharded, ["shard"], [F.xxhash64(F.col("row").cast("string"))], "place"
    )
    rows_per_page = numbered.groupBy("shard").agg(
        F.expr(f"greatest(1, {max_bytes:d} div max(bytes)) AS per_page")
    )
    shard = F.concat_ws("-", "shard", F.expr("nullif(place div per_page, 0)"))
    return (
        lookup_join(numbered, rows_per_page, ["shard"])
        .withColumn("shard", shard)
        .select(*sharded.columns)
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per shard under ``path/shard=<name>`` and return the table read back.

    ``path`` must not already exist. Text is shuffled once and each shard is sorted by id. Empty input
    writes no shards. See ``build_directory`` and ``assign_shards`` for the size limit and its edge cases.
    """
    sharded = assign_shards(docs, build_directory(docs, max_bytes))
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    ).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
