"""Pack tokenised documents into fixed-length training sequences, splitting only those that are too long."""

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_batch_slices,
)
from reelmerge.llm.bin_completion import pack_sizes
from reelmerge.llm.tokens import Encoder, read_tokenizer, make_encoder_getter

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Larger batches of text have a higher share of repeated words.
ENCODE_BATCH_BYTES = 3 << 20
# Maximum number of copies of a row that one task generates.
COPIES_PER_LOT = 1_024


def pack_documents(
    docs: DataFrame,
    end_id: int,
    sequence_length: int = 1024,
    tokenizer_path: str | None = None,
    pool_size: int = 16_384,
    steps_per_piece: int = 8,
    separated_copies: int = 4,
) -> DataFrame:
    """Tokenise and pack ``docs``, returning one row per piece with its ``ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``; null text is treated as empty.
    Documents longer than ``sequence_length`` are split into pieces of that length, of which the first may
    be shorter. ``piece`` is the zero-based index, ``start`` is the token offset in the document, and ``ids``
    holds little-endian uint32 values. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives empty output.

    Identical rows, such as those from an upsampled mix, are tokenised once and numbered from 0 in ``copy``.
    They are assigned to pools round-robin, so copies never share a sequence unless their count exceeds
    both ``separated_copies`` and the number of pools.

    Pieces are hash-partitioned into pools of about ``pool_size``, each with a representative length
    distribution, and one task packs each pool by bin completion. ``steps_per_piece`` bounds the search,
    which returns the best packing found and is never worse than best fit. Token ids are shuffled once,
    and the pieces of a sequence are output contiguously and in order. Ties are broken by id.
    """
    definition = read_tokenizer(tokenizer_path)
    get_encoder = make_encoder_getter(docs.sparkSession, definition)
    shuffle_dtype = _narrowest_id_type(definition, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], ENCODE_BATCH_BYTES):
                yield _tokenize_and_split(
                    batch[rows], encoder, end_id, sequence_length, shuffle_dtype
                )
            release_memory()

    def pack(pool: pa.Table) -> pa.Table:
        packed = _pack_pool(
            pool,
            sequence_length,
            shuffle_dtype,
            steps_per_piece * max(len(pool), pool_size // 4),
        )
        release_memory()
        return packed

    texts, max_copies = _deduplicate_texts(
        docs.select(F.col("doc_id").cast("bigint"), "text")
    )
    n_docs, n_bytes = docs.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    # Use upper bounds: each document has at most one short piece, and each token covers at least one byte.
    n_short_pools = max(1, -(-n_docs // pool_size), min(max_copies, separated_copies))
    n_full_pools = n_bytes // (sequence_length * pool_size) + 1
    pool_hash = F.shiftright(F.xxhash64("row_hash", "piece"), 1) + F.col("copy")
    is_short = F.col("length") < sequence_length
    pool_id = F.when(is_short, F.pmod(pool_hash, F.lit(n_short_pools))).otherwise(
        n_short_pools + F.pmod(pool_hash, F.lit(n_full_pools))
    )
    return (
        texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
        .mapInArrow(
            tokenize_batches,
            f"{PIECE_SCHEMA}, row_hash bigint, first_copy bigint, last_copy bigint",
        )
        .withColumn("copy", F.explode(F.sequence("first_copy", "last_copy")))
        .withColumn("pool", pool_id)
        .drop("first_copy", "last_copy")
        .groupBy("pool")
        .applyInArrow(
            pack, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint, copy bigint"
        )
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Collapse identical rows into ``first_copy`` to ``last_copy`` ranges. Also return the maximum row count per id."""
    max_rows_per_id = (
        texts.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    )
    first_copy = F.col("first_copy")
    n_copies = F.col("count")
    if max_rows_per_id <= 1:
        return (
            texts.withColumns(
                dict.fromkeys(["first_copy", "last_copy"], F.lit(0).cast("bigint"))
            ),
            max_rows_per_id,
        )
    range_starts = F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(COPIES_PER_LOT)))
    ranges = (
        texts.groupBy("doc_id", "text").count().withColumn("first_copy", range_starts)
    )
    ranges = ranges.withColumn(
        "last_copy", F.least(first_copy + COPIES_PER_LOT, n_copies) - 1
    ).drop("count")
    return (
        ranges.repartition("doc_id", "text", first_copy)
        if max_rows_per_id > COPIES_PER_LOT
        else ranges
    ), max_rows_per_id


def _narrowest_id_type(definition: str, end_id: int) -> str:
    config = json.loads(definition)
    vocab_size = len(config["model"]["vocab"]) + len(config.get("added_tokens", []))
    return "<u2" if max(vocab_size, end_id) < 1 << 16 else "<u4"


def _ids_to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    byte_offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )


def _tokenize_and_split(
    docs: pa.RecordBatch, encoder: Encoder, end_id: int, length: int, id_type: str
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // length)
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    piece_idx = concat_ranges(np.zeros(len(docs), np.int64), n_pieces)
    ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * length
    lengths = np.minimum(length, ends)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _ids_to_binary_array(ids, lengths),
            **{
                name: docs[name].take(doc_idx)
                for name in ("row_hash", "first_copy", "last_copy")
            },
        }
    )


def _pack_pool(pool: pa.Table, capacity: int, id_type: str, max_steps: int) -> pa.Table:
    lengths = pool["length"].to_numpy()
    order = pool.drop_columns("ids").append_column("row", [np.arange(len(pool))])
    order = order.sort_by(
        [(name, "descending") for name in ("doc_id", "row_hash", "copy", "piece")]
    )
    rows_by_length = defaultdict(list)
    for row, length in zip(order["row"].to_pylist(), order["length"].to_pylist()):
        rows_by_length[length].append(row)

    bins = pack_sizes(lengths, capacity, max_steps)
    rows = np.array([rows_by_length[size].pop() for sizes in bins for size in sizes])
    sequence_idx = np.repeat(np.arange(len(bins)), [len(sizes) for sizes in bins])
    starts = lengths_to_offsets(lengths[rows])[:-1]
    packed = pool.drop_columns("ids").take(rows)
    return pa.table(
        {
            **{name: packed[name] for name in ("doc_id", "piece", "start", "length")},
            "ids": _ids_to_binary_array(
                _scatter_token_ids(
                    pool["ids"], starts[np.argsort(rows)], lengths.sum(), id_type
                ),
                lengths[rows],
            ),
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_idx,
            "offset": starts - starts[np.searchsorted(sequence_idx, sequence_idx)],
            "copy": packed["copy"],
        }
    )


def _scatter_token_ids(
    pieces: pa.ChunkedArray, starts: np.ndarray, n_tokens: int, id_type: str
) -> np.ndarray:
    """Write each piece's ids into a uint32 array at its start offset, without an intermediate copy of the pool."""
    ids = np.empty(n_tokens, "<u4")
    for piece, start in zip(pieces, starts.tolist()):
        piece_tokens = np.frombuffer(piece.as_buffer(), id_type)
        ids[start : start + len(piece_tokens)] = piece_tokens
    return ids
