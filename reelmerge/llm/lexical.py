"""Exact top-k document retrieval for a set of query items, using dense matrix multiplication.

Scoring uses integer BM25: the sum, over an item's distinct terms, of the term's *weight* (inverse
document frequency) times its *impact* (saturated, length-normalised term frequency) in the document.

1. Items are split into size-limited batches, and each batch's vocabulary is broadcast.
2. One pass over the texts counts those terms in each document. Corpus statistics come from the counts.
3. Each task multiplies item tiles by document tiles, using only the terms of the items in the tile.
   BLAS computes in float64, which is exact because tile width is limited to keep sums below 2^53.
4. Each task emits only its top-k documents per item, so neither texts nor postings are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmerge.llm.arrays import SLICE_BYTES, flatten_lists, iter_batch_slices
from reelmerge.llm.words import NON_ALPHANUMERIC_BYTES, split_words
from reelmerge.operators.frames import create_local_df, union_all
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import with_cumulative_sums, top_per_group
from reelmerge.workspace import materialize

# Target size of a batch's postings. Items are never split, so the last item may push a batch over this size.
BATCH_BYTES = 32 << 20
BYTES_PER_POSTING = 24
ITEMS_PER_TILE = 256
DOCUMENTS_PER_TILE = 1_024
TERMS_PER_TILE = 2_048
# float64 represents every integer below this limit exactly.
FLOAT64_EXACT_INT_LIMIT = 1 << 53
WEIGHT_SCALE, IMPACT_SCALE = 1_000, 1_000_000


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} is out of range")

    def length_percents(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        # Use Python integers: on a large corpus the product overflows int64, even though the quotient fits.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, length_percents: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency component, scaled to between 0 and ``IMPACT_SCALE``."""
        scaled_counts = 1_000 * counts.astype(np.int64)
        return (
            IMPACT_SCALE
            * scaled_counts
            // (scaled_counts + self.k1_tenths * length_percents)
        )


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int,
    scoring: BM25Params = BM25Params(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Items have an ``item_id`` and a ``text``. Terms are runs of ASCII alphanumeric or non-ASCII
    characters, with A-Z lowercased, and are compared by value rather than by hash. Ties go to the
    smaller ``doc_id``. Null texts, texts without terms and documents with a null ID never match and
    are excluded from corpus statistics. Every other row counts as a separate document, including
    duplicates. Items with the same ID, including null, are merged into one item with all their terms.
    Other columns are ignored, and an empty input returns no rows. Documents are scanned once per batch
    of items; the batch size does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    postings = _build_postings(items, batch_bytes)
    schema = StructType(
        [postings.schema["item_id"], *StructType.fromDDL("doc_id bigint, score bigint")]
    )
    batches = [
        postings.filter(F.col("batch") == row.batch)
        for row in postings.select("batch").distinct().collect()
    ]
    hits = [
        _search_batch(batch.toArrow(), docs, k, scoring, schema) for batch in batches
    ]
    hits = union_all(hits or [create_local_df(docs.sparkSession, [], schema)])
    ranked = top_per_group(hits, ["item_id"], [F.desc("score"), "doc_id"], k)
    return ranked.select("item_id", F.col("position").alias("rank"), "doc_id", "score")


def _build_postings(items: DataFrame, batch_bytes: int) -> DataFrame:
    """Return one row per distinct (``item_id``, ``term``) pair, with the item's assigned ``batch``."""

    @F.arrow_udf("array<binary>")
    def tokenize(texts: pa.Array) -> pa.Array:
        terms, offsets = split_words(texts, NON_ALPHANUMERIC_BYTES)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), terms.cast(pa.binary())
        )

    # Wrap the ID in a struct to make the join key null-safe.
    postings = items.select(
        F.struct("item_id").alias("item"), F.explode(tokenize("text")).alias("term")
    )
    postings = materialize(postings.distinct(), "item-terms")
    sizes = postings.groupBy("item").agg(
        F.sum(F.octet_length("term") + BYTES_PER_POSTING).alias("bytes")
    )
    sizes = with_cumulative_sums(
        sizes.withColumn("draw", F.xxhash64("item")), [], ["draw", "item"], ["bytes"]
    )
    batches = sizes.select(
        "item", F.expr(f"bytes_below div {batch_bytes:d}").alias("batch")
    )
    return materialize(
        lookup_join(postings, batches, ["item"]).select(
            "item.item_id", "term", "batch"
        ),
        "item-batches",
    )


def _search_batch(
    postings: pa.Table, docs: DataFrame, k: int, scoring: BM25Params, schema: StructType
) -> DataFrame:
    """Return each partition's top ``k`` documents for every item in one batch."""
    sc = docs.sparkSession.sparkContext
    items, terms = (
        pc.dictionary_encode(postings[name].combine_chunks(), "encode")
        for name in ("item_id", "term")
    )
    broadcast_vocabulary = sc.broadcast(terms.dictionary.cast(pa.large_binary()))
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    term_counts = texts.mapInArrow(
        lambda batches: _count_terms(batches, broadcast_vocabulary.value),
        "doc_id bigint, length bigint, terms array<int>, counts array<int>",
    )
    term_counts = materialize(term_counts, "term-counts")

    n_documents, n_terms = term_counts.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    doc_freq_table = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(terms.dictionary))
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    weights = np.floor(
        WEIGHT_SCALE * np.log((2 * n_documents + 2) / (2 * doc_freqs + 1))
    )
    broadcast_queries = sc.broadcast(
        (items.dictionary, items.indices.to_numpy(), terms.indices.to_numpy(), weights)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *query_arrays = broadcast_queries.value
        tiles = list(_iter_item_tiles(*query_arrays, k))
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_TILE):
                doc_tile = _DocumentTile(
                    batch[start : start + DOCUMENTS_PER_TILE],
                    scoring,
                    n_documents,
                    n_terms,
                )
                for tile in tiles:
                    tile.keep_best(tile.scores(doc_tile), doc_tile.ids)
        for tile_idx, tile in enumerate(tiles):
            rows, doc_ids, scores = tile.best.T.copy()
            yield pa.record_batch(
                [item_ids.take(tile_idx * ITEMS_PER_TILE + rows), doc_ids, scores],
                schema.names,
            )

    return term_counts.filter(F.size("terms") > 0).mapInArrow(search_partition, schema)


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``length`` in terms and its term frequencies over ``vocabulary``."""
    for batch in batches:
        # Each lookup rebuilds the vocabulary index, so use slices at least that large to amortise the cost.
        for rows in iter_batch_slices(
            batch["text"], max(SLICE_BYTES, vocabulary.nbytes)
        ):
            words, word_offsets = split_words(
                batch["text"][rows], NON_ALPHANUMERIC_BYTES
            )
            terms = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
            row_keys = np.arange(len(word_offsets)) << 32
            keys, counts = np.unique(
                (np.repeat(row_keys[:-1], np.diff(word_offsets)) + terms)[terms >= 0],
                return_counts=True,
            )
            offsets = np.searchsorted(keys, row_keys).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (keys, counts)
            ]
            yield pa.record_batch(
                [batch["doc_id"][rows], np.diff(word_offsets), *list_arrays],
                ["doc_id", "length", "terms", "counts"],
            )


class _DocumentTile:
    """Sparse BM25 impacts for a block of documents, indexed by document row and position in ``vocabulary``."""

    def __init__(
        self, docs: pa.RecordBatch, scoring: BM25Params, n_documents: int, n_terms: int
    ) -> None:
        terms, offsets = flatten_lists(docs["terms"])
        self.ids = docs["doc_id"].to_numpy()
        self.rows = np.repeat(np.arange(len(docs)), np.diff(offsets))
        encoded = pa.array(terms).dictionary_encode()
        self.vocabulary = encoded.dictionary.to_numpy()
        self.places = encoded.indices.to_numpy()
        length_percents = scoring.length_percents(
            docs["length"].to_numpy(), n_documents, n_terms
        )
        self.impacts = scoring.impacts(
            flatten_lists(docs["counts"])[0], length_percents[self.rows]
        )


class _ItemTile:
    """Term weights for a block of items. ``best`` holds each item's top-k hits as (item row, document ID, score)."""

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> None:
        self.vocabulary, self.columns = np.unique(terms, return_inverse=True)
        self.rows = rows
        self.weights = weights[terms]
        self.k = k
        self.width = min(
            TERMS_PER_TILE,
            (FLOAT64_EXACT_INT_LIMIT - 1)
            // (max(1, int(self.weights.max())) * IMPACT_SCALE),
        )
        self.best = np.empty((0, 3), np.int64)
        self.floors = np.ones(rows.max() + 1, np.int64)

    def scores(self, documents: _DocumentTile) -> np.ndarray:
        indices = np.searchsorted(self.vocabulary, documents.vocabulary)
        columns = np.where(
            self.vocabulary.take(indices, mode="clip") == documents.vocabulary,
            indices,
            -1,
        )
        columns = columns[documents.places]
        scores = np.zeros((len(self.floors), len(documents.ids)), np.int64)
        for start in range(0, len(self.vocabulary), self.width):
            width = min(self.width, len(self.vocabulary) - start)
            weights = _to_dense_matrix(
                self.rows, self.columns - start, self.weights, (len(self.floors), width)
            )
            impacts = _to_dense_matrix(
                documents.rows,
                columns - start,
                documents.impacts,
                (len(documents.ids), width),
            )
            scores += (weights @ impacts.T).astype(np.int64)
        return scores

    def keep_best(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Update each item's top-k hits, merging all documents that reach its k-th score before breaking ties by ID."""
        if len(doc_ids) >= self.k:
            self.floors = np.maximum(
                self.floors, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        rows, columns = np.nonzero(scores >= self.floors[:, None])
        hits = np.concatenate(
            [
                self.best,
                np.column_stack([rows, doc_ids[columns], scores[rows, columns]]),
            ]
        )
        hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
        ranks = np.arange(1, len(hits) + 1) - np.searchsorted(hits[:, 0], hits[:, 0])
        self.floors[hits[ranks == self.k, 0]] = hits[ranks == self.k, 2]
        self.best = hits[ranks <= self.k]


def _iter_item_tiles(
    items: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
) -> Iterator[_ItemTile]:
    order = np.argsort(items, kind="stable")
    for posting_idx in np.split(
        order, np.flatnonzero(np.diff(items[order] // ITEMS_PER_TILE)) + 1
    ):
        yield _ItemTile(
            items[posting_idx] % ITEMS_PER_TILE, terms[posting_idx], weights, k
        )


def _to_dense_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a dense float64 matrix from sparse (COO) entries, dropping those whose column is out of bounds."""
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix = np.zeros(shape)
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
