"""Exact top-k maximum inner product search in descending norm order, with Cauchy-Schwarz pruning.

Candidates are range-partitioned by norm into bands, which are searched in rounds of increasing size.
A query terminates once its norm times the largest remaining norm is below its k-th score. Within a
task, vectors are rotated onto the singular vectors of all candidates, so that the leading components
contribute most of a score. Their partial inner product, plus the product of the two residual norms, is
an upper bound on the score. Partial sums are extended in stages for queries and candidates that still
have an unpruned pair, and only pairs that pass all stages are scored exactly. See Li et al., "FEXIPRO" (2017).
A candidate that would lose the tie-break must exceed the k-th score, so the bound also prunes duplicate vectors.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from reelmerge.llm.arrays import flatten_lists
from reelmerge.operators.frames import create_local_df
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import top_per_group
from reelmerge.workspace import materialize

# Scores that overflow are clamped to the int64 range and flagged with an ``excess`` of 1 or -1.
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint, excess bigint"
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# If the product of two norms is below this, no partial sum of the inner product overflows int64.
MAX_SAFE_PRODUCT = 2.0**62
# Caps the square rotation matrix, which is broadcast, at 8 MiB. Remaining components are not rotated.
ROTATED_COMPONENTS = 1_024
# Stages end at these cumulative fractions of the candidates' energy (squared norms), and at the last component.
STAGE_ENERGY_THRESHOLDS = (0.8, 0.95)
# A task loads one candidate band and one query block, each with about this many components and hits.
VALUES_PER_TASK = 1 << 21
# Tolerance for floating-point rounding in the bounds, relative to the product of the two norms.
BOUND_TOLERANCE = 1e-9
ROUND_GROWTH_FACTOR = 8
# Batches start small and double up to this size, so a query has a score threshold before it reaches a large batch.
CANDIDATES_PER_BATCH = 256
VECTORS_PER_BATCH = 2_048


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x), as a double to avoid overflow. Non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).when(
            F.abs(scaled) < float("inf"), scaled
        )

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    band_size: int | None = None,
    queries_per_task: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and a ``vector`` of whole numbers of any magnitude, as integers or doubles;
    other columns are ignored. Self-matches are excluded and ties go to the smaller id. A query with fewer
    than ``k`` candidates returns them all, so an empty input gives no rows. Rows with a null id, vector or
    component, or a non-finite norm, are dropped. Lower-dimensional vectors are zero-padded. Rows with the
    same id count as separate candidates, but queries are deduplicated by id, keeping the greatest vector.
    ``band_size`` and ``queries_per_task`` default to fit a memory budget and do not affect the result.

    Raises:
        OverflowError: if a score in the result overflows int64.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    top_k = _rank_hits(create_local_df(spark, [], StructType.fromDDL(HIT_SCHEMA)), k)
    candidates = _filter_valid_vectors(candidates, "candidates")
    n_candidates, width = candidates.agg(F.count("*"), F.max("width")).first()
    if not n_candidates:
        return top_k.drop("excess")
    band_size = band_size or VALUES_PER_TASK // (width + k) + 1
    queries_per_task = queries_per_task or VALUES_PER_TASK // (width + 3 * k) + 1
    by_norm = candidates.repartitionByRange(
        -(-n_candidates // band_size), F.desc("length"), "vec_id"
    )
    bands = materialize(by_norm.withColumn("band", F.spark_partition_id()), "bands")
    rotation = spark.sparkContext.broadcast(_fit_svd_rotation(bands, max(width, 1)))

    def search_tile(queries: pa.Table, band: pa.Table) -> pa.Table:
        return _search_tile(queries, band, k, *rotation.value)

    queries = _filter_valid_vectors(queries, "queries").groupBy(
        F.col("vec_id").alias("query_id")
    )
    queries = queries.agg(F.max(F.struct("vector", "length")).alias("query")).select(
        "query_id", "query.*"
    )
    for band_ids, max_norm in _plan_search_rounds(bands):
        floors = top_k.filter((F.col("rank") == k) & (F.col("score") > LOWEST))
        floors = floors.selectExpr("query_id", "score AS floor", "vec_id AS floor_id")
        can_improve = F.col("floor").isNull() | (
            F.col("length") * max_norm * (1 + BOUND_TOLERANCE) >= F.col("floor")
        )
        active = lookup_join(queries, floors, ["query_id"], "left").filter(can_improve)
        if not (n_active := active.count()):
            break
        hits = _build_tiles(
            active, bands, band_ids, -(-n_active // queries_per_task)
        ).applyInArrow(search_tile, HIT_SCHEMA)
        top_k = materialize(_rank_hits(hits.unionByName(top_k.drop("rank")), k), "best")
    if overflow := top_k.filter(F.col("excess") != 0).first():
        raise OverflowError(
            f"the inner product of {overflow.query_id} and {overflow.vec_id} does not fit 64 bits"
        )
    return top_k.drop("excess")


def _plan_search_rounds(bands: DataFrame) -> list[tuple[range, float]]:
    """Return each round's band range and maximum norm. The round count is logarithmic in the band count."""
    round_id = F.floor(F.log(float(ROUND_GROWTH_FACTOR), F.col("band") + 0.5))
    rounds = (
        bands.groupBy(round_id)
        .agg(F.min("band"), F.max("band"), F.max("length"))
        .collect()
    )
    return [
        (range(first, last + 1), max_norm)
        for _, first, last, max_norm in sorted(rounds)
    ]


def _filter_valid_vectors(vectors: DataFrame, label: str) -> DataFrame:
    """Return the valid vectors with their ``length`` (L2 norm) and ``width`` (dimension).

    Vectors are materialized before filtering to avoid recomputing them in every pass and every filter.
    """
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    dtype = (
        "bigint"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(f"array<{dtype}>")
    )
    with_norms = materialize(
        vectors.withColumns(
            {"length": F.sqrt(squared_norm), "width": F.array_size("vector")}
        ),
        label,
    )
    return with_norms.filter(
        F.col("vec_id").isNotNull() & (F.col("length") < float("inf"))
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(
        hits, ["query_id"], [F.desc("score"), F.desc("excess"), "vec_id"], k
    )
    return ranked.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score", "excess"
    )


def _build_tiles(queries: DataFrame, bands: DataFrame, band_ids: range, n_blocks: int):
    """Cogroup every query block with every candidate band in ``band_ids``."""
    block = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")
    band_id = F.explode(F.sequence(F.lit(band_ids.start), F.lit(band_ids.stop - 1)))
    query_tiles = queries.withColumn("block", block).withColumn("band", band_id)
    candidate_tiles = bands.filter(
        F.col("band").between(band_ids.start, band_ids.stop - 1)
    )
    candidate_tiles = candidate_tiles.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return query_tiles.groupBy("block", "band").cogroup(
        candidate_tiles.groupBy("block", "band")
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width``. Truncated components would only multiply zeros."""
    values, offsets = flatten_lists(vectors)
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    column = np.arange(len(values)) - offsets[row]
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[row[column < width], column[column < width]] = values[column < width]
    return matrix


def _fit_svd_rotation(
    candidates: DataFrame, width: int
) -> tuple[np.ndarray, list[int]]:
    """Return the candidates' right singular vectors, computed from their Gram matrix, and the stage boundaries."""
    n_rotated = min(width, ROTATED_COMPONENTS)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_rotated, n_rotated))
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_BATCH):
                matrix = _to_matrix(
                    batch["vector"][start : start + VECTORS_PER_BATCH], n_rotated
                ).astype(float)
                gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    cells = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    cells = (
        cells.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    energies, basis = np.linalg.eigh(
        cells["product"].to_numpy().reshape(n_rotated, n_rotated)
    )
    stage_ends = 1 + np.searchsorted(
        np.cumsum(energies[::-1]), np.multiply(STAGE_ENERGY_THRESHOLDS, energies.sum())
    )
    return basis[:, ::-1].copy(), sorted(
        {0, *stage_ends.clip(max=width).tolist(), width}
    )


class _Vectors(NamedTuple):
    """Original vectors and their norms, plus each stage's rotated components and residual norm bounds."""

    lengths: np.ndarray
    exact: np.ndarray
    stages: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, table: pa.Table, basis: np.ndarray, stage_offsets: list[int]
    ) -> "_Vectors":
        norms = table["length"].to_numpy()
        exact = _to_matrix(table["vector"].combine_chunks(), stage_offsets[-1])
        rotated = np.hstack([exact[:, : len(basis)] @ basis, exact[:, len(basis) :]])
        stages = [
            (rotated[:, a:b], np.linalg.norm(rotated[:, b:], axis=1))
            for a, b in itertools.pairwise(stage_offsets)
        ]
        return cls(
            norms,
            exact,
            [
                (part.copy(), np.hypot(residual, norms * BOUND_TOLERANCE**0.5))
                for part, residual in stages
            ],
        )


def _search_tile(
    queries: pa.Table,
    band: pa.Table,
    k: int,
    basis: np.ndarray,
    stage_offsets: list[int],
) -> pa.Table:
    """Return each query's top ``k`` hits in one band, excluding scores below its threshold (``floor``)."""
    band = band.sort_by([("length", "descending"), ("vec_id", "ascending")])
    candidate_vecs = _Vectors.of(band, basis, stage_offsets)
    hits = [np.empty((0, 4), np.int64)]
    for start in range(0, len(queries), VECTORS_PER_BATCH):
        batch = queries[start : start + VECTORS_PER_BATCH]
        hits.append(
            _search_band(
                batch,
                _Vectors.of(batch, basis, stage_offsets),
                band["vec_id"].to_numpy(),
                candidate_vecs,
                k,
            )
        )
    return pa.table(
        list(np.concatenate(hits).T.copy()), ["query_id", "vec_id", "score", "excess"]
    )


def _search_band(
    queries: pa.Table,
    query_vecs: _Vectors,
    ids: np.ndarray,
    candidate_vecs: _Vectors,
    k: int,
) -> np.ndarray:
    query_ids = queries["query_id"].to_numpy()
    floors = queries["floor"].fill_null(LOWEST).to_numpy().copy()
    floor_ids = queries["floor_id"].fill_null(HIGHEST).to_numpy().copy()
    # One row per hit: (query row index, candidate id, score, overflow flag).
    hits, start = np.empty((0, 4), np.int64), 0
    while start < len(ids):
        batch = np.arange(
            start, min(len(ids), start + min(max(start, k + 1), CANDIDATES_PER_BATCH))
        )
        start = start + len(batch)
        thresholds = np.where(floors > LOWEST, floors, -np.inf)
        active = np.flatnonzero(
            query_vecs.lengths
            * candidate_vecs.lengths[batch[0]]
            * (1 + BOUND_TOLERANCE)
            >= thresholds
        )
        if not active.size:
            break
        min_scores = thresholds[active, None] + (ids[batch] > floor_ids[active, None])
        rows, columns = _prune_by_upper_bound(
            query_vecs, candidate_vecs, active, batch, min_scores
        )
        is_not_self = query_ids[rows] != ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        scores, overflow_flags = _exact_scores(
            query_vecs, candidate_vecs, rows, columns
        )
        new_hits = np.column_stack([rows, ids[columns], scores, overflow_flags])[
            scores >= floors[rows]
        ]
        needs_rerank = np.isin(hits[:, 0], new_hits[:, 0], kind="table")
        reranked = _update_top_k(
            np.concatenate([hits[needs_rerank], new_hits]), k, floors, floor_ids
        )
        hits = np.concatenate([hits[~needs_rerank], reranked])
    return np.column_stack([query_ids[hits[:, 0]], hits[:, 1:]])


def _prune_by_upper_bound(
    query_vecs: _Vectors,
    candidate_vecs: _Vectors,
    rows: np.ndarray,
    columns: np.ndarray,
    min_scores: np.ndarray,
):
    """Return pairs whose upper bound reaches ``min_scores``, dropping fully pruned rows and columns at each stage."""
    for (left, left_residual), (right, right_residual) in zip(
        query_vecs.stages, candidate_vecs.stages
    ):
        min_scores -= left[rows] @ right[columns].T
        pair_mask = np.outer(left_residual[rows], right_residual[columns]) >= min_scores
        keep_rows = pair_mask.any(axis=1)
        keep_columns = pair_mask.any(axis=0)
        if not (keep_rows.all() and keep_columns.all()):
            rows = rows[keep_rows]
            columns = columns[keep_columns]
            indexer = np.ix_(keep_rows, keep_columns)
            min_scores = min_scores[indexer]
            pair_mask = pair_mask[indexer]
    keep_rows, keep_columns = np.nonzero(pair_mask)
    return rows[keep_rows], columns[keep_columns]


def _exact_scores(
    left: _Vectors, right: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's score and overflow flag, using arbitrary-precision integers where int64 could overflow."""
    result = np.zeros((2, len(rows)), np.int64)
    is_safe = (
        np.maximum(left.lengths[rows], 1) * np.maximum(right.lengths[columns], 1)
        < MAX_SAFE_PRODUCT
    )
    for pairs in np.array_split(
        np.flatnonzero(is_safe), len(rows) // VECTORS_PER_BATCH + 1
    ):
        operands = left.exact[rows[pairs]], right.exact[columns[pairs]]
        result[0, pairs] = np.einsum(
            "ij,ij->i", *operands, dtype=np.int64, casting="unsafe"
        )
    for pair in np.flatnonzero(~is_safe):
        score = sum(
            int(a) * int(b)
            for a, b in zip(left.exact[rows[pair]], right.exact[columns[pair]])
        )
        result[:, pair] = min(max(score, LOWEST), HIGHEST), (score > HIGHEST) - (
            score < LOWEST
        )
    return result


def _update_top_k(
    hits: np.ndarray, k: int, floors: np.ndarray, floor_ids: np.ndarray
) -> np.ndarray:
    """Return each query's top ``k`` hits, updating ``floors`` and ``floor_ids`` in place from its k-th hit, if any."""
    hits = hits[np.lexsort((hits[:, 1], ~hits[:, 3], ~hits[:, 2], hits[:, 0]))]
    rank = np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0])
    kth_hits = hits[rank == k - 1]
    floor_ids[kth_hits[:, 0]], floors[kth_hits[:, 0]] = kth_hits[:, 1], kth_hits[:, 2]
    return hits[rank < k]
