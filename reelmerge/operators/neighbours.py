"""Approximate k-nearest-neighbour search for low-dimensional points.

Points that are close in space are usually close along a Z-order curve, and shifted copies of the curve
compensate for its discontinuities (Chan, "Closest-point problems simplified on the RAM", 2002).
Points are sorted along each curve and split into overlapping slices, in which each point is compared
with a fixed-size window of adjacent points. Work is linear in the number of points, even if most of
them coincide, and the result does not depend on how Spark partitions them.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.operators.frames import union_all
from reelmerge.operators.ranking import with_row_number
from reelmerge.schemas import DOUBLE, schema_of

# Coordinates are expected to be standardised; larger magnitudes are clamped to the curve's outer cells.
EXTENT = 16.0
SLICE_ROWS = 8_192


def nearest_neighbours(
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    curves: int = 3,
    reach: int = 128,
) -> DataFrame:
    """Return ``k`` approximate ``neighbour`` ids per ``id``, with their exact ``distance`` and 1-based ``position``.

    ``points`` is read several times, so it should be materialized or checkpointed. ``reach`` is the minimum
    number of points examined on either side along each curve, and must be at least ``k``.
    """
    id_type = points.schema["id"].dataType
    z_order_df = union_all(
        points.withColumns(
            {"_curve": F.lit(curve), "_z": _z_order(coordinates, curve / curves)}
        )
        for curve in range(curves)
    )
    row_number = F.col("_place")
    slices = F.sequence(
        F.floor((row_number - reach) / SLICE_ROWS),
        F.floor((row_number + reach) / SLICE_ROWS),
    )
    candidates_df = (
        with_row_number(z_order_df, ["_curve", "_z", *coordinates, "id"], "_place")
        .withColumn("_slice", F.explode(slices))
        .withColumn("_is_own", F.col("_slice") == F.floor(row_number / SLICE_ROWS))
        .groupBy("_curve", "_slice")
        .applyInArrow(
            _make_slice_search(coordinates, k, reach),
            schema_of(id=id_type, neighbour=id_type, distance=DOUBLE),
        )
    )
    # A point has at most k candidates per curve.
    nearest = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    )
    return (
        candidates_df.groupBy("id")
        .agg(nearest.alias("nearest"))
        .select("id", F.posexplode("nearest").alias("index", "found"))
        .select(
            "id",
            (F.col("index") + 1).alias("position"),
            "found.neighbour",
            "found.distance",
        )
    )


def _z_order(coordinates: Sequence[str], shift: float) -> Column:
    """Interleave the bits of the coordinates, after offsetting each by ``shift`` times the coordinate range."""
    bits = 63 // len(coordinates)
    cells = [
        F.floor(
            (
                F.greatest(F.least(F.col(name) / EXTENT, F.lit(1)), F.lit(-1))
                + 1
                + 2 * shift
            )
            / 4
            * (2**bits - 1)
        )
        for name in coordinates
    ]
    # Parsing a cell's binary digits in base 2^dimensions leaves gaps for the bits of the other dimensions.
    spread_bits = [
        F.conv(F.bin(cell), 2 ** len(coordinates), 10).cast("bigint") for cell in cells
    ]
    return reduce(lambda acc, x: acc * 2 + x, spread_bits)


def _make_slice_search(
    coordinates: Sequence[str], k: int, reach: int
) -> Callable[[pa.Table], pa.Table]:
    def search_slice(points: pa.Table) -> pa.Table:
        """Find neighbours for the slice's own points. Overlap from adjacent slices only supplies candidates."""
        points = points.sort_by("_place")
        axes = [points[name].to_numpy() for name in coordinates]
        top_n = min(k, len(points) - 1)
        all_queries = np.flatnonzero(points["_is_own"].to_numpy())
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start in range(0, len(all_queries) if top_n > 0 else 0, reach):
            queries = all_queries[start : start + reach]
            candidates = np.arange(
                max(queries[0] - reach, 0), min(queries[-1] + reach + 1, len(points))
            )
            sq_dists = sum(
                (axis[queries, None] - axis[candidates]) ** 2 for axis in axes
            )
            sq_dists[queries[:, None] == candidates] = np.inf
            top = np.argpartition(sq_dists, top_n - 1)[:, :top_n]
            results.append(
                (
                    queries.repeat(top_n),
                    candidates[top].ravel(),
                    np.take_along_axis(sq_dists, top, 1).ravel(),
                )
            )
        queries, candidates, sq_dists = map(np.concatenate, zip(*results))
        ids = points["id"]
        return pa.table(
            {
                "id": ids.take(queries),
                "neighbour": ids.take(candidates),
                "distance": np.sqrt(sq_dists),
            }
        )

    return search_slice
