"""Full outer join of several tables on a shared key, with hot keys salted across many tasks.

Adaptive query execution (AQE) cannot split a skewed partition of a full outer join, and does not detect a
key whose few input rows fan out. The merge therefore counts rows per key first, and maps each hot key to a
grid of *cells* with one axis per table (Afrati and Ullman, "Optimizing Joins in a Map-Reduce Environment",
2010). Each table's rows are salted along its own axis and replicated along the others, and the join
runs on key and cell, so each combination of rows is produced in exactly one cell. Every other key
has a single cell in the same joins, so the joins read each table once.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelmerge.operators.frames import create_local_df, union_all
from reelmerge.workspace import materialize

ROWS_PER_CELL = 10_000
# Approximate limit on cells per key. A key that would exceed it gets larger cells.
MAX_CELLS = 65_536
# Limits the size of the hot key broadcast. Less skewed keys stay in one cell, which does not affect the result.
MAX_HOT_KEYS = 10_000
# Target input rows per task for the non-hot keys of a skewed merge. The shuffle partition count limits the tasks.
ROWS_PER_TASK = 100_000


def outer_merge(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Full outer join the tables on ``keys``, with nulls for tables that lack a key.

    A row with a null in its join key is kept unmatched. Rows are not deduplicated. Apart from the
    keys, the tables must not share column names. Each table is computed once, eagerly, and
    materialized in shared storage; use ``MaterializedTables`` to reuse that copy across merges.
    ``rows_per_cell`` does not affect the result.
    """
    return MaterializedTables(tables).merge(keys, rows_per_cell=rows_per_cell)


class MaterializedTables:
    """Tables materialized once in shared storage for reuse across merges."""

    def __init__(self, tables: Sequence[DataFrame]) -> None:
        union_df = union_all(
            table.withColumn("_table", F.lit(index))
            for index, table in enumerate(tables)
        )
        self._written = Observation()
        self._stacked = materialize(
            union_df.observe(self._written, F.count("*").alias("rows")), "merge-input"
        )
        self._columns = [table.columns for table in tables]

    def merge(
        self,
        keys: Sequence[str],
        only: Sequence[int] = (),
        where: Column | None = None,
        rows_per_cell: int = ROWS_PER_CELL,
    ) -> DataFrame:
        """Return the ``outer_merge`` of all tables, or of those at the indices in ``only``. Writes no data.

        ``where`` is a filter on the join keys, applied before the joins.
        """
        selected = list(only or range(len(self._columns)))
        union_df = self._stacked if where is None else self._stacked.filter(where)
        hot_keys = find_hot_keys(
            union_df.filter(F.col("_table").isin(selected)),
            keys,
            len(self._columns),
            rows_per_cell,
        )
        # File name and row index distinguish duplicate rows, and are stable across task retries.
        salt = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_salt")
        # Each file contains one table, so Parquet statistics let a scan skip the other tables.
        tables = {
            n: union_df.filter(F.col("_table") == n).select(*self._columns[n], salt)
            for n in selected
        }
        columns = [
            *keys,
            *[name for n in selected for name in self._columns[n] if name not in keys],
        ]
        if hot_keys is None:
            return _merge_unskewed(tables.values(), keys).select(*columns)
        return _merge_skewed(tables, keys, hot_keys, self._written.get["rows"]).select(
            *columns
        )


def find_hot_keys(
    union_df: DataFrame, keys: Sequence[str], n_tables: int, rows_per_cell: int
) -> DataFrame | None:
    """Return keys whose join output exceeds ``rows_per_cell``, with their grid's ``_axes``, or None if none do.

    ``union_df`` contains the rows of all tables, with the table index in ``_table``. Cells are as close
    to cubic as the tables' row counts allow, which minimises replication.
    """
    counts = [
        F.greatest(F.count_if(F.col("_table") == index), F.lit(1)).cast("double")
        for index in range(n_tables)
    ]
    counts_df = (
        union_df.filter(_has_non_null_keys(keys))
        .groupBy(*keys)
        .agg(F.array(*counts).alias("_rows"))
    )
    merged_rows = math.prod(F.col("_rows")[index] for index in range(n_tables))
    hot_keys = (
        counts_df.filter(merged_rows > rows_per_cell)
        .orderBy(merged_rows.desc())
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    grids = [
        (*key, _compute_grid_axes(row_counts, rows_per_cell))
        for *key, row_counts in hot_keys
    ]
    schema = counts_df.select(
        *keys, F.col("_rows").cast("array<bigint>").alias("_axes")
    ).schema
    return create_local_df(union_df.sparkSession, grids, schema) if grids else None


def _compute_grid_axes(rows: Sequence[float], rows_per_cell: int) -> list[int]:
    """Return the number of salt buckets per table. Tables with fewer rows than a cell's side are not split."""
    volume = max(rows_per_cell, math.prod(rows) / MAX_CELLS)
    sorted_counts = sorted(rows)
    side = max(
        (volume / math.prod(sorted_counts[:n])) ** (1 / (len(rows) - n))
        for n in range(len(rows))
    )
    return [math.ceil(count / side) for count in rows]


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return reduce(and_, [F.col(key).isNotNull() for key in keys])


def _merge_unskewed(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Join with one cell per key. Rows with a null key never match, so they can be salted freely."""
    cell = F.when(_has_non_null_keys(keys), F.lit(0)).otherwise(F.col("_salt"))
    salted = [table.withColumn("_cell", cell).drop("_salt") for table in tables]
    return _tree_join(
        salted, lambda left, right: left.join(right, [*keys, "_cell"], "full")
    )


def _merge_skewed(
    tables: Mapping[int, DataFrame], keys: Sequence[str], hot_keys: DataFrame, rows: int
) -> DataFrame:
    """Merge hot and non-hot keys in one join tree. ``rows`` is an upper bound on the total input row count."""
    # AQE sizes tasks by their input, and would coalesce the cells of a high fan-out key into one task.
    shuffle_partitions = int(
        hot_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Large tables get up to twice the usual task count, so each task has capacity for its share of hot key cells.
    n_tasks = min(math.ceil(rows / ROWS_PER_TASK), 2 * shuffle_partitions)
    partitions = max(n_tasks, shuffle_partitions)
    salted = [
        _assign_grid_cells(table, index, keys, hot_keys, n_tasks, partitions)
        for index, table in tables.items()
    ]
    merged_df = _tree_join(
        salted, partial(_join_cells, on=[*keys, "_cell"], partitions=partitions)
    )
    # Drop partial matches from cells where a split table has no rows; those replicated rows match in other cells.
    return merged_df.filter(
        F.col("_dealers").isNull() | (F.col("_dealt") == F.col("_dealers"))
    )


def _assign_grid_cells(
    table: DataFrame,
    index: int,
    keys: Sequence[str],
    hot_keys: DataFrame,
    n_tasks: int,
    partitions: int,
) -> DataFrame:
    """Assign each row a ``_cell``, replicating the rows of hot keys along the other tables' axes.

    For a hot key, ``_dealt`` flags whether this table is split, and ``_dealers`` counts the split tables.
    A cell's partition is its ID modulo ``partitions``, and a grid can start at any partition. Non-hot
    keys and rows with a null key share the first ``n_tasks`` partitions.
    """
    n_splits = F.col("_axes")[index]
    n_cells = F.aggregate(
        "_axes", F.lit(1).cast("bigint"), lambda product, axis: product * axis
    )
    grids_df = hot_keys.withColumns(
        {"_cells": n_cells, "_dealers": F.array_size(F.array_remove("_axes", 1))}
    )
    # A cell's grid offset is a mixed-radix number with one digit per table. The replica index gives the other digits.
    stride = math.prod((F.col("_axes")[i] for i in range(index)), start=F.lit(1))
    low_digits = F.col("_copy") % stride
    offset = (
        (F.col("_copy") - low_digits) * n_splits
        + F.pmod("_salt", n_splits) * stride
        + low_digits
    )
    key_hash = F.when(_has_non_null_keys(keys), F.xxhash64(*keys)).otherwise(
        F.col("_salt")
    )
    cell = F.when(n_splits.isNull(), F.pmod(key_hash, n_tasks)).otherwise(
        F.pmod(key_hash, partitions) + offset
    )
    return (
        table.join(F.broadcast(grids_df), list(keys), "left")
        .withColumn(
            "_copy",
            F.explode_outer(
                F.sequence(F.lit(0), (F.col("_cells") / n_splits).cast("bigint") - 1)
            ),
        )
        .withColumns({"_cell": cell.cast("int"), "_dealt": (n_splits > 1).cast("int")})
        .select("_cell", "_dealt", "_dealers", *table.drop("_salt").columns)
    )


def _tree_join(
    tables: Sequence[DataFrame], join: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Join as a balanced tree, so subtrees run in parallel and intermediate results stay narrow."""
    mid = len(tables) // 2
    return (
        join(_tree_join(tables[:mid], join), _tree_join(tables[mid:], join))
        if mid
        else tables[0]
    )


def _join_cells(
    left: DataFrame, right: DataFrame, on: list[str], partitions: int
) -> DataFrame:
    left = left.repartitionById(partitions, "_cell")
    right = right.repartitionById(partitions, "_cell")
    right = right.withColumnsRenamed(
        {"_dealt": "_right_dealt", "_dealers": "_right_dealers"}
    )
    n_split_matches = F.coalesce("_dealt", F.lit(0)) + F.coalesce(
        "_right_dealt", F.lit(0)
    )
    return (
        left.join(right, on, "full")
        .withColumns(
            {
                "_dealt": n_split_matches,
                "_dealers": F.coalesce("_dealers", "_right_dealers"),
            }
        )
        .drop("_right_dealt", "_right_dealers")
    )


def resolve_by_priority(
    df: DataFrame, target: str, sources: Sequence[str]
) -> DataFrame:
    """Replace the ``sources`` columns with ``target``, their first non-null value. Zero is not treated as missing."""
    return df.withColumn(target, F.coalesce(*sources)).drop(
        *[name for name in sources if name != target]
    )
