"""Exact edit-distance join that finds every match within the edit limit without cross joining large blocks.

Spark partitions the texts into cells of bounded size, by group and target length. The texts are
shuffled only once, no matter how similar they are.

Within a cell, each target is split into three segments. Two edits leave at least one intact, so a matching
probe contains that segment at nearly the same offset (Li et al., "Pass-Join", 2011). Texts that share a
segment form a block. Small blocks are compared directly. In an oversized block, such as all titles that
start with the same words, the shared segment is removed and the remainders are blocked recursively,
until the blocks are small.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.operators.blocks import (
    code_points,
    mix_hash64,
    iter_range_pairs,
    expand_ranges,
)
from reelmerge.operators.frames import union_all

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1
# A block is compared directly once either side has at most this many texts.
SMALL_BLOCK_SIZE = 32
# A task holds about this many probes and targets at a time. A text counts once per `SHORT_TEXT` code points.
PROBES_PER_LOT = 500_000
TARGETS_PER_LOT = 500_000
SHORT_TEXT = 48
# Groups are hashed into this many slots before counting, which bounds the size of the counts table.
SLOTS = 1_024
MATCHES_PER_BATCH = 10_000


def nearest_spellings(
    probes: DataFrame,
    targets: DataFrame,
    groups: Sequence[str],
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Match each probe ``text`` to the nearest target ``text`` in its group within two edits.

    The result has the ``groups`` columns, ``text``, ``match`` and ``distance``. Ties go to the
    lexicographically smallest match. Edits are insertions, deletions and substitutions of code points.
    """
    return (
        _find_matches(probes, targets, groups, small_block, nearest_only=True)
        .groupBy(*groups, "text")
        .agg(F.min(F.struct("distance", "match")).alias("best"))
        .select(*groups, "text", "best.match", "best.distance")
    )


def close_spellings(
    probes: DataFrame,
    targets: DataFrame,
    groups: Sequence[str],
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Match each probe ``text`` to every target in its group within two edits. The result may contain duplicates."""
    return _find_matches(probes, targets, groups, small_block, nearest_only=False)


def _find_matches(
    probes: DataFrame,
    targets: DataFrame,
    groups: Sequence[str],
    small_block: int,
    nearest_only: bool,
) -> DataFrame:
    groups = list(groups)

    def find_candidates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            pa.Table.from_batches(batches)
            .group_by([*groups, "text", "is_target", "block"])
            .aggregate([])
        )
        rows = rows.sort_by("text") if nearest_only else rows
        width = key[0].as_py()
        is_target = rows["is_target"].to_numpy()
        texts = rows["text"].combine_chunks()
        points, lengths = code_points(texts)
        padded = np.zeros((len(rows), width + MAX_EDITS), dtype=np.uint32)
        padded.ravel()[
            expand_ranges(np.arange(len(rows)) * padded.shape[1], lengths)
        ] = points
        bitmasks = _letter_bitmasks(padded, lengths)
        all_texts = _Side(
            np.arange(len(rows)),
            rows["block"].to_numpy().view(np.uint64),
            padded,
            lengths,
        )
        sides = all_texts.take(~is_target), all_texts.take(is_target)
        for probe, target in _pairs_in_blocks(*sides, width, small_block, nearest_only):
            # An edit clears at most one bit of a text's bitmask, and sets at most one.
            left, right = bitmasks[probe], bitmasks[target]
            is_candidate = (
                np.maximum(
                    np.bitwise_count(left & ~right), np.bitwise_count(right & ~left)
                )
                <= MAX_EDITS
            )
            if is_candidate.any():
                pairs = rows.select([*groups, "text"]).take(probe[is_candidate])
                yield from pairs.append_column(
                    "match", texts.take(target[is_candidate])
                ).to_batches(MATCHES_PER_BATCH)

    cells_df = _assign_cells(probes, targets, groups).withColumn(
        "block", F.xxhash64(*groups, "width")
    )
    schema = cells_df.select(*groups, "text", F.col("text").alias("match")).schema
    candidates_df = cells_df.groupBy(
        "width", "cell", "probe_lot", "target_lot"
    ).applyInArrow(find_candidates, schema)
    distance = F.explode(F.array(F.levenshtein("text", "match", MAX_EDITS)))
    return candidates_df.select("*", distance.alias("distance")).filter(
        F.col("distance") >= 0
    )


def _assign_cells(
    probes: DataFrame, targets: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Assign each target a ``cell`` by group and ``width``, and replicate each probe to every width it could match.

    Small groups share a cell. A cell that is too large for one task is split into shards, and every
    probe shard (``probe_lot``) is paired with every target shard (``target_lot``).
    """
    length = F.length("text")
    is_target = F.col("is_target")
    target_lengths = F.sequence(
        F.greatest(length - MAX_EDITS, F.lit(0)), length + MAX_EDITS
    )
    df = union_all(
        [
            targets.select(
                *groups, "text", F.lit(True).alias("is_target"), length.alias("width")
            ),
            probes.select(
                *groups,
                "text",
                F.lit(False).alias("is_target"),
                F.explode(target_lengths).alias("width"),
            ),
        ]
    )
    df = df.dropna(subset=[*groups, "text"]).withColumn(
        "slot", F.pmod(F.xxhash64(*groups, "width"), F.lit(SLOTS))
    )

    weight = F.floor(F.col("width") / SHORT_TEXT) + 1
    loads_df = df.groupBy("width", "slot").agg(
        (F.count_if(~is_target) * weight / PROBES_PER_LOT).alias("probes"),
        (F.count_if(is_target) * weight / TARGETS_PER_LOT).alias("targets"),
    )
    # Fill each cell to a quarter of a shard's capacity, so that only a large group makes it overflow.
    load = F.greatest("probes", "targets")
    cell_window = Window.partitionBy("width", "cell")
    cells_df = (
        loads_df.filter((F.col("probes") > 0) & (F.col("targets") > 0))
        .withColumn(
            "cell",
            F.floor(
                4
                * (F.sum(load).over(Window.partitionBy("width").orderBy("slot")) - load)
            ),
        )
        .withColumns(
            {
                side: F.ceil(F.sum(side).over(cell_window)).cast("int")
                for side in ("probes", "targets")
            }
        )
    )

    def assign_shards(count_col: str, is_sharded: Column) -> Column:
        shard = F.pmod(F.xxhash64("text"), F.col(count_col)).cast("int")
        return F.explode(
            F.when(is_sharded, F.array(shard)).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.join(F.broadcast(cells_df), ["width", "slot"])
        .withColumn("probe_lot", assign_shards("probes", ~is_target))
        .withColumn("target_lot", assign_shards("targets", is_target))
        .drop("slot", "probes", "targets")
        # AQE sizes tasks by their input, and would coalesce the cells into too few tasks.
        .repartition(partitions, "width", "cell", "probe_lot", "target_lot")
    )


class _Side(NamedTuple):
    """One join side: each text's ``row`` index, ``block`` key, padded remainder (``rest``) and remainder ``length``."""

    row: np.ndarray
    block: np.ndarray
    rest: np.ndarray
    length: np.ndarray

    def take(self, chosen: np.ndarray) -> "_Side":
        return _Side(*(values[chosen] for values in self))

    def cut(self, start: int, size: int) -> "_Side":
        """Remove a segment from each remainder and hash it into the blocking key."""
        factors = mix_hash64(mix_hash64(np.arange(1, size + 1, dtype=np.uint64))) | 1
        block = mix_hash64(self.block + self.rest[:, start : start + size] @ factors)
        return _Side(
            self.row,
            block,
            np.delete(self.rest, np.s_[start : start + size], axis=1),
            self.length - size,
        )


def _letter_bitmasks(texts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit mask per padded text, where each character sets one bit, and a second bit if it repeats."""
    seen, repeated = np.zeros((2, len(texts)), dtype=np.uint64)
    for position, points in enumerate(texts.T):
        bit = (position < lengths).astype(np.uint64) << points % 32
        repeated |= seen & bit
        seen |= bit
    return seen << 32 | repeated


def _pairs_in_blocks(
    probes: _Side, targets: _Side, width: int, small_block: int, nearest_only: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of probes and targets that share a block. ``width`` is the targets' remainder length."""
    if not len(probes.row) or not len(targets.row):
        return
    for segment in range(SEGMENTS):
        start = segment * width // SEGMENTS
        size = (segment + 1) * width // SEGMENTS - start
        if size == 0 and segment > 0:
            continue
        shifted_probes = []
        for shift in range(-min(MAX_EDITS, start), MAX_EDITS + 1):
            edits_before = abs(shift)
            edits_after = np.abs(probes.length - width - shift)
            # At least one intact segment has no more edits on either side than it has segments on that side. A
            # remainder too short for three segments gets one empty segment, for the case where none is intact.
            if width >= SEGMENTS:
                can_match = (edits_before <= segment) & (
                    edits_after <= MAX_EDITS - segment
                )
            else:
                can_match = (
                    edits_before + edits_after <= MAX_EDITS if size else shift == 0
                )
            can_match = can_match & (start + shift + size <= probes.length)
            if can_match.any():
                shifted_probes.append(probes.take(can_match).cut(start + shift, size))
        if not shifted_probes:
            continue
        probe_side = _Side(*map(np.concatenate, zip(*shifted_probes)))
        target_side = targets.cut(start, size)
        blocks, block_ids = np.unique(
            np.concatenate([probe_side.block, target_side.block]), return_inverse=True
        )
        probe_blocks, target_blocks = np.split(block_ids, [len(probe_side.row)])
        n_probes, n_targets = (
            np.bincount(side, minlength=len(blocks))
            for side in (probe_blocks, target_blocks)
        )
        needs_split = (np.minimum(n_probes, n_targets) > small_block) & (size > 0)
        # If every remaining character is edited, all targets are equidistant, so only the smallest is needed.
        n_candidates = (
            np.minimum(n_targets, 1)
            if nearest_only and size == 0
            else np.where(needs_split, 0, n_targets)
        )
        targets_by_block = target_side.row[np.argsort(target_blocks, kind="stable")]
        for probe, target in iter_range_pairs(
            (np.cumsum(n_targets) - n_targets)[probe_blocks], n_candidates[probe_blocks]
        ):
            yield probe_side.row[probe], targets_by_block[target]
        probe_side = probe_side.take(needs_split[probe_blocks])
        target_side = target_side.take(needs_split[target_blocks])
        yield from _pairs_in_blocks(
            probe_side, target_side, width - size, small_block, nearest_only
        )
