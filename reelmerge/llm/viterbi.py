"""Find the minimum-cost edits that make roles alternate, using a parallel Viterbi search over conversation chunks.

A *cost vector* holds, for each state, the cost of repairing the rest of a conversation. Adding a
constant does not change the optimal path, so vectors are stored relative to their first entry. See Maleki,
Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank Convergence" (2014).

1. Run a backward pass on every chunk from a speculative vector that assumes the conversation ends there.
2. In each fix-up pass, give every chunk the start vector of the next chunk. Recompute only until a
   vector matches its previous value, which usually takes a few turns.
3. Once no chunk changes, the boundary vectors have converged. Each chunk then maps every entry state
   to a known exit state, which is where the next chunk's traceback starts.

Some conversations never converge: in a long run of one role, the result always depends on the parity
of the remaining turns. Fix-up passes would advance one chunk at a time, so after a few passes the exact
vectors are computed from min-plus products of cost matrices, in a logarithmic number of steps.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmerge.operators.lookup import lookup_join
from reelmerge.workspace import materialize

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Indexed by state: the expected role, the resulting state, and the roles still needed to end the conversation.
EXPECTED_ROLE = "uuau"
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
MISSING_FINAL_ROLES = ("", "ua", "a", "")
# Per-turn codes in a chunk's ``faults`` column.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

CHUNK_KEY = ["conversation", "block"]
MAX_FIXUP_PASSES = 4

CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for not deleting a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"{self} is out of range: every edit must cost something")


class Trellis:
    """Viterbi search within a single chunk. ``speakers`` and ``faults`` have one character per turn."""

    def __init__(self, costs: EditCosts) -> None:
        self.costs = costs
        self.ending = tuple(
            costs.insert * len(speakers) for speakers in MISSING_FINAL_ROLES
        )
        # Relative vectors are bounded by the edit costs, so there are few enough to memoize.
        self._best, self._before = cache(self._best), cache(self._before)

    def _moves(
        self, state: int, speaker: str, fault: str
    ) -> Iterator[tuple[int, str, str, int]]:
        """Yield each transition for one turn as (cost, edits, resulting speaker per edit, next state)."""
        insertion_cost, edits, speakers = 0, "", ""
        # A third insertion would lead to the same state as the first.
        for _ in range(3):
            yield insertion_cost + self.costs.delete, edits + "D", speakers + "-", state
            if fault not in (BLANK, DUPLICATE):
                keep_cost = insertion_cost + self.costs.truncated * (fault == TRUNCATED)
                yield keep_cost + self.costs.rerole, edits + "R", speakers + EXPECTED_ROLE[
                    state
                ], NEXT_STATE[
                    state
                ]
                if speaker == EXPECTED_ROLE[state]:
                    yield keep_cost, edits + "K", speakers + speaker, NEXT_STATE[state]
                if (speaker, state) == ("s", START):
                    yield keep_cost, "K", speaker, AFTER_SYSTEM
            insertion_cost = insertion_cost + self.costs.insert
            edits = edits + "I"
            speakers = speakers + EXPECTED_ROLE[state]
            state = NEXT_STATE[state]

    def _best(
        self, state: int, speaker: str, fault: str, after: CostVector
    ) -> tuple[int, str, str, int]:
        """Return the transition with the lowest total cost, including all remaining turns.

        Edit strings are prefix-free, so ties resolve to the lexicographically smallest edit sequence.
        """
        return min(
            (cost + after[dst], *labels, dst)
            for cost, *labels, dst in self._moves(state, speaker, fault)
        )

    def _before(self, speaker: str, fault: str, after: CostVector) -> CostVector:
        totals = [self._best(state, speaker, fault, after)[0] for state in STATES]
        return tuple(total - totals[START] for total in totals)

    def run_backwards(
        self,
        speakers: str,
        faults: str,
        end_vector: list | None = None,
        vectors: list | None = None,
    ):
        """Return the cost vector before each turn, followed by ``end_vector``.

        Stops early and reuses the existing ``vectors`` once a recomputed vector matches.
        """
        vector = tuple(end_vector or (vectors[-1] if vectors else self.ending))
        vectors = vectors or [()] * (len(speakers) + 1)
        for i in reversed(range(len(vectors))):
            if vector == tuple(vectors[i]):
                break
            vectors[i] = vector
            if i:
                vector = self._before(speakers[i - 1], faults[i - 1], vector)
        return vectors

    def cost_matrix(self, speakers: str, faults: str) -> list[list[float]]:
        """Return the chunk's minimum cost for each pair of entry and exit states."""

        @cache
        def build_turn_matrix(speaker: str, fault: str) -> np.ndarray:
            matrix = np.full((len(STATES), len(STATES)), np.inf)
            for src in STATES:
                for cost, *_, dst in self._moves(src, speaker, fault):
                    matrix[src, dst] = min(matrix[src, dst], cost)
            return matrix

        return reduce(
            lambda a, b: (a[:, :, None] + b).min(axis=1),
            map(build_turn_matrix, speakers, faults),
        ).tolist()

    def _walk(
        self, speakers: str, faults: str, vectors: list, state: int
    ) -> tuple[list[list[str]], int]:
        moves = []
        for speaker, fault, after in zip(speakers, faults, vectors[1:]):
            _, *labels, state = self._best(state, speaker, fault, tuple(after))
            moves.append(labels)
        return moves, state

    def exits(self, speakers: str, faults: str, vectors: list) -> list[int]:
        """Return the exit state of the optimal path for each possible entry state."""
        return [self._walk(speakers, faults, vectors, state)[1] for state in STATES]

    def trace(
        self, speakers: str, faults: str, vectors: list, entry: int, is_last: bool
    ) -> list[tuple[str, str]]:
        moves, state = self._walk(speakers, faults, vectors, entry)
        if is_last:
            moves[-1] = (
                moves[-1][0] + "I" * len(MISSING_FINAL_ROLES[state]),
                moves[-1][1] + MISSING_FINAL_ROLES[state],
            )
        return list(map(tuple, moves))


def find_min_cost_edits(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the columns ``moves`` (the optimal move per turn) and ``previous`` (the previous chunk's last speaker).

    Each chunk holds the ``speakers`` and ``faults`` of one ``block`` of a ``conversation``. Blocks are
    numbered consecutively, and a chunk that is not ``at_edge`` must be a whole conversation. A move
    contains ``edits`` (any insertions before the turn, then the turn's own edit) and the resulting
    ``speakers``. The last move of a conversation also includes any trailing insertions.
    """
    speculative_vectors = _apply_chunk_udf(
        Trellis.run_backwards, costs, "array<array<int>>"
    )
    chunks = materialize(chunks.withColumn("vectors", speculative_vectors), "chunks")
    standalone_chunks = chunks.where(~F.col("at_edge")).withColumns(
        {"entry": F.lit(START), "is_last": F.lit(True)}
    )
    edge_chunks = _with_entry_states(
        _converge_boundary_vectors(chunks.where("at_edge"), costs), costs
    )
    moves_type = "array<struct<edits: string, speakers: string>>"
    return (
        standalone_chunks.unionByName(edge_chunks, allowMissingColumns=True)
        .withColumn(
            "moves",
            _apply_chunk_udf(
                Trellis.trace, costs, moves_type, "vectors", "entry", "is_last"
            ),
        )
        .drop("vectors", "entry", "is_last")
    )


def _apply_chunk_udf(
    method: Callable, costs: EditCosts, return_type: str, *extra_columns: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def run(chunks: pa.Array) -> pa.Array:
        trellis = Trellis(costs)
        columns = [column.to_pylist() for column in chunks.flatten()]
        return pa.array(
            [method(trellis, *chunk) for chunk in zip(*columns)], arrow_type
        )

    return run.asNondeterministic()(F.struct("speakers", "faults", *extra_columns))


def _shift_chunks(chunks: DataFrame, distance: int, *columns: Column) -> DataFrame:
    """Shift the join key so that each chunk joins to ``columns`` from the chunk ``distance`` blocks ahead."""
    return chunks.select(
        "conversation", (F.col("block") - distance).alias("block"), *columns
    )


def _converge_boundary_vectors(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Run fix-up passes until each chunk's end vector equals the next chunk's start vector."""
    vectors = F.col("vectors")
    is_stale = F.coalesce(F.col("offered") != F.element_at(vectors, -1), F.lit(False))
    updated_vectors = _apply_chunk_udf(
        Trellis.run_backwards, costs, "array<array<int>>", "offered", "vectors"
    )
    for iteration in itertools.count():
        if iteration == MAX_FIXUP_PASSES:
            unconverged = chunks.where("was_stale").select("conversation").distinct()
            start_vectors = _compute_exact_start_vectors(
                lookup_join(chunks, unconverged, ["conversation"], "semi"), costs
            )
        else:
            start_vectors = chunks.withColumn("offered", vectors[0])
        joined = chunks.join(
            _shift_chunks(start_vectors, 1, F.col("offered")), CHUNK_KEY, "left"
        ).withColumn("was_stale", is_stale)
        observation = Observation()
        joined = joined.observe(observation, F.count_if("was_stale").alias("stale"))
        chunks = materialize(
            joined.withColumn("vectors", updated_vectors).drop("offered"), "chunks"
        )
        if not observation.get["stale"]:
            return chunks.drop("was_stale")


def _compute_exact_start_vectors(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each chunk's exact start vector, as ``offered``, from the min-plus suffix product of cost matrices."""

    def min_plus_dot(
        row: Column, remaining_cost: Callable[[int], Column | int]
    ) -> Column:
        return F.least(*[row[state] + remaining_cost(state) for state in STATES])

    def min_plus_matmul(left: Column, right: Column) -> Column:
        return F.transform(
            left,
            lambda row: F.array(
                *[min_plus_dot(row, lambda via: right[via][dst]) for dst in STATES]
            ),
        )

    matrices = chunks.select(
        *CHUNK_KEY,
        _apply_chunk_udf(Trellis.cost_matrix, costs, "array<array<double>>").alias(
            "value"
        ),
    )
    terminal_costs = Trellis(costs).ending
    totals = [
        min_plus_dot(F.col("value")[state], terminal_costs.__getitem__)
        for state in STATES
    ]
    relative_costs = F.array(*[(total - totals[START]).cast("int") for total in totals])
    return _parallel_scan(matrices, 1, min_plus_matmul, is_final=F.lit(False)).select(
        *CHUNK_KEY, relative_costs.alias("offered")
    )


def _with_entry_states(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's ``entry`` state on the optimal path, the ``previous`` speaker and an ``is_last`` flag."""
    exit_states = chunks.select(
        *CHUNK_KEY,
        _apply_chunk_udf(Trellis.exits, costs, "array<int>", "vectors").alias("value"),
    )
    has_converged = F.array_min("value") == F.array_max("value")
    exit_states = _parallel_scan(
        exit_states,
        -1,
        lambda current, previous: F.transform(previous, lambda state: current[state]),
        has_converged,
    )
    return (
        chunks.join(
            _shift_chunks(exit_states, -1, F.col("value")[START].alias("entry")),
            CHUNK_KEY,
            "left",
        )
        .join(
            _shift_chunks(chunks, -1, F.right("speakers", F.lit(1)).alias("previous")),
            CHUNK_KEY,
            "left",
        )
        .join(
            _shift_chunks(chunks, 1, F.lit(False).alias("is_last")), CHUNK_KEY, "left"
        )
        .fillna({"entry": START, "is_last": True})
    )


def _parallel_scan(
    values: DataFrame,
    direction: int,
    combine: Callable[[Column, Column], Column],
    is_final: Column,
):
    """Compute an inclusive scan of ``value`` across chunks in ``direction``, doubling the stride on each pass."""
    values = materialize(values, "folded")
    distance = direction
    is_pending = F.col("further").isNotNull() & ~is_final
    combined = F.when(is_pending, combine(F.col("value"), F.col("further"))).otherwise(
        F.col("value")
    )
    while True:
        observation = Observation()
        joined = values.join(
            _shift_chunks(values, distance, F.col("value").alias("further")),
            CHUNK_KEY,
            "left",
        )
        joined = joined.observe(observation, F.count_if(is_pending).alias("open"))
        values = materialize(
            joined.select(*CHUNK_KEY, combined.alias("value")), "folded"
        )
        distance = 2 * distance
        if not observation.get["open"]:
            return values
