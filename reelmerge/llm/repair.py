"""Repair chat logs so that each has an optional system turn followed by user/assistant turn pairs.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by their first letter.
Each turn is assigned at most one fault, in order of precedence: *blank* (whitespace only), *duplicate*
(same role and text as an earlier turn in the conversation), *truncated* (no trailing ``.``, ``!`` or ``?``).
"""

import hashlib
import itertools
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.viterbi import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    find_min_cost_edits,
)
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import with_row_number
from reelmerge.workspace import materialize

FAULT_NAMES = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}
ROLE_CODES = ("s", "u", "a")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_TERMINATORS = (".", "!", "?")
# One edit for the turn itself, plus up to two insertions on either side.
STEPS_PER_TURN = 5
DIGESTS_PER_BATCH = 4_096


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = 128
) -> DataFrame:
    """Return the minimum-cost edits for each conversation, one per row, with their order given by ``step``.

    ``edit`` is K (keep), R (reassign to the user or assistant), D (delete) or I (insert an empty turn).
    Blank and duplicate turns are always deleted. Cost ties go to the lexicographically smallest edit
    sequence. Each row also has the original turn, its ``fault``, an ``illegal`` flag for an invalid role
    transition from the previous turn, its ``repaired_role`` (null if deleted), and the edit's ``cost``.

    Turns are ordered by number (nulls first), then by role and text. Null text counts as blank, a null role
    is unknown, and rows with a null ``conv_id`` form one conversation. Duplicate rows are separate turns.
    Other columns are ignored, and empty input gives empty output. Each task sorts only one range of a long
    conversation and searches it in chunks of ``chunk_turns``. The chunk size does not affect the result.
    """
    if chunk_turns < 1:
        raise ValueError("chunk_turns must be positive")
    # Identical rows are interchangeable, so salt with the input partition id to spread them across range partitions.
    turns = turns.select(
        "conv_id", "turn", "role", "text", F.spark_partition_id().alias("origin")
    )
    numbered = with_row_number(turns, turns.columns, "place")
    moves = materialize(
        _explode_moves(
            find_min_cost_edits(_split_into_chunks(numbered, chunk_turns), costs)
        ),
        "moves",
    )

    edit = F.col("edit")
    is_original = F.col("edit") != "I"
    new_role = F.when(
        F.substring("speakers", F.col("number") + 1, 1) == "u", "user"
    ).otherwise("assistant")
    base_cost = (
        F.when(edit == "R", costs.rerole)
        .when(edit == "D", costs.delete)
        .when(edit == "I", costs.insert)
    )
    penalty = F.when(
        edit.isin("K", "R") & (F.col("fault") == FAULT_NAMES[TRUNCATED]),
        costs.truncated,
    )
    steps = numbered.join(moves, "place").select(
        "*", F.posexplode(F.split("edits", "")).alias("number", "edit")
    )
    return steps.select(
        "conv_id",
        (F.col("place") * STEPS_PER_TURN + F.col("number")).alias("step"),
        *[F.when(is_original, F.col(name)).alias(name) for name in ("turn", "role")],
        F.when(is_original, F.col("text")).otherwise("").alias("text"),
        F.when(is_original, F.col("fault")).alias("fault"),
        (is_original & F.col("illegal")).alias("illegal"),
        edit,
        F.when(edit == "K", F.col("role"))
        .when(edit != "D", new_role)
        .alias("repaired_role"),
        (base_cost.otherwise(0) + penalty.otherwise(0)).alias("cost"),
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from ``plan_repairs``. The resulting ``turn`` numbers preserve order but have gaps."""
    retained = edits.filter(F.col("edit") != "D")
    return retained.select(
        "conv_id",
        F.col("step").alias("turn"),
        F.col("repaired_role").alias("role"),
        "text",
    )


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Summarize ``plan_repairs`` output per conversation: faults, edits and a digest of the repaired text.

    ``gaps`` counts missing turn numbers between the first and last turn. It is followed by turn counts per
    fault, the ``illegal`` count, the total ``cost``, the concatenated edit codes in ``audit``, and
    ``repaired_sha256`` over the ``role:text`` lines. The hash must be computed sequentially, so each
    conversation streams through a single task, which buffers only the audit string.
    """
    conversation = F.struct("conv_id").alias("conversation")
    turn = F.col("turn").cast("bigint")
    counts = edits.groupBy(conversation).agg(
        F.coalesce(
            F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)
        ).alias("gaps"),
        *[
            F.count_if(F.col("fault") == fault).alias(fault)
            for fault in FAULT_NAMES.values()
        ],
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    line = F.concat("repaired_role", F.lit(":"), "text").cast("binary").alias("line")
    lines = edits.select(conversation, "step", "edit", line).repartition("conversation")
    key_type = lines.schema["conversation"].dataType.simpleString()
    digests = lines.sortWithinPartitions("conversation", "step").drop("step")
    digests = digests.mapInArrow(
        _digest_batches,
        f"conversation {key_type}, audit string, repaired_sha256 string",
    )
    return (
        counts.join(digests, "conversation")
        .select("conversation.conv_id", "*")
        .drop("conversation")
    )


def _split_into_chunks(numbered: DataFrame, chunk_turns: int) -> DataFrame:
    """Split conversations into chunks by global row number, without shuffling their text."""
    row_number = F.col("place")
    role_code = F.left("role", F.lit(1))
    dedup_keys = ["conversation", "content"]
    features = numbered.select(
        F.struct("conv_id").alias("conversation"),
        row_number,
        F.when(role_code.isin(*ROLE_CODES), role_code).otherwise("?").alias("speaker"),
        F.right(
            F.rtrim(F.coalesce("text", F.lit("")), F.lit(string.whitespace)), F.lit(1)
        ).alias("ending"),
        F.struct("role", F.unhex(F.sha2("text", 256)).alias("text")).alias("content"),
    )
    features = materialize(features, "turns")
    first_occurrences = features.groupBy(*dedup_keys).agg(
        F.min(row_number).alias("first_said")
    )
    fault = (
        F.when(F.col("ending") == "", BLANK)
        .when(row_number > F.col("first_said"), DUPLICATE)
        .when(~F.col("ending").isin(*SENTENCE_TERMINATORS), TRUNCATED)
        .otherwise(SOUND)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(row_number, "speaker", fault.alias("fault")))
    )
    return (
        lookup_join(features, first_occurrences, dedup_keys)
        .groupBy("conversation", F.expr(f"place div {chunk_turns:d}").alias("block"))
        .agg(
            F.min(row_number).alias("first_place"),
            F.array_join(sorted_turns["speaker"], "").alias("speakers"),
            F.array_join(sorted_turns["fault"], "").alias("faults"),
            F.bool_or((row_number % chunk_turns).isin(0, chunk_turns - 1)).alias(
                "at_edge"
            ),
        )
    )


def _explode_moves(chunks: DataFrame) -> DataFrame:
    offset = F.col("number")
    fault_names = F.create_map(*map(F.lit, itertools.chain(*FAULT_NAMES.items())))
    previous_role = F.when(offset == 0, F.col("previous")).otherwise(
        F.substring("speakers", offset, 1)
    )
    transition = F.concat(previous_role, F.substring("speakers", offset + 1, 1))
    return chunks.select("*", F.posexplode("moves").alias("number", "move")).select(
        (F.col("first_place") + offset).alias("place"),
        F.try_element_at(fault_names, F.substring("faults", offset + 1, 1)).alias(
            "fault"
        ),
        F.coalesce(~transition.isin(*VALID_ROLE_TRANSITIONS), F.lit(False)).alias(
            "illegal"
        ),
        "move.*",
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    rows = (
        row
        for batch in itertools.chain([first_batch], batches)
        for row in zip(*batch.to_pydict().values())
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in itertools.groupby(rows, lambda row: row[0])
    )
    schema = pa.schema(
        [
            first_batch.schema.field(0),
            ("audit", pa.string()),
            ("repaired_sha256", pa.string()),
        ]
    )
    while output_rows := list(itertools.islice(digests, DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)


def _digest_conversation(
    conversation: dict, rows: Iterator[tuple]
) -> tuple[dict, str, str]:
    audit = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for _, edit, line in rows:
        audit.append(ord(edit))
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return conversation, audit.decode(), digest.hexdigest()
