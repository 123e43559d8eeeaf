"""Format preference pairs as training examples: a shared prompt and a masked completion for each side."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.llm.arrays import lengths_to_offsets, concat_ranges, iter_batch_slices
from reelmerge.llm.rows import temp_column_name, with_struct_fields
from reelmerge.llm.tokens import Encoder, read_tokenizer, make_encoder_getter
from reelmerge.operators.frames import union_tagged
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import with_group_row_index
from reelmerge.workspace import materialize

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_PARTS = ("prompt", "chosen", "rejected")
TOKENS_TYPE = "struct<ids: array<int>, mask: array<boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role``, the role, ``after_role``, the text, then the special token ``end_of_turn``."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preference_turns(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_row: int = 1 << 15,
) -> DataFrame:
    """Build the ``format_preferences`` columns per ``conv_id`` from rows of ``turn``, ``role`` and ``text``.

    The prompt is all turns before the first turn number at which the sides differ. The split point is
    found from per-turn digests, so conversations are not collected for comparison. Turns are ordered by
    number (nulls last), role and text. Duplicate rows count once, rows with a null id form one pair,
    other columns are ignored, and empty input gives empty output.

    Each pair produces one row, unless it has more than ``turns_per_row`` turns and is too large for one.
    It is then split into rows numbered by ``piece``. Each carries the status of the whole pair, and
    concatenating their texts, ids and masks in order reconstructs the pair.
    """
    # Wrap the id in a struct to make the join null-safe.
    position = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn")
    message = _fill_turn_nulls(F.struct("role", "text"), template)
    columns = (
        F.struct("conv_id").alias("pair"),
        position.alias("place"),
        message.alias("said"),
    )
    turns = union_tagged(
        {"chosen": chosen.select(*columns), "rejected": rejected.select(*columns)},
        "side",
    )
    splits = materialize(_find_split_points(turns, template), "splits")

    part = F.when(F.col("place") >= F.col("split"), F.col("side")).otherwise("prompt")

    def assign_parts(joined: DataFrame) -> DataFrame:
        deduplicated = joined.filter((part != "prompt") | (F.col("side") == "chosen"))
        return deduplicated.select(
            "pair", "status", part.alias("part"), "place", "said"
        )

    is_long = F.col("rows") > turns_per_row
    if splits.filter(is_long).isEmpty():
        assigned = assign_parts(turns.join(splits, "pair")).withColumn(
            "piece", F.lit(0).cast("bigint")
        )
    else:
        long_pairs = assign_parts(
            lookup_join(turns, splits.filter(is_long), ["pair"])
        ).distinct()
        assigned = with_group_row_index(
            long_pairs, ["pair"], ["place", "said", "part"], "piece"
        )
        assigned = assigned.withColumn("piece", F.expr(f"piece div {turns_per_row:d}"))
        assigned = assigned.union(
            assign_parts(
                lookup_join(turns, splits.filter(~is_long), ["pair"])
            ).withColumn("piece", F.lit(0))
        )
    turn = F.struct("place", "said")
    grouped = assigned.groupBy("pair", "piece", "status")
    grouped = grouped.agg(
        *[
            F.collect_set(F.when(F.col("part") == name, turn)).alias(name)
            for name in PAIR_PARTS
        ]
    )
    grouped = grouped.select(
        "pair.conv_id",
        "piece",
        "status",
        *[F.sort_array(n)["said"].alias(n) for n in PAIR_PARTS],
    )
    parts = {name: F.col(name) for name in PAIR_PARTS}
    return _render_and_tokenize(
        grouped, parts, F.col("status"), template, tokenizer_path
    ).drop(*PAIR_PARTS)


def _find_split_points(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each pair's first differing position (``split``), ``status`` and row count (``rows``)."""
    sides, position = PAIR_PARTS[1:], F.col("place")
    side_counts = turns.groupBy(
        "pair", "place", "said.role", F.unhex(F.sha2("said.text", 256)).alias("digest")
    )
    side_counts = side_counts.agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in sides]
    )
    split = F.min(F.when(F.least(*sides) == 0, position))
    is_answer = F.col("role") == template.trained_role
    has_answer = [
        (F.max(F.when(is_answer & (F.col(side) > 0), position)) >= split).eqNullSafe(
            True
        )
        for side in sides
    ]
    status = _pair_status(
        split.isNull(), split > F.min(position), has_answer[0] & has_answer[1]
    )
    n_rows = F.sum(F.col("chosen") + F.col("rejected"))
    return side_counts.groupBy("pair").agg(
        split.alias("split"), status.alias("status"), n_rows.alias("rows")
    )


def _pair_status(
    is_identical: Column, has_prompt: Column, has_answers: Column
) -> Column:
    invalid_reason = (
        F.when(is_identical, "identical")
        .when(~has_prompt, "no_prompt")
        .when(~has_answers, "no_answer")
    )
    return invalid_reason.otherwise("ok")


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split the ``chosen`` and ``rejected`` conversations (arrays of role and text) at their first differing turn.

    Adds ``prompt_turns``, ``prompt_text`` and ``prompt_ids`` for the common prefix, and ``<side>_text``,
    ``<side>_ids`` and ``<side>_mask`` for each side's completion. The loss mask is true for the text
    and end token of the trained role's turns, and false for headers and other roles. Concatenating
    the prompt's ids with a side's ids gives that full conversation. A special token that appears
    literally in a text is encoded as ordinary text and cannot end a turn.

    ``status`` is ``ok``, ``identical``, ``no_prompt``, or ``no_answer`` if a completion has no turn
    by the trained role. No rows are dropped, truncated or shuffled. Null conversations and texts are
    treated as empty, and a null role becomes the template's ``unknown_role``. Duplicate pairs are
    preserved, and empty input gives empty output.
    """
    temp_col = temp_column_name()
    chosen = F.col(temp_col)["chosen"]
    rejected = F.col(temp_col)["rejected"]
    prefix_length = F.col(temp_col)["shared"]
    sides = _fill_conversation_nulls(
        F.col("chosen"), template
    ), _fill_conversation_nulls(F.col("rejected"), template)
    split_pairs = pairs.withColumn(
        temp_col, F.struct(sides[0].alias("chosen"), sides[1].alias("rejected"))
    )
    split_pairs = split_pairs.withColumn(
        temp_col,
        F.col(temp_col).withField("shared", _common_prefix_length(chosen, rejected)),
    )
    parts = {
        "prompt": F.slice(chosen, 1, prefix_length),
        "chosen": F.slice(chosen, prefix_length + 1, F.size(chosen)),
        "rejected": F.slice(rejected, prefix_length + 1, F.size(rejected)),
    }

    def has_answer(turns: Column) -> Column:
        return F.exists(turns, lambda turn: turn["role"] == template.trained_role)

    status = _pair_status(
        chosen == rejected,
        prefix_length > 0,
        has_answer(parts["chosen"]) & has_answer(parts["rejected"]),
    )
    return _render_and_tokenize(
        split_pairs, parts, status, template, tokenizer_path
    ).drop(temp_col)


def _render_and_tokenize(
    pairs: DataFrame,
    parts: dict[str, Column],
    status: Column,
    template: ChatTemplate,
    tokenizer_path: str | None,
) -> DataFrame:
    tokens_col = temp_column_name()
    pairs = pairs.withColumn(
        tokens_col,
        _make_token_encoder(pairs, template, tokenizer_path)(*parts.values()),
    )
    columns = [status.alias("status"), F.size(parts["prompt"]).alias("prompt_turns")]
    for part, turns in parts.items():
        columns += [
            _render_turns(turns, template).alias(f"{part}_text"),
            F.col(tokens_col)[part]["ids"].alias(f"{part}_ids"),
        ]
        columns += (
            [F.col(tokens_col)[part]["mask"].alias(f"{part}_mask")]
            if part != "prompt"
            else []
        )
    return with_struct_fields(pairs, F.struct(*columns)).drop(tokens_col)


def _fill_turn_nulls(turn: Column, template: ChatTemplate) -> Column:
    role = F.coalesce(turn["role"], F.lit(template.unknown_role))
    text = F.coalesce(turn["text"], F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


def _fill_conversation_nulls(turns: Column, template: ChatTemplate) -> Column:
    return F.coalesce(
        F.transform(turns, lambda turn: _fill_turn_nulls(turn, template)),
        F.array().cast(TURNS_TYPE),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    end = F.lit(template.end_of_turn)
    return F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(_render_header(turn, template), turn["text"], end),
        ),
        "",
    )


def _make_token_encoder(
    pairs: DataFrame, template: ChatTemplate, tokenizer_path: str | None
):
    """Return a function that encodes the prompt, chosen and rejected turns into a struct of ids and masks."""
    definition = read_tokenizer(tokenizer_path)
    end_id = Encoder(definition, by_words=False).tokenizer.token_to_id(
        template.end_of_turn
    )
    if end_id is None:
        raise ValueError(f"the tokenizer has no token {template.end_of_turn}")
    get_encoder = make_encoder_getter(
        pairs.sparkSession, definition, special_tokens_as_text=True
    )

    @F.arrow_udf(", ".join(f"{part} {TOKENS_TYPE}" for part in PAIR_PARTS))
    def encode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for parts in batches:
            yield pa.StructArray.from_arrays(
                [_encode_turns(turns, encoder, end_id) for turns in parts], PAIR_PARTS
            )

    def to_segments(turn: Column) -> Column:
        is_trained = (turn["role"] == template.trained_role).alias("trained")
        return F.struct(
            _render_header(turn, template).alias("header"),
            turn["text"].alias("text"),
            is_trained,
        )

    return lambda *parts: encode.asNondeterministic()(
        *[F.transform(turns, to_segments) for turns in parts]
    )


def _encode_turns(conversations: pa.Array, encoder: Encoder, end_id: int) -> pa.Array:
    """Return token ids and loss masks, encoding headers and texts separately so no token spans a mask boundary."""
    turns = conversations.flatten()
    header_ids, header_lengths = _encode_texts(turns.field("header"), encoder)
    text_ids, text_lengths = _encode_texts(turns.field("text"), encoder)
    turn_offsets = lengths_to_offsets(header_lengths + text_lengths + 1)
    ids = np.full(turn_offsets[-1], end_id, np.int32)
    mask = np.repeat(np.asarray(turns.field("trained")), np.diff(turn_offsets))
    header_positions = concat_ranges(turn_offsets[:-1], header_lengths)
    ids[header_positions], mask[header_positions] = header_ids, False
    ids[concat_ranges(turn_offsets[:-1] + header_lengths, text_lengths)] = text_ids
    offsets = turn_offsets[lengths_to_offsets(conversations.value_lengths())].astype(
        np.int32
    )
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (ids, mask)]
    return pa.StructArray.from_arrays(lists, ["ids", "mask"])


def _encode_texts(texts: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    encoded = [encoder.encode(texts[rows]) for rows in iter_batch_slices(texts)]
    ids = np.concatenate([np.empty(0, np.uint32), *[ids for ids, _ in encoded]])
    return ids, np.concatenate(
        [np.empty(0, np.int64), *[np.diff(offsets) for _, offsets in encoded]]
    )
