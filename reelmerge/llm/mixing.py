"""Resample sources to target shares of the total word count by entropy balancing, using only DataFrame functions.

Among all sampling rates r between 0 and a cap that meet each source's target, the mix uses those that
minimize the relative entropy to sampling every document once: the sum of r log r - r. They have the form
``min(cap, exp(tilt * size))``, with one exponential tilt parameter per source that minimizes the convex
dual problem. Downsampling and upsampling therefore affect a source's longest documents most, and as many
documents as possible stay near one copy. See Hainmueller, "Entropy Balancing for Causal Effects" (2012).
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelmerge.llm.rows import left_join_columns, row_key
from reelmerge.operators.lookup import lookup_join
from reelmerge.operators.ranking import with_row_number
from reelmerge.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIX_COLUMNS = ("size", "source_size", "target", "rate", "copies")

# Stop iterating when every source is within this relative tolerance of its target. Rounding corrects the residual.
TOLERANCE = 1e-4
MAX_ITERATIONS = 100
# At this tilt, even a one-word document has a sampling rate of effectively zero.
MIN_TILT = -50.0
DOCUMENTS_PER_BUCKET = 256

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: dict[str | None, float], others: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that assigns weights by source name, defaulting to ``others``."""
    weight = F.lit(float(others))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_sources = with_row_number(
            sources, [F.col("source").asc_nulls_last()], "place"
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_sources.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightingStrategy,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, sampling ``rate`` and ``copies`` columns to ``docs``.

    A ``share`` of the total word count is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed by weight. Null is treated as
    its own source, and null or negative weights count as 0. Documents with no words or null text get no
    copies. Duplicate rows each count and get the same number of copies. The result depends on ``seed``,
    but not on row order or partitioning. Empty input produces empty output.

    Raises:
        ArithmeticError: if the sampling rates do not converge. Unconverged rates are never used.
    """
    key = row_key("source")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        key.alias("key"), F.struct("source").alias("group"), word_count.alias("size")
    )
    unique_docs = materialize(
        doc_sizes.groupBy("key", "group", "size").agg(F.count("*").alias("rows")),
        "sizes",
    )
    histogram = unique_docs.groupBy("group", "size").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("units")
    )
    histogram = materialize(histogram, "histogram")
    sources = histogram.groupBy("group").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.sum("units").alias("units"),
    )
    sources = materialize(
        weight_fn(sources.withColumn("source", F.col("group.source"))), "sources"
    )
    tilts = _solve_tilts(
        histogram, _capped_targets(sources, share, max_copies), max_copies
    )
    return left_join_columns(
        docs,
        key,
        _round_to_copies(lookup_join(unique_docs, tilts, ["group"]), max_copies, seed),
        MIX_COLUMNS,
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan ``copies`` times, with a zero-based index in ``copy``."""
    return mix_plan.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _capped_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Compute capped targets by water-filling: raise the words per unit of weight until ``share`` is allocated."""
    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= max_words)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.select(
                "group",
                "source_size",
                "units",
                F.least(weight * level, max_words).alias("target"),
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and resulting ``words`` with a safeguarded Newton's method.

    The dual's gradient is a source's word count minus its target, and its Hessian is diagonal. Each
    iteration aggregates both over the size histogram. The step uses the log of the word count, which
    is nearly linear in the tilt, and falls back to bisection if it would leave the bracketing interval.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    words = F.col("words")
    max_tilt = math.log(max_copies) + 1
    initial_tilt = (
        F.when(target <= 0, MIN_TILT)
        .when(target >= F.col("source_size") * max_copies, max_tilt)
        .otherwise(0.0)
    )
    state = sources.withColumns(
        {"tilt": initial_tilt, "low": F.lit(MIN_TILT), "high": F.lit(max_tilt)}
    )
    expected_words = F.col("rows") * F.col("size") * _sampling_rate(max_copies)
    slope = F.when(
        _sampling_rate(max_copies) < max_copies, expected_words * F.col("size")
    )
    is_converged = F.abs(words - target) <= TOLERANCE * F.greatest(target, F.lit(1.0))

    low = F.when(words < target, tilt).otherwise(F.col("low"))
    high = F.when(words > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.try_divide(
        F.log(F.try_divide(target, words)) * words, F.col("slope")
    )
    next_tilt = (
        F.when(is_converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        totals = lookup_join(histogram.drop("units"), state, ["group"]).groupBy(
            *state.columns
        )
        totals = totals.agg(
            F.sum(expected_words).alias("words"), F.sum(slope).alias("slope")
        )
        totals = materialize(
            totals.observe(observation, F.count_if(~is_converged).alias("unsolved")),
            "tilts",
        )
        if not observation.get["unsolved"]:
            return totals
        state = totals.withColumns({"tilt": next_tilt, "low": low, "high": high}).drop(
            "words", "slope"
        )
    raise ArithmeticError(
        f"{observation.get['unsolved']} sources are off their target after {MAX_ITERATIONS} iterations"
    )


def _round_to_copies(unique_docs: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Round sampling rates to integer copy counts, carrying each document's rounding error (in words) to the next.

    Each source is hashed into buckets of a few hundred documents. Each bucket is rounded from its longest
    document to its shortest, so the residual error is only a few words.
    """
    doc_hash = F.xxhash64("key", F.lit(seed))
    rate = F.coalesce(
        _sampling_rate(max_copies) * F.try_divide("target", "words"), F.lit(0.0)
    )
    doc_struct = F.struct(
        (F.col("size") * F.col("rows")).alias("mass"),
        doc_hash.alias("draw"),
        "key",
        "size",
        F.when(F.col("size") > 0, F.least(rate, F.lit(float(max_copies))))
        .otherwise(0.0)
        .alias("rate"),
    )

    def round_with_carry(acc: Column, doc: Column) -> Column:
        target_words = acc["carry"] + doc["rate"] * doc["mass"]
        rounded = F.floor(
            F.coalesce(F.try_divide(target_words, doc["mass"]), F.lit(0.0)) + 0.5
        )
        copies = F.greatest(F.lit(0), F.least(rounded, F.lit(max_copies))).cast("int")
        return F.struct(
            (target_words - copies * doc["mass"]).alias("carry"),
            F.array_append(acc["copies"], copies).alias("copies"),
        )

    initial_acc = F.struct(
        F.lit(0.0).alias("carry"), F.array().cast("array<int>").alias("copies")
    )
    return (
        unique_docs.groupBy(
            "group",
            "source_size",
            "target",
            F.pmod(doc_hash, F.ceil(F.col("units") / DOCUMENTS_PER_BUCKET)),
        )
        .agg(F.sort_array(F.collect_list(doc_struct), asc=False).alias("member"))
        .withColumn(
            "copies",
            F.aggregate(
                "member", initial_acc, round_with_carry, lambda acc: acc["copies"]
            ),
        )
        .select("source_size", "target", F.inline(F.arrays_zip("member", "copies")))
        .select(
            "member.key",
            "member.size",
            "source_size",
            "target",
            "member.rate",
            "copies",
        )
    )
