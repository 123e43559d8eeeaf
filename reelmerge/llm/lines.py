"""Remove repeated runs of lines from a corpus, using winnowing over line hashes.

1. Select the minimum line hash in each sliding *window* as a fingerprint. Identical windows select
   the same line, so every repeated run of that length is detected, while only about two out of every
   ``window + 1`` lines are shuffled.
2. Join fingerprint positions on the hash and drop fingerprints that occur only once.
3. Match each remaining position to the earliest one with the same hash selected by an identical window.
   Matching on the hash alone would work for rare lines, but common lines appear in many different runs.
   Even a line found in a third of all documents costs one match per occurrence, with no all-pairs join.
4. Extend each match in both directions while the lines at both positions are equal.
   This gives the full run and its source, and the later occurrence is deleted.

Lines are stored in overlapping *pages*, so a match never needs more than one page of a very long
source document. Segments of a run that spans multiple pages are merged at the end.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmerge.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    iter_batch_slices,
    sorted_distinct,
)
from reelmerge.llm.rows import (
    ROW_KEY_TYPE,
    left_join_columns,
    row_key,
    temp_column_name,
    with_struct_fields,
)
from reelmerge.llm.words import hash_strings, split_words
from reelmerge.operators.lookup import lookup_join
from reelmerge.workspace import materialize

LINES_PER_PAGE = 32
# Per-line values in a page: both halves of the hash, word count, line number, and end line including trailing blanks.
LINE_COLUMNS = {
    "hashes": "bigint",
    "checks": "bigint",
    "words": "int",
    "numbers": "int",
    "ends": "int",
}


@dataclass(frozen=True)
class RunThreshold:
    """Minimum run length: at least ``lines`` lines or ``words`` words. ``words=None`` disables the word threshold."""

    lines: int = 3
    words: int | None = 50

    def __post_init__(self) -> None:
        if self.lines < 1 or (self.words is not None and self.words < 1):
            raise ValueError(f"{self} is out of range")

    @property
    def enough_words(self) -> int:
        return self.words or 1 << 62


def remove_repeated_runs(
    docs: DataFrame, rule: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove every run of lines that meets the ``rule`` threshold and duplicates an earlier run.

    An earlier run is in a document with a smaller id, or starts earlier in the same document. Lines are
    split on line feeds, trimmed of ASCII whitespace, and compared by a 128-bit hash. Blank lines neither
    count toward nor interrupt a run, and are removed with the preceding line. ``removed_lines`` lists
    the zero-based numbers of the deleted lines.

    All rows and other columns are preserved; the text is empty if every line was removed. Null text stays
    null, and empty input produces empty output. Rows with a null id are not deduplicated. Identical rows
    count as one document, and different texts with the same id are ordered by hash. Texts are never
    truncated, and only hashes are shuffled until the deletions are joined back to the texts.
    """
    return delete_runs(docs, find_repeated_runs(docs, rule))


def find_repeated_runs(
    docs: DataFrame, rule: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return each repeated run's document ``key``, ``first`` and ``last`` line, ``source`` and ``source_first``."""
    pages = line_pages(docs, rule)
    page_pairs = _match_fingerprints(pages, rule).groupBy("page", "source_page")
    page_pairs = page_pairs.agg(
        F.collect_set(F.struct("offset", "source_offset")).alias("matches")
    )
    source_pages = pages.select(
        *[F.col(name).alias(f"source_{name}") for name in pages.columns]
    )
    source_pages = source_pages.drop("source_words", "source_ends", "source_chosen")
    candidates = lookup_join(page_pairs, source_pages, ["source_page"]).join(
        pages.drop("chosen"), "page"
    )
    schema = f"key {ROW_KEY_TYPE}, source {ROW_KEY_TYPE}, shift int, start int, stop int, first int, last int, source_first int"
    return _merge_adjacent_matches(
        candidates.mapInArrow(_make_batch_mapper(_extend, rule), schema)
    )


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Delete the given ``find_repeated_runs`` results from ``docs`` and list the line numbers in ``removed_lines``."""
    temp_col = temp_column_name()
    lines = runs.select("key", F.explode(F.sequence("first", "last")).alias("line"))
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it would broadcast them.
    removed_lines = (
        lines.groupBy("key")
        .agg(F.sort_array(F.collect_set("line")).alias(temp_col))
        .hint("merge")
    )
    return with_struct_fields(
        left_join_columns(docs, row_key(), removed_lines, [temp_col]),
        _remove_lines(F.col(temp_col)),
    ).drop(temp_col)


def line_pages(docs: DataFrame, rule: RunThreshold) -> DataFrame:
    """Build pages with the ``LINE_COLUMNS`` of non-blank lines from ``start``, and fingerprint offsets in ``chosen``."""

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                pages = _split_into_pages(batch[row_slice], rule)
                yield pages.append_column(
                    "chosen", _Windows(pages, rule).fingerprints()
                )

    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        row_key().alias("key"), "text"
    )
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in LINE_COLUMNS.items()
    )
    pages = texts.mapInArrow(
        paginate, f"key {ROW_KEY_TYPE}, start int, {array_fields}, chosen array<int>"
    )
    return materialize(
        pages.withColumn("page", F.monotonically_increasing_id()), "line-pages"
    )


def _match_fingerprints(pages: DataFrame, rule: RunThreshold) -> DataFrame:
    """Return the ``page`` and ``offset`` of each repeated fingerprint and of its earliest match."""
    offset_hashes = F.transform(
        "chosen",
        lambda offset: F.struct(
            offset.alias("offset"), pages.hashes[offset].alias("hash")
        ),
    )
    fingerprints = pages.select("page", F.inline(offset_hashes))
    duplicates = fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    duplicates = lookup_join(fingerprints, duplicates, ["hash"], "semi").groupBy("page")
    candidate_pages = pages.join(
        duplicates.agg(F.collect_list("offset").alias("shared")), "page"
    ).drop("numbers", "ends", "chosen")
    schema = f"hash bigint, window bigint, key {ROW_KEY_TYPE}, line int, page bigint, offset int"
    positions = materialize(
        candidate_pages.mapInArrow(
            _make_batch_mapper(_select_window_fingerprints, rule), schema
        ),
        "line-positions",
    )
    earliest = positions.groupBy("hash", "window").agg(
        F.min(F.struct("key", "line", "page", "offset")).alias("source")
    )
    return (
        lookup_join(positions, earliest, ["hash", "window"])
        .filter(F.struct("key", "line") > F.struct("source.key", "source.line"))
        .selectExpr(
            "page",
            "offset",
            "source.page AS source_page",
            "source.offset AS source_offset",
        )
    )


def _merge_adjacent_matches(segments: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping segments that have the same source and the same offset from it."""
    partition_cols = ["key", "source", "shift"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "stop")
    is_new_run = F.col("start") > F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.distinct()
        .withColumn("is_new", is_new_run)
        .withColumn("run", F.count_if("is_new").over(window_spec))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("source_first").alias("source_first"),
        )
        .select("key", "first", "last", "source", "source_first")
    )


def _remove_lines(numbers: Column) -> Column:
    lines = F.split("text", "\n")
    # Selecting the remaining lines by index keeps the cost linear for texts with many lines.
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    filtered_text = F.transform(
        F.array(lines),
        lambda arr: F.array_join(F.transform(keep_indices, lambda i: arr[i]), "\n"),
    )[0]
    return F.struct(
        F.when(numbers.isNull(), F.col("text")).otherwise(filtered_text).alias("text"),
        F.coalesce(numbers, F.array().cast("array<int>")).alias("removed_lines"),
    )


def _make_batch_mapper(
    batch_fn: Callable[[pa.RecordBatch, RunThreshold], pa.RecordBatch],
    rule: RunThreshold,
) -> Callable:
    return lambda batches: (batch_fn(batch, rule) for batch in batches)


def _split_into_pages(docs: pa.RecordBatch, rule: RunThreshold) -> pa.RecordBatch:
    """Split documents into pages with the minimum overlap needed for every window to fit in one page."""
    doc_lines = pc.split_pattern(docs["text"], "\n")
    lines = pc.ascii_trim_whitespace(doc_lines.flatten())
    bounds = lengths_to_offsets(doc_lines.value_lengths())
    word_counts = np.diff(split_words(lines)[1])
    nonblank = np.flatnonzero(word_counts)
    line_to_doc = np.searchsorted(bounds, nonblank, "right") - 1
    nonblank_bounds = np.searchsorted(nonblank, bounds)
    ends = np.minimum(np.append(nonblank, bounds[-1])[1:], bounds[line_to_doc + 1]) - 1
    values = [hash_strings(lines, seed)[nonblank].view(np.int64) for seed in range(2)]
    values += [
        column.astype(np.int32)
        for column in (
            word_counts[nonblank],
            nonblank - bounds[line_to_doc],
            ends - bounds[line_to_doc],
        )
    ]

    n_lines = np.diff(nonblank_bounds)
    overlap = rule.lines - 1
    n_pages = np.maximum(-(-(n_lines - overlap) // LINES_PER_PAGE), n_lines > 0)
    page_to_doc = np.repeat(np.arange(len(docs)), n_pages)
    starts = concat_ranges(np.zeros_like(n_pages), n_pages) * LINES_PER_PAGE
    lengths = np.minimum(LINES_PER_PAGE + overlap, n_lines[page_to_doc] - starts)
    line_indices = concat_ranges(nonblank_bounds[page_to_doc] + starts, lengths)
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column[line_indices]) for column in values
    ]
    return pa.record_batch(
        [docs["key"].take(page_to_doc), starts.astype(np.int32), *list_arrays],
        ["key", "start", *LINE_COLUMNS],
    )


class _Windows:
    """The shortest windows that meet the threshold, starting or ending at each line of a flattened batch of pages."""

    def __init__(self, pages: pa.RecordBatch, rule: RunThreshold) -> None:
        self.hashes, self.bounds = flatten_lists(pages["hashes"])
        self.page = np.repeat(np.arange(len(pages)), np.diff(self.bounds))
        word_counts = flatten_lists(pages["words"])[0]
        line_indices = np.arange(len(self.hashes))
        min_words = rule.enough_words
        word_offsets = lengths_to_offsets(word_counts)
        forward_ends = (
            np.minimum(
                line_indices + rule.lines,
                np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
            )
            - 1
        )
        backward_starts = np.maximum(
            line_indices - rule.lines + 1,
            np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1,
        )
        first = np.concatenate([line_indices, backward_starts])
        last = np.concatenate([forward_ends, line_indices])
        fits_in_page = (first >= np.tile(self.bounds[self.page], 2)) & (
            last < np.tile(self.bounds[self.page + 1], 2)
        )
        spans = sorted_distinct((first << 32 | last)[fits_in_page])
        self.first = spans >> 32
        self.last = spans & 0xFFFFFFFF
        # A line that forms a window by itself is always a fingerprint, so rank it first. Ties go to the rightmost line.
        order = np.lexsort((-line_indices, self.hashes, word_counts < min_words))
        ranks = np.append(np.argsort(order), 0)
        self.minima = order[
            np.minimum.reduceat(
                ranks, np.column_stack([self.first, self.last + 1]).ravel()
            )[::2]
        ]

    def fingerprints(self) -> pa.Array:
        line_indices = sorted_distinct(self.minima)
        offsets = (line_indices - self.bounds[self.page[line_indices]]).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(line_indices, self.bounds).astype(np.int32), offsets
        )


def _select_window_fingerprints(
    pages: pa.RecordBatch, rule: RunThreshold
) -> pa.RecordBatch:
    """Return the position of each ``shared`` fingerprint, once per window that selected it."""
    windows, (offsets, bounds) = _Windows(pages, rule), flatten_lists(pages["shared"])
    is_shared = np.isin(
        windows.minima, offsets + np.repeat(windows.bounds[:-1], np.diff(bounds))
    )
    line_indices = windows.minima[is_shared]
    first = windows.first[is_shared]
    last = windows.last[is_shared]
    page_indices = windows.page[line_indices]
    combined_hashes = flatten_lists(pages["checks"])[0] ^ windows.hashes
    offsets = (line_indices - windows.bounds[page_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "hash": windows.hashes[line_indices],
            "window": RollingHash()
            .spans(combined_hashes, first, last + 1)
            .view(np.int64),
            "key": pages["key"].take(page_indices),
            "line": pages["start"].to_numpy()[page_indices] + offsets,
            "page": pages["page"].take(page_indices),
            "offset": offsets,
        }
    )


def _extend(pairs: pa.RecordBatch, rule: RunThreshold) -> pa.RecordBatch:
    """Extend each page pair's matches in both directions (vectorized) and keep runs that meet the threshold."""
    (hashes, bounds), (source_hashes, source_bounds) = flatten_lists(
        pairs["hashes"]
    ), flatten_lists(pairs["source_hashes"])
    checks = flatten_lists(pairs["checks"])[0]
    source_checks = flatten_lists(pairs["source_checks"])[0]
    offsets, source_offsets = (
        field.to_numpy() for field in pairs["matches"].flatten().flatten()
    )
    pair_indices = np.repeat(np.arange(len(pairs)), pairs["matches"].value_lengths())
    line_indices = bounds[pair_indices] + offsets
    source_shift = source_bounds[pair_indices] + source_offsets - line_indices
    low = np.maximum(bounds[pair_indices], source_bounds[pair_indices] - source_shift)
    high = np.minimum(
        bounds[pair_indices + 1], source_bounds[pair_indices + 1] - source_shift
    )

    def find_first_mismatch(direction: int) -> np.ndarray:
        cursors = line_indices.copy()
        active = np.arange(len(line_indices))
        while (
            active := active[
                (cursors[active] >= low[active]) & (cursors[active] < high[active])
            ]
        ).size:
            pos = cursors[active]
            source_pos = cursors[active] + source_shift[active]
            active = active[
                (hashes[pos] == source_hashes[source_pos])
                & (checks[pos] == source_checks[source_pos])
            ]
            cursors[active] += direction
        return cursors

    start = find_first_mismatch(-1) + 1
    stop = find_first_mismatch(1)
    word_offsets = lengths_to_offsets(flatten_lists(pairs["words"])[0])
    meets_threshold = (stop - start >= rule.lines) | (
        word_offsets[stop] - word_offsets[start] >= rule.enough_words
    )
    pair_indices, start, stop, source_shift = np.unique(
        np.stack([pair_indices, start, stop, source_shift])[:, meets_threshold], axis=1
    )
    doc_shift = pairs["start"].to_numpy()[pair_indices] - bounds[pair_indices]
    positions = {
        "shift": source_shift
        + pairs["source_start"].to_numpy()[pair_indices]
        - source_bounds[pair_indices]
        - doc_shift,
        "start": start + doc_shift,
        "stop": stop + doc_shift,
        "first": flatten_lists(pairs["numbers"])[0][start],
        "last": flatten_lists(pairs["ends"])[0][stop - 1],
        "source_first": flatten_lists(pairs["source_numbers"])[0][start + source_shift],
    }
    keys = {
        "key": pairs["key"].take(pair_indices),
        "source": pairs["source_key"].take(pair_indices),
    }
    return pa.record_batch(
        keys | {name: values.astype(np.int32) for name, values in positions.items()}
    )
