"""Exactly-once streaming sinks backed by plain Parquet, with one folder per micro-batch.

Writes are idempotent: a batch retried after a restart overwrites its own folder, and readers skip
uncommitted folders. The cost of a batch therefore scales with its size rather than the table's.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from reelmerge.operators.frames import create_local_df, union_all
from reelmerge.schemas import BOOLEAN, LONG, TIMESTAMP
from reelmerge.sources import folders

BATCHES_PER_SUMMARY = 16
FAN_IN = 16
DEFAULT_NUM_BUCKETS = 32


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _count_committed_batches(spark: SparkSession, path: str, *prefixes: str) -> int:
    """Return the number of committed batches. Only readers outside the stream need this directory listing."""
    partitions = [
        (int(batch_id), prefix)
        for prefix in prefixes
        for batch_id in folders.partition_values(spark, path, prefix)
    ]
    committed_ids = (
        batch_id
        for batch_id, prefix in sorted(partitions)[::-1]
        if folders.is_committed(spark, f"{path}/{prefix}={batch_id}")
    )
    return next(committed_ids, -1) + 1


def _read(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions rows on the ``by`` columns into ``count`` subfolders, so key lookups can prune buckets."""

    by: Sequence[str]
    count: int = DEFAULT_NUM_BUCKETS

    def number(self) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.count)).alias("bucket")

    def of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the rows of ``df``. Triggers a Spark job."""
        return [row.bucket for row in df.select(self.number()).distinct().collect()]

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` partitioned by bucket, rebalancing to split skewed buckets across tasks."""
        df = df.select("*", self.number()).hint("rebalance", "bucket")
        folders.overwrite_writer(df).partitionBy("bucket").parquet(path)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        wanted: Collection[int],
    ) -> DataFrame:
        input_paths = []
        for path in paths:
            stored_buckets = set(
                map(int, folders.partition_values(spark, path, "bucket"))
            )
            input_paths += (
                [path]
                if stored_buckets <= set(wanted)
                else [f"{path}/bucket={n}" for n in stored_buckets.intersection(wanted)]
            )
        return _read(spark, input_paths, schema)


def _write(
    df: DataFrame, path: str, buckets: BucketSpec | None, sorted_by: str | None = None
) -> None:
    """Write Parquet, partitioned by ``buckets`` or else range-sorted by ``sorted_by``, if set, for data skipping."""
    if buckets:
        buckets.write(df, path)
        return
    if sorted_by:
        df = df.repartitionByRange(
            sorted_by, F.xxhash64(*df.columns)
        ).sortWithinPartitions(sorted_by)
    folders.overwrite_writer(df).parquet(path)


def build_range_filter(df: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a filter on the min/max range of ``column`` in ``df``, widened by ``margin``. Triggers a Spark job.

    Timestamps are handled as epoch microseconds because Python datetimes cannot exceed the year 9999.
    """
    is_timestamp = df.schema[column].dataType == TIMESTAMP
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    bounds = [
        F.lit(bound).cast("bigint")
        for bound in df.agg(F.min(value) - margin, F.max(value) + margin).first()
    ]
    return F.col(column).between(
        *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that supports range scans on ``sorted_by`` or lookups by ``buckets``.

    Every ``FAN_IN`` batches are also compacted into one folder, every ``FAN_IN`` of those into
    another, and so on. The number of folders to read therefore grows logarithmically with the
    batch count, and their paths are derived from the batch ID.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sorted_by: str | None = None
    buckets: BucketSpec | None = None

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows read back from storage."""
        _write(df.select(*self.schema.names), self._folder(batch_id, 1), self.buckets)
        num_batches = 1
        while (batch_id + 1) % (num_batches * FAN_IN) == 0:
            num_batches *= FAN_IN
        if num_batches > 1:
            start = batch_id + 1 - num_batches
            paths = [*self._folders(start, batch_id), self._folder(batch_id, 1)]
            _write(
                _read(self.spark, paths, self.schema),
                self._folder(start, num_batches),
                self.buckets,
                self.sorted_by,
            )
        return self.read(since=batch_id, before=batch_id + 1)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the batches in ``[since, before)``, defaulting to all committed batches."""
        before = (
            _count_committed_batches(self.spark, self.path, "batch")
            if before is None
            else before
        )
        return _read(self.spark, list(self._folders(since, before)), self.schema)

    def read_span(self, df: DataFrame, before: int, margin: int = 0) -> DataFrame:
        """Read batches prior to ``before``, filtered to the range of ``df`` (see ``build_range_filter``)."""
        return self.read(before).filter(build_range_filter(df, self.sorted_by, margin))

    def read_buckets(
        self, wanted: Collection[int], before: int, since: int = 0
    ) -> DataFrame:
        return self.buckets.read(
            self.spark, list(self._folders(since, before)), self.schema, wanted
        )

    def _folder(self, start: int, num_batches: int) -> str:
        return (
            f"{self.path}/batch={start}"
            if num_batches == 1
            else f"{self.path}/batches={start}-{start + num_batches - 1}"
        )

    def _folders(self, start: int, stop: int) -> Iterator[str]:
        while start < stop:
            num_batches = 1
            while (
                start % (num_batches * FAN_IN) == 0
                and start + num_batches * FAN_IN <= stop
            ):
                num_batches *= FAN_IN
            while num_batches > 1 and not folders.is_committed(
                self.spark, self._folder(start, num_batches)
            ):
                num_batches //= FAN_IN
            yield self._folder(start, num_batches)
            start += num_batches


class SequenceLog:
    """An append-only log of events sequenced per key by ``order_by``, whose first column is the event time.

    A late event must be compared with its predecessor, which can be arbitrarily old. The log is
    periodically compacted into a summary of all batches so far: each key's latest event before a
    cutoff, plus all events at or after it. The cutoff is the median event time of recent batches,
    which makes it robust to far-future timestamps.

    Events and summaries are bucketed by all or some of the keys. A batch reads only the affected
    buckets, and each lookback depends on how late that bucket's events are, not on the age of the
    stream. The bucket count is part of the path, so a log cannot be read with the wrong count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
        buckets: BucketSpec,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._order = order_by
        self._buckets = buckets
        self._path = f"{path}/buckets={buckets.count}"
        self._events = BatchLog(spark, f"{self._path}/events", schema, buckets=buckets)
        self._instant = F.unix_micros(order_by[0])

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its events read back from storage."""
        stored_events = self._events.append(df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SUMMARY == 0:
            self._summarize(batch_id)
        return stored_events

    def read_around(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """For each key in ``new_events``, read at least the events since its earliest new one, and the one before."""
        start_times = dict(
            new_events.groupBy(self._buckets.number())
            .agg(F.min(self._instant))
            .collect()
        )
        return self._complete_from(start_times, batch_id) if start_times else new_events

    def _summarize(self, batch_id: int) -> None:
        recent_events = self._events.read(
            since=batch_id + 1 - BATCHES_PER_SUMMARY, before=batch_id + 1
        )
        cutoff = recent_events.agg(F.percentile_approx(self._instant, 0.5)).first()[0]
        if cutoff is None:
            return
        events = self._complete_from(
            dict.fromkeys(range(self._buckets.count), cutoff), batch_id
        )
        value_columns = [
            name
            for name in self._schema.names
            if name not in (*self._keys, *self._order)
        ]
        older_by_key = events.filter(self._instant < cutoff).groupBy(*self._keys)
        latest_before_cutoff = older_by_key.agg(
            F.max(F.struct(*self._order, *value_columns)).alias("event")
        ).select(*self._keys, "event.*")
        summary = events.filter(self._instant >= cutoff).unionByName(
            latest_before_cutoff
        )
        self._buckets.write(
            summary, f"{self._path}/summaries/batch={batch_id}/cutoff={cutoff}"
        )

    def _complete_from(
        self, start_times: Mapping[int, int], batch_id: int
    ) -> DataFrame:
        """Read each bucket's latest prior summary with a cutoff at or before its start time, plus all later batches."""
        pending_buckets, dfs = set(start_times), []
        for summary_batch_id in reversed(
            range(BATCHES_PER_SUMMARY - 1, batch_id, BATCHES_PER_SUMMARY)
        ):
            folder = f"{self._path}/summaries/batch={summary_batch_id}"
            for cutoff in folders.list_committed_partitions(
                self._spark, folder, "cutoff"
            ):
                if covered_buckets := {
                    bucket
                    for bucket in pending_buckets
                    if int(cutoff) <= start_times[bucket]
                }:
                    dfs.append(
                        self._buckets.read(
                            self._spark,
                            [f"{folder}/cutoff={cutoff}"],
                            self._schema,
                            covered_buckets,
                        )
                    )
                    dfs.append(
                        self._events.read_buckets(
                            covered_buckets,
                            since=summary_batch_id + 1,
                            before=batch_id + 1,
                        )
                    )
                    pending_buckets -= covered_buckets
            if not pending_buckets:
                return union_all(dfs)
        return union_all(
            [*dfs, self._events.read_buckets(pending_buckets, before=batch_id + 1)]
        )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each batch writes its changes to ``changes=<batch>``. After ``changes_per_snapshot`` such batches, the
    next also writes a full snapshot to ``snapshot=<batch>``, so readers can skip all earlier folders.
    That snapshot is sorted for range scans by ``sorted_by``, whose value must never change for a key.
    If ``buckets`` is set, on all or some of the keys, changes and snapshots are bucketed instead.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    changes_per_snapshot: int = 16
    sorted_by: str | None = None
    buckets: BucketSpec | None = None

    def upsert(
        self, df: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting the keys where ``remove`` is true."""
        changes = df.select(
            *self.schema.names,
            (
                F.lit(False) if remove is None else F.coalesce(remove, F.lit(False))
            ).alias("_removed"),
            F.lit(batch_id).cast("bigint").alias("_batch"),
        )
        base_paths, delta_paths = self._current_folders(batch_id)
        changes_path, snapshot_path = (
            f"{self.path}/{prefix}={batch_id}" for prefix in ("changes", "snapshot")
        )
        if not base_paths:
            _write(self._kept(changes), snapshot_path, self.buckets)
            return
        # Only this write evaluates ``df``: a stateful stream must not be evaluated twice.
        _write(changes, changes_path, self.buckets)
        if len(delta_paths) >= self.changes_per_snapshot:
            _write(
                self._combine(base_paths, [*delta_paths, changes_path]),
                snapshot_path,
                self.buckets,
                self.sorted_by,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._combine(*self._current_folders(before))

    def read_span(self, df: DataFrame, before: int, margin: int = 0) -> DataFrame:
        """Read the table prior to batch ``before``, filtered to the range of ``df`` (see ``build_range_filter``)."""
        range_filter = build_range_filter(df, self.sorted_by, margin)
        return self._combine(
            *self._current_folders(before),
            lambda *args: _read(*args).filter(range_filter),
        )

    def read_buckets(self, wanted: Collection[int], before: int) -> DataFrame:
        """Read the ``wanted`` buckets prior to batch ``before``, without scanning other buckets."""
        df = self._combine(
            *self._current_folders(before), partial(self.buckets.read, wanted=wanted)
        )
        # Folders written without bucketing are read in full, so their rows still need filtering.
        return df.filter(self.buckets.number().isin(list(wanted)))

    def _current_folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the changes written after it."""
        before = (
            _count_committed_batches(self.spark, self.path, "snapshot", "changes")
            if before is None
            else before
        )
        for snapshot_id in reversed(range(before)):
            if folders.is_committed(self.spark, f"{self.path}/snapshot={snapshot_id}"):
                delta_paths = [
                    f"{self.path}/changes={batch_id}"
                    for batch_id in range(snapshot_id + 1, before)
                ]
                return [f"{self.path}/snapshot={snapshot_id}"], delta_paths
        return [], []

    def _combine(
        self,
        base_paths: Sequence[str],
        delta_paths: Sequence[str],
        reader: Callable = _read,
    ) -> DataFrame:
        snapshot = reader(self.spark, base_paths, self.schema)
        if not delta_paths:
            return snapshot
        schema = StructType(
            [
                *self.schema,
                StructField("_removed", BOOLEAN),
                StructField("_batch", LONG),
            ]
        )
        changes = reader(self.spark, delta_paths, schema)
        latest_changes = (
            changes.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), "_batch").alias("row"))
            .select("row.*")
        )
        unchanged_rows = snapshot.join(changes, list(self.keys), "anti").select(
            *self.schema.names
        )
        return unchanged_rows.union(self._kept(latest_changes))

    def _kept(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("_removed")).select(*self.schema.names)
