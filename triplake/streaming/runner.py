"""Run streaming queries that write to tables, until the backlog is processed or they are stopped."""

import logging
import signal
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triplake.sources import files
from triplake.sources.parquet import read_if_written
from triplake.sources.partitioned import KeyedTable, PartitionedTable, upsert_by_keys
from triplake.workspace import is_local_mode, scratch_folder, session_defaults

log = logging.getLogger(__name__)

# For state that grows with trip volume or history length and would not fit on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PROGRESS_POLL_SECONDS = 2
_DROPPED_ROWS_FILE = "dropped_rows.json"


@dataclass(frozen=True)
class Sink:
    """A job's output `path` and the `checkpoint` location it resumes from after a restart."""

    path: str
    checkpoint: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Sink":
        """Create a new sink in shared scratch storage."""
        folder = scratch_folder(spark, prefix)
        return cls(f"{folder}/table", f"{folder}/checkpoint")


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming job.

    `batch_size` limits each micro-batch; see `Topic.subscribe`. Without an `interval`, the job
    processes the backlog and stops. Otherwise it polls for new messages at that interval until it
    receives SIGINT or SIGTERM, and then processes the remaining backlog.
    """

    batch_size: int | None = None
    interval: timedelta | None = None


AVAILABLE_NOW = TriggerConfig()


class LateRowsError(RuntimeError):
    """Raised when messages arrive further out of order than the topic's `disorder` allows."""


@dataclass
class StreamResult:
    """Metrics for a single run. `read()` returns the job's full output, including earlier runs."""

    read: Callable[[], DataFrame]
    batches: int = 0
    counts: Counter = field(default_factory=Counter)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    read_output: Callable[[], DataFrame],
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Mapping[str, str] | None = None,
) -> StreamResult:
    """Run the streaming query defined by `writer` and accumulate its observed metrics.

    Query failures propagate. If the watermark drops late rows, this run and every restart from the
    same checkpoint raise `LateRowsError`.
    """
    _require_no_dropped_rows(spark, checkpoint)
    result = StreamResult(read_output)
    settings = dict(settings or {})
    if is_local_mode(spark):
        # State partitions are never coalesced, and the default of 200 is too many for a few cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )

    def run_query(stop_event: threading.Event, **trigger_options) -> None:
        with session_defaults(spark, settings):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger_options)
                .start()
            )
        try:
            _monitor_query(
                query,
                result,
                stop_event,
                partial(_record_dropped_rows, spark, checkpoint),
            )
        finally:
            query.stop()

    if pace.interval is not None:
        with _capture_stop_signals() as stop_event:
            run_query(
                stop_event, processingTime=f"{pace.interval.total_seconds()} seconds"
            )
        log.info("Working off the backlog before stopping")
    run_query(threading.Event(), availableNow=True)
    log.info("Stream stopped after %d batches: %s", result.batches, dict(result.counts))
    return result


@contextmanager
def _capture_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets within the block instead of ending the process."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _monitor_query(
    query: StreamingQuery,
    result: StreamResult,
    stop_event: threading.Event,
    on_dropped_rows: Callable[[int], None],
) -> None:
    """Wait for the query to terminate, polling progress because Spark keeps only recent updates."""
    last_batch_id, terminated = -1, False
    while not terminated:
        if stop_event.is_set():
            query.stop()
        try:
            terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        finally:
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and progress.numInputRows:
                    last_batch_id = progress.batchId
                    result.batches += 1
                    for metrics in progress.observedMetrics.values():
                        result.counts.update(metrics.asDict())
                    if any(
                        operator.numRowsDroppedByWatermark
                        for operator in progress.stateOperators
                    ):
                        on_dropped_rows(last_batch_id)


def _record_dropped_rows(spark: SparkSession, checkpoint: str, batch: int) -> None:
    files.write_json(spark, f"{checkpoint}/{_DROPPED_ROWS_FILE}", {"batch": batch})
    _require_no_dropped_rows(spark, checkpoint)


def _require_no_dropped_rows(spark: SparkSession, checkpoint: str) -> None:
    if marker := files.read_json(spark, f"{checkpoint}/{_DROPPED_ROWS_FILE}"):
        raise LateRowsError(
            f"Batch {marker['batch']} had rows behind the watermark, so the output is incomplete. "
            "Rebuild it from a new checkpoint with a larger topic disorder, or with none."
        )


def append_stream(
    df: DataFrame,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamResult:
    """Append `df` to a Parquet table exactly once, using the file sink's commit log."""
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet")
        .options(path=sink.path, maxRecordsPerFile=rows_per_file or 0)
        .partitionBy(list(partition_by))
    )
    read_output = partial(read_if_written, spark, sink.path, df.schema)
    return run_stream(spark, writer, sink.checkpoint, read_output, pace, settings)


def append_to_partitions(
    df: DataFrame,
    sink: Sink,
    partition_by: Sequence[str],
    pace: TriggerConfig = AVAILABLE_NOW,
    rows_per_file: int | None = None,
) -> StreamResult:
    """Append `df` exactly once to a `PartitionedTable` that other jobs may also modify."""
    spark = df.sparkSession
    table = PartitionedTable(spark, sink.path, df.schema, tuple(partition_by))
    files.make_folder(spark, sink.path)
    table.recover()

    def append_batch(batch_df: DataFrame, batch: int) -> None:
        query_id = files.read_json(spark, f"{sink.checkpoint}/metadata")["id"]
        table.append_once(batch_df, query_id, batch, rows_per_file or 0)

    writer = df.writeStream.foreachBatch(append_batch)
    return run_stream(spark, writer, sink.checkpoint, table.read, pace)


def log_updates(
    aggregates: DataFrame, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Append each micro-batch's updates to the per-trip `aggregates` to a Parquet table.

    Each batch writes to its own partition, which is overwritten if the batch is replayed.
    """
    spark = aggregates.sparkSession
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch: batch_df.write.mode("overwrite").parquet(
            f"{sink.path}/batch={batch}"
        )
    )
    read_output = partial(read_if_written, spark, sink.path, aggregates.schema)
    return run_stream(
        spark, writer, sink.checkpoint, read_output, pace, ROCKSDB_STATE_CONF
    )


def upsert_stream(
    aggregates: DataFrame,
    sink: Sink,
    key_columns: Sequence[str],
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Mapping[str, str] = ROCKSDB_STATE_CONF,
    **partition_exprs: Column,
) -> StreamResult:
    """Upsert streaming `aggregates` into a table that is unique on `key_columns`.

    `partition_exprs` must depend only on the keys. A batch rewrites only the partitions it changes.
    """
    spark = aggregates.sparkSession
    table = KeyedTable(
        spark,
        sink.path,
        aggregates.schema,
        upsert_by_keys(*key_columns),
        **partition_exprs,
    )
    return merge_stream(aggregates, table, sink.checkpoint, pace, settings)


def merge_stream(
    aggregates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Mapping[str, str] = ROCKSDB_STATE_CONF,
) -> StreamResult:
    """Upsert the streaming `aggregates` updated by each micro-batch into `table`.

    Updates are running totals, so the table includes open windows and batch replays are idempotent.
    """
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return run_stream(
        aggregates.sparkSession, writer, checkpoint, table.read, pace, settings
    )
