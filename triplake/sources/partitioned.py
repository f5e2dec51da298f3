"""Plain partitioned Parquet tables with crash recovery for writes."""

import secrets
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import StringType, StructType

from triplake.functions.values import name_sql
from triplake.operators.columns import conform_to_schema
from triplake.schema import build_schema
from triplake.sources import files
from triplake.sources.parquet import create_empty_df
from triplake.workspace import materialize, observe, release, session_defaults, staged

# When a few rows span many days, write cost depends on file count rather than data size. AQE
# coalesces by size only, so by default a single task would write all of those files.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Internal column identifying the micro-batch that appended a row. Not part of the table schema.
BATCH_COLUMN = "_batch"

# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_DELETES = 16


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns to write fewer, larger files.

    Unlike `repartition`, a rebalance lets Spark split a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by)


def write_partitions(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str],
    mode: str,
    rows_per_file: int = 0,
) -> None:
    """Write `rows` in `append` or `overwrite` mode, leaving other partitions unchanged."""
    options = {
        "partitionOverwriteMode": "dynamic",
        "maxRecordsPerFile": rows_per_file,
        # With the default attempt ID, this job would also commit task output left by a killed job.
        "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
    }
    writer = cluster_for_write(rows, partition_by).write.options(**options)
    with session_defaults(rows.sparkSession, PARALLEL_WRITE_CONF):
        writer.mode(mode).partitionBy(*partition_by).parquet(root)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table with Hive-style `column=value` partitions.

    Readers need only the data files. A partition is identified by its relative path, such as
    `year=2014/month=9/day=20`. Tables are partitioned by date or into a fixed number of buckets,
    so the lists of partition names stay bounded regardless of row count.

    All writes use Spark's native append and overwrite. These are not atomic, so an operation is
    first logged to `_pending.json`, which `recover` uses to complete or roll back after a failure.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: tuple[str, ...]

    def has_partitions(self) -> bool:
        """Return whether any partition directories exist."""
        return bool(files.glob(self.spark, self._top_folders))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` belong to."""
        partition_values = rows.select(*self.partition_by).distinct()
        names = partition_values.select(
            self._partition_name(struct(*self.partition_by))
        )
        return {name for (name,) in names.collect()}

    def partition_names(self) -> Column:
        """Return `partitions_of` as an aggregate expression to observe during a write."""
        return transform(collect_set(struct(*self.partition_by)), self._partition_name)

    def read(
        self, partitions: Collection[str] | None = None, whole: bool = False
    ) -> DataFrame:
        """Read the given `partitions`, or the entire table by default.

        If `whole` is set, extra columns found in the files are included after the schema's columns.
        This requires schema merging, which scans the Parquet footers.
        """
        paths = self._paths(partitions)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.root)
        columns = self.schema.names
        if not whole:
            return (
                reader.schema(self.schema)
                .parquet(*paths)
                .select(*map(name_sql, columns))
            )
        df = conform_to_schema(reader.parquet(*paths, mergeSchema=True), self.schema)
        return df if BATCH_COLUMN in columns else df.drop(BATCH_COLUMN)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to their partitions."""
        self.recover()
        write_partitions(rows, self.root, self.partition_by, "append")

    def append_once(
        self, rows: DataFrame, stream: str, batch: int, rows_per_file: int = 0
    ) -> None:
        """Append a micro-batch idempotently, skipping it if `stream` already committed `batch`."""
        self.recover()
        if self._last_batch(stream) < batch:
            files.write_json(
                self.spark, self._pending, {"stream": stream, "batch": batch}
            )
            tagged_rows = rows.withColumn(BATCH_COLUMN, lit(f"{stream}/{batch}"))
            write_partitions(
                tagged_rows, self.root, self.partition_by, "append", rows_per_file
            )
            files.write_json(self.spark, self._progress(stream), {"batch": batch})
            files.write_json(self.spark, self._pending, {})

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions that `rows` belong to and truncate any other `partitions`."""
        self.recover()
        self._replace(rows, partitions)

    def hand_over(
        self, partitions: Collection[str], rows: DataFrame, target: "PartitionedTable"
    ) -> None:
        """Overwrite partitions of `target` with `rows`, then truncate this table's `partitions`."""
        self.recover()
        with staged(rows) as path:
            self._commit(path, target, emptied=partitions)

    def recover(self) -> None:
        """Complete or roll back any pending write. Call before deriving a write from `read`."""
        if self._has_commit_log():
            raise ValueError(
                f"{self.root} was written by Spark's file sink, whose commit log would hide "
                "changes. Compact it into a new table and go on with that one."
            )
        pending = files.read_json(self.spark, self._pending)
        if "staged" in pending:
            rows = self.spark.read.parquet(pending["staged"])
            write_partitions(
                rows, pending["target"], pending["partition_by"], "overwrite"
            )
            self._write_no_rows(pending["emptied"])
        elif pending and self._last_batch(pending["stream"]) < pending["batch"]:
            self._undo_append(f"{pending['stream']}/{pending['batch']}")
        if pending:
            files.write_json(self.spark, self._pending, {})

    def _replace(self, rows: DataFrame, partitions: Collection[str]) -> None:
        emptied = set(partitions)
        if emptied:
            rows, observation = observe(rows, partitions=self.partition_names())
        with staged(rows) as path:
            if emptied:
                emptied -= set(observation.get["partitions"])
            self._commit(path, self, emptied)

    def _commit(
        self, path: str, target: "PartitionedTable", emptied: Collection[str]
    ) -> None:
        pending = {
            "staged": path,
            "target": target.root,
            "partition_by": target.partition_by,
            "emptied": sorted(emptied),
        }
        files.write_json(self.spark, self._pending, pending)
        self.recover()

    def _write_no_rows(self, partitions: Collection[str]) -> None:
        """Truncate `partitions` individually, since dynamic overwrite skips those with no rows."""
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        paths = self._paths(partitions)
        with ThreadPoolExecutor(_MAX_CONCURRENT_DELETES) as pool:
            list(
                pool.map(
                    lambda path: empty_df.write.parquet(path, mode="overwrite"), paths
                )
            )

    def _undo_append(self, batch: str) -> None:
        schema = build_schema(self.schema, **{BATCH_COLUMN: StringType()})
        tagged_table = PartitionedTable(
            self.spark, self.root, schema, self.partition_by
        )
        in_failed_batch = col(BATCH_COLUMN).eqNullSafe(batch)
        if affected := self.partitions_of(tagged_table.read().filter(in_failed_batch)):
            self._replace(
                tagged_table.read(affected, whole=True).filter(~in_failed_batch),
                affected,
            )

    def _paths(self, partitions: Collection[str] | None) -> list[str]:
        """Return the existing paths for `partitions`, or for the entire table if None."""
        if partitions is None and self.has_partitions():
            return [self.root if self._has_commit_log() else self._top_folders]
        paths = (f"{self.root}/{partition}" for partition in sorted(partitions or ()))
        return [path for path in paths if files.exists(self.spark, path)]

    def _has_commit_log(self) -> bool:
        return files.exists(self.spark, f"{self.root}/_spark_metadata")

    def _last_batch(self, stream: str) -> int:
        return files.read_json(self.spark, self._progress(stream)).get("batch", -1)

    def _progress(self, stream: str) -> str:
        return f"{self.root}/_stream-{stream}.json"

    def _partition_name(self, partition_values: Column) -> Column:
        null = lit(_NULL_PARTITION)
        segments = (
            concat(
                lit(f"{name}="), coalesce(partition_values[name].cast("string"), null)
            )
            for name in self.partition_by
        )
        return concat_ws("/", *segments)

    @property
    def _top_folders(self) -> str:
        return f"{self.root}/{self.partition_by[0]}=*"

    @property
    def _pending(self) -> str:
        return f"{self.root}/_pending.json"


MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by_keys(*keys: str) -> MergeFunction:
    """Return a merge function that upserts rows by `keys`."""
    return lambda existing, updates: existing.join(
        updates, list(keys), "anti"
    ).unionByName(updates)


class KeyedTable:
    """A table that applies upserts by rewriting only the affected partitions.

    `partitions` maps each partition column to an expression valid on existing rows and updates.
    `merge_fn` takes the affected partitions' existing rows and updates and returns their new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge_fn: MergeFunction,
        **partitions: Column,
    ):
        empty_df = create_empty_df(spark, schema).withColumns(partitions)
        self._table = PartitionedTable(spark, root, empty_df.schema, tuple(partitions))
        self._combine = merge_fn
        self._partitions = partitions

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given `partitions`, or the entire table by default."""
        return self._table.read(partitions).drop(*self._partitions)

    def recover(self) -> None:
        """Complete an interrupted upsert."""
        self._table.recover()

    def upsert(self, updates: DataFrame) -> None:
        """Merge `updates` into the table. This is idempotent, so a batch can be replayed."""
        self.recover()
        updates = materialize(updates, self._table.spark)
        is_new = not self._table.has_partitions()
        affected = (
            ()
            if is_new
            else self._table.partitions_of(updates.withColumns(self._partitions))
        )
        rows = self._combine(self.read(affected), updates).withColumns(self._partitions)
        if is_new:
            self._table.append(rows)
        elif affected:
            self._table.replace(rows)
        release(updates)
