"""Shared scratch storage that survives executor loss.

Each intermediate table is written to a new subdirectory of the shared `spark.checkpoint.dir`. Jobs
release intermediate tables once later steps supersede them. The remaining tables may back a result
for the lifetime of the application, so cleaning them up is left to the owner of that directory.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from triplake.sources import files

# Storage path of each DataFrame returned by `materialize` in this process.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_intermediates: ContextVar[list[DataFrame]] = ContextVar("steps_of_job")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in Spark local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage whose name starts with `prefix`."""
    return f"{_shared_root(spark).rstrip('/')}/triplake/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staged(df: DataFrame) -> Iterator[str]:
    """Write `df` as Parquet to a new staging directory and yield its path.

    The directory is deleted when the block succeeds, so long-running streams do not fill shared
    storage. It is kept on failure, because a later run may need it for recovery.
    """
    staging_path = scratch_folder(df.sparkSession, "staged")
    df.write.parquet(staging_path)
    yield staging_path
    _delete_folder(df.sparkSession, staging_path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer an actual size instead of an estimate. If
    `spark` is given, the table is read in that session, which detaches a micro-batch from its
    streaming query's session.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    table = (spark or df.sparkSession).read.schema(df.schema).parquet(path)
    _materialized_paths[table] = path
    _job_intermediates.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing materialized `tables`, which must not be read again.

    DataFrames that were not returned by `materialize` are ignored.
    """
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            _delete_folder(table.sparkSession, path)


def leaving_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step `job` to materialize its result and release its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _job_intermediates.set(intermediates := [])
        try:
            result = job(*args, **kwargs)
        finally:
            _job_intermediates.reset(token)
        result = materialize(result)
        release(*intermediates)
        return result

    return wrapper


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute `aggregates` over its rows in the same pass."""
    observed_df, observation = observe(df, **aggregates)
    return materialize(observed_df), observation.get


def observe(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach named `aggregates` to `df` as observed metrics, available after its first action."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metric_exprs), observation


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, skipping any keys that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
