"""Read Parquet files whose schemas differ from file to file."""

import json
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pandas_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from triplake.functions.times import nanos_to_millis
from triplake.functions.values import name_sql
from triplake.schema import build_schema
from triplake.workspace import materialize, release

log = logging.getLogger(__name__)

# Type marker for nanosecond timestamps, which Spark does not support. They are read as BIGINT.
_NANOSECONDS = "nanoseconds"
_BYTES_PER_TASK = 64 * 1024 * 1024
_FILES_PER_TASK = 500


class FileGroups(NamedTuple):
    """One DataFrame per schema group (`tables`) and the number of skipped files (`left_out`)."""

    tables: list[DataFrame]
    left_out: int


def with_row_origin(scan: DataFrame) -> DataFrame:
    """Add the source file path (`_file`) and row index (`_row`) to a file scan."""
    return scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )


def read_by_file_schema(
    spark: SparkSession, path: str, expected_columns: Sequence[str]
) -> FileGroups:
    """Recursively read the files under `path` with their stored schemas, adding `_file` and `_row`.

    Executors read the footers into a manifest, and only the distinct schemas are collected to the
    driver. If their shared columns have matching types, a single scan reads all files. Otherwise
    each schema group is read separately from the manifest.

    Files are read regardless of extension. A file is skipped with a warning if it has none of
    `expected_columns`, or has neither the Parquet extension nor its magic bytes. Nanosecond
    timestamps are truncated to milliseconds.
    """
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    manifest = materialize(
        _with_column_types(listing.select("path", "length"), expected_columns)
    )
    tasks_by_schema, num_skipped = {}, 0
    schema_stats = manifest.groupBy("types").agg(
        count("*"), F.sum("length"), F.min("path")
    )
    for types_json, num_files, total_bytes, sample_path in sorted(
        schema_stats.collect()
    ):
        if types_json == "{}":
            num_skipped = num_files
            log.warning(
                "Leaving out %d files without trips, such as %s", num_files, sample_path
            )
        else:
            tasks_by_schema[types_json] = math.ceil(
                total_bytes / _BYTES_PER_TASK + num_files / _FILES_PER_TASK
            )

    merged = {
        name: dtype
        for types_json in tasks_by_schema
        for name, dtype in json.loads(types_json).items()
    }
    if (
        tasks_by_schema
        and not num_skipped
        and all(
            merged | json.loads(types_json) == merged for types_json in tasks_by_schema
        )
    ):
        release(manifest)
        scan = spark.read.schema(_build_read_schema(merged)).parquet(
            path, recursiveFileLookup=True
        )
        return FileGroups([_convert_nanos_columns(with_row_origin(scan), merged)], 0)
    tables = [
        _read_manifest_files(
            manifest.where(col("types") == types_json),
            json.loads(types_json),
            num_tasks,
        )
        for types_json, num_tasks in tasks_by_schema.items()
    ]
    return FileGroups(tables, num_skipped)


def _make_file_opener():
    """Return a function that opens a Parquet file by URI, or returns None for other formats.

    The function is nested so that it is serialized by value and shipped with the tasks.
    """

    def open_parquet(uri: str) -> pq.ParquetFile | None:
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            fs, path = pyarrow.fs.LocalFileSystem(), rest
        else:
            fs, path = pyarrow.fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
        if not path.endswith(".parquet"):
            with fs.open_input_file(path) as file:
                if file.read(4) != b"PAR1":
                    return None
        return pq.ParquetFile(path, filesystem=fs, coerce_int96_timestamp_unit="us")

    return open_parquet


def _with_column_types(
    listing: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Add each file's column `types` as a JSON object, empty if it has no `expected_columns`."""
    open_parquet = _make_file_opener()

    def read_column_types(uri: str) -> str:
        if not (file := open_parquet(uri)):
            return "{}"
        column_types = {}
        with file:
            for field in file.schema_arrow:
                if pa.types.is_timestamp(field.type):
                    column_types[field.name] = (
                        _NANOSECONDS if field.type.unit == "ns" else "timestamp_ntz"
                    )
                elif not pa.types.is_null(field.type):
                    column_types[field.name] = from_arrow_type(field.type).jsonValue()
        return json.dumps(
            column_types if column_types.keys() & set(expected_columns) else {},
            sort_keys=True,
        )

    @pandas_udf("string")
    def read_column_types_udf(uris: pd.Series) -> pd.Series:
        return uris.map(read_column_types)

    return listing.withColumn("types", read_column_types_udf("path"))


def _build_read_schema(column_types: Mapping) -> StructType:
    read_types = {
        name: "long" if dtype == _NANOSECONDS else dtype
        for name, dtype in column_types.items()
    }
    return StructType(
        [StructField.fromJson({"name": n, "type": t}) for n, t in read_types.items()]
    )


def _convert_nanos_columns(df: DataFrame, column_types: Mapping) -> DataFrame:
    nanos_columns = [
        name for name, dtype in column_types.items() if dtype == _NANOSECONDS
    ]
    return df.withColumns(
        {name: nanos_to_millis(name_sql(name)) for name in nanos_columns}
    )


def _read_manifest_files(
    manifest: DataFrame, column_types: Mapping, num_tasks: int
) -> DataFrame:
    schema = build_schema(
        _build_read_schema(column_types), _file=StringType(), _row=LongType()
    )
    open_parquet = _make_file_opener()
    arrow_schema = to_arrow_schema(schema)

    def read_files(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (
            uri for path_batch in path_batches for uri in path_batch["path"].to_pylist()
        ):
            with open_parquet(uri) as file:
                row_offset = 0
                for batch in file.iter_batches(use_threads=False):
                    origin_arrays = pa.repeat(uri, len(batch)), pa.array(
                        row_offset + np.arange(len(batch))
                    )
                    arrays = [*batch.select(list(column_types)).columns, *origin_arrays]
                    yield pa.record_batch(arrays, arrow_schema.names).cast(arrow_schema)
                    row_offset += len(batch)

    partitioned_paths = manifest.select("path").repartition(num_tasks, "path")
    return _convert_nanos_columns(
        partitioned_paths.mapInArrow(read_files, schema), column_types
    )
