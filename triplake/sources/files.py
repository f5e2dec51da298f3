"""Helpers for folder listings and small JSON files on any file system that Spark supports."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder at `path` if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths of the files and folders that match `pattern`."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the full paths of the data files directly in `folder`, which may also be one file."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    paths = (status.getPath().toString() for status in statuses if status.isFile())
    return [
        path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
    ]


def relative_to(spark: SparkSession, path: str, folder: str) -> str | None:
    """Return `path` relative to `folder`: empty if they are equal, None if it is outside."""
    qualified_path, prefix = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            get_fs_and_path(spark, path),
            get_fs_and_path(spark, folder),
        )
    )
    return (
        qualified_path.removeprefix(prefix).rstrip("/")
        if qualified_path.startswith(prefix)
        else None
    )


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write `data` to a JSON file at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(data).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read the JSON file at `path`. Return an empty dict if it is missing or partially written."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
