"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from triplake.sources import files

# A vocabulary is sent to every executor, so larger files are rejected.
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return f"{(directory or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a local file or any Spark-readable URI on the driver. Executors do not need the file."""
    uri = path if urlparse(path).scheme else f"file://{Path(path).resolve()}"
    fs, hadoop_path = files.get_fs_and_path(spark, uri)
    if fs.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
