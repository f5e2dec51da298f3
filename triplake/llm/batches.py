"""Helpers for applying NumPy and Arrow kernels to a column in size-bounded batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from triplake.functions.values import ColumnOrName, as_column

Kernel = Callable[[pa.Array], pa.Array]

SLICE_SIZE = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_size` bytes or list elements, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // slice_size, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def apply_kernel(
    values: Column,
    load_kernel: Callable[[], Kernel],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel, loaded once per task, to slices of `values`, returning one result per row.

    Unless the user has configured an Arrow batch size, this lowers it from Spark's 64 MB default
    for the session, because several copies of each batch are held outside the executor's heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = load_kernel()
        for batch in batches:
            yield from map(kernel, iter_slices(batch, slice_size))

    return arrow_udf(run_kernel, result_type)(values)
