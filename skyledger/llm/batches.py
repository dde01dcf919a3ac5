"""Utilities for applying Python functions to size-bounded Arrow batches."""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.workspace import ship_library

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STALL_SECONDS = 1.0

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, where `func` yields each batch as a sequence of columns.

    Input batches are limited to about `BATCH_BYTES`, since text processing needs many times the
    input size in memory. If the session has no Arrow batch size limit, it is set to the same value
    to reduce JVM buffer usage. Invalid UTF-8 bytes in string columns are replaced with U+FFFD.
    """
    spark = rows.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        reader = _ReadAheadInput(batches)
        for columns in func(chunk for batch in reader for chunk in _split_batch(batch)):
            with reader.kept_moving():
                yield pa.record_batch(list(columns), schema=arrow_schema)

    string_cols = (name for name, dtype in rows.dtypes if dtype == "string")
    return rows.withColumns({c: F.make_valid_utf8(c) for c in string_cols}).mapInArrow(
        process_partition, schema
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values, transferring the data in Arrow batches."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            if output_rows := [
                result for row in rows_in(batch) for result in func(*row)
            ]:
                yield [list(column) for column in zip(*output_rows)]

    return map_batches(rows, process_partition, schema)


def rows_in(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def flatten_binary_array(
    array: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data as a flat `dtype` array, plus the element offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from values and offsets. Inverse of `flatten_binary_array`."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges `[start, start + length)`."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def _split_batch(batch: pa.RecordBatch) -> Batches:
    """Recursively halve a batch until each slice is about `BATCH_BYTES` or a single row."""
    if batch.num_rows > 1 and batch.nbytes > 1.5 * BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


class _ReadAheadInput:
    """Input iterator that prefetches batches while the worker is blocked writing output.

    Input and output share one socket. If a full receive buffer drops a packet during a blocked
    write, some Linux kernels stall the connection until the worker reads. The prefetch delay
    doubles with each buffered batch, so a slow consumer costs only a few batches of memory.
    """

    def __init__(self, batches: Batches) -> None:
        self._batches, self._held = iter(batches), deque()

    def __iter__(self) -> Batches:
        return self

    def __next__(self) -> pa.RecordBatch:
        return self._held.popleft() if self._held else next(self._batches)

    @contextmanager
    def kept_moving(self) -> Iterator[None]:
        write_done = threading.Event()

        def read_ahead() -> None:
            while not write_done.wait(_STALL_SECONDS * 2 ** len(self._held)):
                self._held.extend(islice(self._batches, 1))

        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(read_ahead)
            try:
                yield
            finally:
                write_done.set()
        future.result()
