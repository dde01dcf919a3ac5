import time

import pyarrow as pa

from skyledger.llm import batches
from tests.comparison import collect_sorted_rows


def test_map_batches_splits_large_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "1g")
    df = spark.range(0, 40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) text"
    )
    batch_sizes_df = batches.map_batches(
        df, lambda batch_iter: ([[b.num_rows]] for b in batch_iter), "n int"
    )
    assert collect_sorted_rows(batch_sizes_df) == [(5,)] * 8


def test_read_ahead_is_limited_while_output_is_blocked(monkeypatch):
    monkeypatch.setattr(batches, "_STALL_SECONDS", 0.01)
    consumed = []
    reader = batches._ReadAheadInput(consumed.append(n) or n for n in range(100))
    with reader.kept_moving():
        time.sleep(0.5)
    assert 1 <= len(consumed) < 10
    assert list(reader) == list(range(100))


def test_flatten_binary_array_round_trips():
    binary_array = pa.array([b"skipped", b"ab", b"", b"cdef"])[1:]
    values, offsets = batches.flatten_binary_array(binary_array, "<u2")
    assert offsets.tolist() == [0, 1, 1, 3]
    assert (
        batches.to_binary_array(values, offsets).to_pylist() == binary_array.to_pylist()
    )
