"""Store token ids as Arrow stream files that a trainer can memory-map.

Documents are concatenated in id order and split into fixed-length sequences. Each file is an
Arrow IPC stream with one row per sequence:

- `input_ids`: a fixed-size list of uint16, or of uint32 for vocabularies over 65,536 ids;
- `mask`: a fixed-size list of booleans, false on the padding of a file's last sequence;
- `doc_ids`, `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

The Parquet table `manifest` lists the files with their global offsets and the byte offset of every
batch. Each task attempt writes to unique file names and only successful attempts are recorded in
the manifest, so readers never open partial output from a lost executor.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, to_binary_array, map_batches, rows_in
from skyledger.llm.columns import select_texts
from skyledger.llm.tokens import broadcast_tokenizer, text_encoder
from skyledger.sources.filesystem import exists, qualify_path
from skyledger.workspace import materialize_to_parquet

_WRITTEN_FILES_SCHEMA = (
    "part int, number int, file string, n_sequences long, n_tokens long, "
    "batch_sequences int, batch_offsets array<long>"
)


@dataclass(frozen=True)
class _TokenChunk:
    """Contiguous token ids, with the ids and exclusive end offsets of documents ending in them."""

    ids: np.ndarray
    doc_ids: np.ndarray
    doc_ends: np.ndarray

    def then(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.doc_ids, other.doc_ids]),
            np.concatenate([self.doc_ends, other.doc_ends + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple[_TokenChunk, _TokenChunk]:
        n_complete = np.searchsorted(self.doc_ends, offset, "right")
        return (
            _TokenChunk(
                self.ids[:offset], self.doc_ids[:n_complete], self.doc_ends[:n_complete]
            ),
            _TokenChunk(
                self.ids[offset:],
                self.doc_ids[n_complete:],
                self.doc_ends[n_complete:] - offset,
            ),
        )


def write_token_files(
    documents: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    file_batches: int = 256,
) -> DataFrame:
    """Tokenize `documents` into a new dataset in `dataset_dir` and return its manifest.

    Every document ends with `end_id`, so null or empty text encodes to just that id. Long documents
    can span sequences and files. Rows that share an id are all written, ordered by text.
    `dataset_dir` must be accessible to both Spark and pyarrow from every executor.
    """
    if min(sequence_length, batch_sequences, file_batches) < 1:
        raise ValueError("Sequences, batches and files must have a positive size")
    spark = documents.sparkSession
    dataset_dir = qualify_path(spark, dataset_dir)
    if exists(spark, f"{dataset_dir}/manifest"):
        raise FileExistsError(f"{dataset_dir} already holds a data set")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_batches(batches: Batches) -> Iterator[_TokenChunk]:
        for batch in batches:
            ids, offsets = text_encoder(tokenizer.value).encode(batch["text"], end_id)
            yield _TokenChunk(ids, batch["doc_id"].to_numpy(), offsets[1:])

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        partition_id = TaskContext.get().partitionId()
        chunks = _rechunk(encode_batches(batches), sequence_length * batch_sequences)
        for file_index, first_chunk in zip(count(), chunks):
            filename = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.arrows"
            )
            file_chunks = chain([first_chunk], islice(chunks, file_batches - 1))
            n_tokens, offsets = _write_file(
                dataset_dir,
                filename,
                file_chunks,
                first_chunk.ids.dtype,
                sequence_length,
            )
            n_sequences = -(-n_tokens // sequence_length)
            row = (
                partition_id,
                file_index,
                filename,
                n_sequences,
                n_tokens,
                batch_sequences,
                offsets,
            )
            yield [[value] for value in row]

    by_id = select_texts(documents).repartitionByRange("doc_id")
    sorted_documents = by_id.sortWithinPartitions("doc_id", "text")
    files = materialize_to_parquet(
        map_batches(sorted_documents, write_partition, _WRITTEN_FILES_SCHEMA),
        "token-files",
    )
    # An unpartitioned window is fine here: there is one row per file of a few hundred megabytes.
    cumulative_window = Window.orderBy("part", "number")
    files.withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
        }
    ).write.parquet(f"{dataset_dir}/manifest")
    return read_manifest(spark, dataset_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return one row per dataset file, unordered. Sort by `first_token` for file order."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document in the dataset.

    `start` is the document's global token offset. `ids` contains little-endian uint32 values.
    """
    dataset_dir = qualify_path(spark, dataset_dir)

    def read_partitions(batches: Batches) -> Iterator[Sequence]:
        for start, filenames in chain.from_iterable(map(rows_in, batches)):
            buffer = None
            for chunk in chain.from_iterable(
                _read_file(dataset_dir, filename) for filename in filenames
            ):
                buffer = buffer.then(chunk) if buffer else chunk
                if len(buffer.doc_ids):
                    complete_docs, buffer = buffer.cut(buffer.doc_ends[-1])
                    offsets = np.concatenate([[0], complete_docs.doc_ends])
                    ids = to_binary_array(complete_docs.ids.astype("<u4"), offsets)
                    yield complete_docs.doc_ids, start + offsets[:-1], np.diff(
                        offsets
                    ), ids
                    start += len(complete_docs.ids)

    # A document can span files within a partition, but never crosses a partition boundary.
    partitions = (
        read_manifest(spark, dataset_dir)
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
        .groupBy("part")
        .agg(
            F.min("first_token").alias("start"),
            F.sort_array(F.collect_list(F.struct("number", "file")))["file"].alias(
                "names"
            ),
        )
        .drop("part")
    )
    return map_batches(
        partitions,
        read_partitions,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for the sequences in one file, given its manifest row.

    Local files are memory-mapped and return zero-copy arrays. For remote files, only the requested
    batch is fetched.
    """

    def __init__(self, dataset_dir: str, entry: Row) -> None:
        filesystem, path = _resolve_filesystem(f"{dataset_dir}/{entry.file}")
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._schema = pa.ipc.open_stream(self._source).schema
        self._entry = entry

    def __len__(self) -> int:
        return self._entry.n_sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and mask of the sequence at `index` within this file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row_index = divmod(index, self._entry.batch_sequences)
        self._source.seek(self._entry.batch_offsets[batch_index])
        batch = pa.ipc.read_record_batch(
            pa.ipc.read_message(self._source), self._schema
        )
        return batch["input_ids"][row_index].values, batch["mask"][row_index].values

    def close(self) -> None:
        self._source.close()


def _rechunk(chunks: Iterator[_TokenChunk], chunk_size: int) -> Iterator[_TokenChunk]:
    """Regroup token ids into chunks of `chunk_size`; the last may be shorter."""
    buffer = None
    for chunk in chunks:
        buffer = buffer.then(chunk) if buffer else chunk
        while len(buffer.ids) >= chunk_size:
            full_chunk, buffer = buffer.cut(chunk_size)
            yield full_chunk
    if buffer and len(buffer.ids):
        yield buffer


def _write_file(
    dataset_dir: str,
    filename: str,
    chunks: Iterator[_TokenChunk],
    dtype: np.dtype,
    sequence_length: int,
) -> tuple[int, list[int]]:
    """Write one record batch per chunk; return the token count and the batches' byte offsets."""
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(dtype), sequence_length),
            "mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )
    filesystem, path = _resolve_filesystem(dataset_dir)
    filesystem.create_dir(path)
    n_tokens, offsets = 0, [schema.serialize().size]
    with filesystem.open_output_stream(f"{path}/{filename}") as sink:
        with pa.ipc.new_stream(sink, schema) as writer:
            for chunk in chunks:
                writer.write_batch(
                    pa.record_batch(
                        _to_sequence_arrays(chunk, sequence_length), schema=schema
                    )
                )
                n_tokens += len(chunk.ids)
                offsets.append(sink.tell())
    return n_tokens, offsets[:-1]


def _to_sequence_arrays(chunk: _TokenChunk, sequence_length: int) -> list[pa.Array]:
    padding = (0, -len(chunk.ids) % sequence_length)
    ids = np.pad(chunk.ids, padding)
    mask = np.pad(np.ones(len(chunk.ids), bool), padding)
    list_offsets = np.searchsorted(
        chunk.doc_ends, np.arange(0, len(ids) + 1, sequence_length), "right"
    )
    return [
        pa.FixedSizeListArray.from_arrays(ids, sequence_length),
        pa.FixedSizeListArray.from_arrays(mask, sequence_length),
        pa.ListArray.from_arrays(list_offsets, chunk.doc_ids),
        pa.ListArray.from_arrays(
            list_offsets, ((chunk.doc_ends - 1) % sequence_length + 1).astype(np.int32)
        ),
    ]


def _read_file(dataset_dir: str, filename: str) -> Iterator[_TokenChunk]:
    filesystem, path = _resolve_filesystem(f"{dataset_dir}/{filename}")
    with filesystem.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids = batch["input_ids"].flatten().filter(batch["mask"].flatten())
            row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            doc_ends = (
                row_indices * batch["mask"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            yield _TokenChunk(
                ids.to_numpy(), batch["doc_ids"].flatten().to_numpy(), doc_ends
            )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a pyarrow filesystem and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
