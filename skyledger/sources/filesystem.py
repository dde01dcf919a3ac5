"""Small-file I/O and directory listings on any file system in the cluster's Hadoop config."""

from __future__ import annotations

import codecs
import json
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`. The catalog resolves relative paths differently."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def n_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def first_line(spark: SparkSession, path: str, line_end: str | None = None) -> str:
    """Return the first line of a possibly compressed text file, reading only the first few kB."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    codec_factory = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    line = _get_hadoop_class(spark, "io.Text")()
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        reader = _get_hadoop_class(spark, "util.LineReader")(
            stream, 4096, line_end and line_end.encode()
        )
        reader.readLine(line)
    return (
        bytes(line.copyBytes()).removeprefix(codecs.BOM_UTF8).decode(errors="replace")
    )


def append_record(spark: SparkSession, folder: str, record: Any) -> None:
    """Write `record` as the next numbered JSON file in `folder`, never overwriting a file."""
    sequence_numbers = (
        int(name.removesuffix(".json")) for name in entries(spark, folder)
    )
    name = f"{max(sequence_numbers, default=0) + 1:012}.json"
    write_bytes(spark, f"{folder}/{name}", json.dumps(record).encode())


def read_last_record(spark: SparkSession, folder: str) -> Any:
    """Return the latest record from `append_record`, or None. Skips partially written files."""
    for name in reversed(entries(spark, folder)):
        fs, hadoop_path = _resolve_fs_and_path(spark, f"{folder}/{name}")
        with closing(fs.open(hadoop_path)) as stream, suppress(json.JSONDecodeError):
            return json.loads(stream.readAllBytes())
    return None


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
