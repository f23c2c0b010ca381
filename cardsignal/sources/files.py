"""Small-file utilities built on the Hadoop FileSystem API, to support any storage Spark can read."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path without scheme, host or trailing slash."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def entries(spark: SparkSession, folder: str) -> list[Entry]:
    """List the direct children of ``folder`` sorted by name, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        Entry(status.getPath().getName(), status.isDirectory()) for status in statuses
    )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def safe_join(root: str, name: str) -> str:
    """Join ``name`` to ``root``, rejecting absolute paths and path traversal."""
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name!r} is not a relative folder path")
    return f"{root}/{name}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode() + b"\n")


def commit_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON file. Raises ``FileExistsError`` if it already exists."""
    parent_dir, filename = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already created {path}")


def iter_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the lines of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    hadoop = spark._jvm.org.apache.hadoop
    codec_factory = hadoop.io.compress.CompressionCodecFactory(fs.getConf())
    stream = fs.open(hadoop_path)
    codec = codec_factory.getCodec(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        while (line := reader.readLine()) is not None:
            yield line.removeprefix("\ufeff") + "\n"
    finally:
        stream.close()


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the highest version among ``<version>.json`` files in ``folder``, or 0 if none."""
    stems = (entry.name.removesuffix(".json") for entry in entries(spark, folder))
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
