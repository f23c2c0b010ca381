"""Reader for zipped CSV exports, which Spark's built-in CSV reader would treat as plain text.

Compressed files are not splittable, so archive members are distributed across tasks. Each member
is streamed from storage in blocks, so its size is not limited by executor memory.
"""

import csv
import io
import math
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.csv
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsignal.session import create_small_df

BYTES_PER_TASK = 256 * 1024 * 1024
BLOCK_BYTES = 4 * 1024 * 1024

_MEMBER_SCHEMA = "archive string, member string, size bigint"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_zipped_csv(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read UTF-8 CSV files with headers from a ZIP archive or a directory of archives.

    Columns are matched by name. If ``columns`` is given, only those are parsed. Empty fields are
    read as null. A corrupt archive, a missing column or a malformed value fails the job.
    """
    declared_schema = StructType.fromDDL(schema)
    unknown_columns = set(columns or ()) - set(declared_schema.names)
    if unknown_columns:
        raise ValueError(
            f"not in the declared schema: {', '.join(sorted(unknown_columns))}"
        )
    read_schema = StructType(
        [declared_schema[name] for name in columns or declared_schema.names]
    )

    members = _find_members(spark, path)
    partitions_by_size = math.ceil(
        sum(member["size"] for member in members) / BYTES_PER_TASK
    )
    num_partitions = min(
        len(members), max(partitions_by_size, spark.sparkContext.defaultParallelism)
    )
    indexed_members = [
        (index, member.archive, member.member) for index, member in enumerate(members)
    ]
    read_partition = partial(
        _read_members,
        declared=declared_schema.names,
        wanted=to_arrow_schema(read_schema),
    )
    return (
        create_small_df(
            spark, indexed_members, "number int, archive string, member string"
        )
        .repartitionById(num_partitions, "number")
        .mapInArrow(read_partition, read_schema)
    )


def _find_members(spark: SparkSession, path: str) -> list:
    """List the CSV members of the archives at ``path``, largest first."""
    archive_uris = (
        spark.read.format("binaryFile").load(path, pathGlobFilter="*.zip").inputFiles()
    )
    if not archive_uris:
        raise FileNotFoundError(f"no ZIP archive at {path}")
    archives_df = create_small_df(
        spark, [(uri,) for uri in archive_uris], "archive string"
    )
    members = archives_df.mapInArrow(_list_members, _MEMBER_SCHEMA).collect()
    return sorted(members, key=lambda member: (-member["size"], member))


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["archive"].to_pylist():
            with _open_archive(uri) as archive:
                members = [
                    {"archive": uri, "member": info.filename, "size": info.file_size}
                    for info in archive.infolist()
                    if re.search(r"(^|/)[^./][^/]*\.csv$", info.filename, re.IGNORECASE)
                ]
            if not members:
                raise ValueError(f"{uri} holds no CSV file")
            yield pa.RecordBatch.from_pylist(members)


def _read_members(
    batches: Iterator[pa.RecordBatch], declared: list[str], wanted: pa.Schema
) -> Iterator[pa.RecordBatch]:
    options = {
        "read_options": pyarrow.csv.ReadOptions(
            block_size=BLOCK_BYTES, use_threads=False
        ),
        "parse_options": pyarrow.csv.ParseOptions(newlines_in_values=True),
        "convert_options": pyarrow.csv.ConvertOptions(
            column_types=wanted,
            include_columns=wanted.names,
            null_values=[""],
            strings_can_be_null=True,
        ),
    }
    for batch in batches:
        for entry in batch.to_pylist():
            with _open_archive(entry["archive"]) as archive:
                missing_columns = set(declared) - set(
                    _read_header(archive, entry["member"])
                )
                if missing_columns:
                    names = ", ".join(sorted(missing_columns))
                    raise ValueError(
                        f"{entry['member']} in {entry['archive']} lacks {names}"
                    )
                with archive.open(entry["member"]) as stream:
                    yield from pyarrow.csv.open_csv(stream, **options)


def _read_header(archive: zipfile.ZipFile, member: str) -> list[str]:
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8-sig", newline=""
    ) as stream:
        return next(csv.reader(stream), [])


@contextmanager
def _open_archive(uri: str) -> Iterator[zipfile.ZipFile]:
    fs, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    try:
        with fs.open_input_file(path) as stream, zipfile.ZipFile(stream) as archive:
            yield archive
    except (zipfile.BadZipFile, zlib.error, EOFError, pa.ArrowInvalid) as error:
        raise ValueError(f"{uri} is damaged: {error}") from error
