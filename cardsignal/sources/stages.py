"""Persisted intermediate results that let a job resume instead of starting over."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, is_dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardsignal.session import run_concurrently
from cardsignal.sources import files

# Stages mostly contain high-cardinality statistics. Dictionary encoding would account for half of
# the write time and save less space than zstd compression does.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A fully written stage table, and whether it was reused from the cache."""

    rows: DataFrame
    path: str
    reused: bool


@dataclass(frozen=True)
class StageStore:
    """A cache of stage results under ``<root>/<name>/<digest of dependencies>``.

    Each attempt writes to its own directory, and only completed attempts are read. The store never
    overwrites or deletes anything, so it is safe to share between jobs.
    """

    spark: SparkSession
    root: str

    def table(
        self, name: str, depends_on: Any, build: Callable[[], DataFrame]
    ) -> Stage:
        """Return the cached table for ``depends_on``, building and writing it on a cache miss."""
        cached_stage = self.find(name, depends_on)
        if cached_stage is not None:
            logger.info("reusing %s from %s", name, cached_stage.path)
            return cached_stage
        df = build()
        path = f"{self._home(name, depends_on)}/{uuid.uuid4().hex}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        logger.info("stored %s in %s", name, path)
        return Stage(
            self.spark.read.schema(df.schema).parquet(files.escape_glob(path)),
            path,
            False,
        )

    def find(self, name: str, depends_on: Any) -> Stage | None:
        """Return the completed table for ``depends_on``, or None if there is none."""
        stage_dir = self._home(name, depends_on)
        for attempt in files.entries(self.spark, stage_dir):
            path = f"{stage_dir}/{attempt.name}"
            if files.is_finished(self.spark, path):
                return Stage(
                    self.spark.read.parquet(files.escape_glob(path)), path, True
                )
        return None

    def once(self, name: str, depends_on: Any, job: Callable[[], Any]) -> Any:
        """Return the small JSON result of ``job``, running it only if no result is cached."""
        path = self._record(name, depends_on)
        if not files.exists(self.spark, path):
            files.commit_json(self.spark, path, job())
        return files.read_json(self.spark, path)

    def each(
        self,
        name: str,
        depends_on: Any,
        items: Sequence,
        job: Callable[[Any], Any],
        prepare: Callable[[], int],
    ) -> list:
        """Run ``job`` for each item, caching as ``once`` does, and return the results in order.

        ``prepare`` is called first, and only if an item is pending. It sets up state shared by the
        jobs and returns the maximum number to run concurrently.
        """
        pending = self.due(name, depends_on, items)
        logger.info("%s: %d of %d are still to do", name, len(pending), len(items))

        def get_or_compute(item: Any) -> Any:
            return self.once(name, [depends_on, item], lambda: job(item))

        return run_concurrently(
            self.spark, get_or_compute, items, at_once=prepare() if pending else 1
        )

    def due(self, name: str, depends_on: Any, items: Sequence) -> list:
        """Return the items for which ``each`` has no cached result yet."""
        result_paths = (
            (item, self._record(name, [depends_on, item])) for item in items
        )
        return [
            item for item, path in result_paths if not files.exists(self.spark, path)
        ]

    def _record(self, name: str, depends_on: Any) -> str:
        return f"{self._home(name, depends_on)}.json"

    def _home(self, name: str, depends_on: Any) -> str:
        return f"{files.safe_join(self.root, name)}/{digest(depends_on)}"


def digest(parameters: Any) -> str:
    """Return a short, deterministic hash of JSON values, dates and dataclasses."""
    serialized = json.dumps(parameters, sort_keys=True, default=_json_default)
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times at ``path`` without reading contents."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return digest(list(summary_df.first()))


def _json_default(value: Any) -> Any:
    if is_dataclass(value):
        compared_fields = {
            f.name: getattr(value, f.name) for f in fields(value) if f.compare
        }
        return [type(value).__name__, compared_fields]
    if isinstance(value, date):
        return value.isoformat()
    raise TypeError(f"a stage cannot depend on a {type(value).__name__}")
