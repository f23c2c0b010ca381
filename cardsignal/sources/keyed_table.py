"""Upserts on plain Parquet, for clusters without a table format that supports them."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from cardsignal.operators.lookup import Lookup
from cardsignal.sources import files

PARTS_PER_TIER = 4
RETAINED_VERSIONS = 4


class KeyedTable:
    """A merge-on-read table with one row per key, for a single writer and concurrent readers.

    An upsert writes only the changed rows, then commits them by creating a small manifest file;
    a writer that fails before the commit leaves the previous version intact. Readers keep the
    latest row for each key. Every ``parts_per_tier`` parts in a tier are compacted into one part in
    the next, so read and write amplification are logarithmic in the number of upserts.

    Parts are hash-partitioned into ``buckets`` by the first key column. The first upsert fixes the
    bucket count.

    A writer deletes its own parts once no retained version references them. Parts from earlier
    writers are left for the table's owner to clean up using ``unlisted_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        parts_per_tier: int = PARTS_PER_TIER,
        buckets: int = 1,
    ):
        if parts_per_tier < 2:
            raise ValueError("a tier must hold at least two parts")
        self._spark = spark
        self._root = root
        self._keys = list(keys)
        self._parts_per_tier = parts_per_tier
        self._buckets = buckets
        self._version = files.get_latest_version(spark, f"{root}/versions")
        self._written: set[str] = set()

    def note(self) -> Any:
        """Return the metadata committed with the latest upsert, or None before the first one."""
        manifest = self._manifest()
        return manifest["note"] if manifest else None

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, readable until ``RETAINED_VERSIONS`` more upserts commit.

        If ``among`` is given, return only the rows whose first key column has a match in it, and
        scan only their buckets.
        """
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been written to {self._root} yet")
        if among is None:
            return self._newest_rows(
                self._read_parts(manifest["parts"], manifest["schema"])
            )
        lookup = Lookup.of(among.select(self._keys[0]).distinct())
        buckets = [
            row[0] for row in lookup.table.select(self._bucket).distinct().collect()
        ]
        keys = broadcast(lookup.table) if lookup.is_small else lookup.table
        parts = self._read_parts(manifest["parts"], manifest["schema"], buckets)
        return self._newest_rows(
            [part.join(keys, self._keys[0], "left_semi") for part in parts]
        )

    def upsert(self, changes: DataFrame, note: Any = None) -> None:
        """Insert or replace the rows in ``changes``, which must not contain duplicate keys."""
        manifest = self._manifest()
        schema = changes.schema.toDDL()
        parts = manifest["parts"] if manifest else []
        # Each tier is a digit of the version number in base parts_per_tier; a carry compacts the
        # most recent parts.
        counter, num_kept = self._version + 1, len(parts)
        while counter % self._parts_per_tier == 0:
            counter = counter // self._parts_per_tier
            num_kept = max(num_kept - self._parts_per_tier + 1, 0)
        part = uuid.uuid4().hex
        compacted_df = self._newest_rows(
            [*self._read_parts(parts[num_kept:], schema), changes]
        )
        if self._buckets > 1:
            bucketed_df = compacted_df.withColumn("_bucket", self._bucket).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.partitionBy("_bucket").parquet(self._part_path(part))
        else:
            compacted_df.write.parquet(self._part_path(part))
        self._written.add(self._part_path(part))
        layout = {"schema": schema, "buckets": self._buckets}
        new_manifest = {**layout, "parts": [*parts[:num_kept], part], "note": note}
        files.commit_json(
            self._spark, self._version_path(self._version + 1), new_manifest
        )
        if len(self._written) > RETAINED_VERSIONS:
            self._expire()

    def unlisted_parts(self) -> list[str]:
        """Return the part directories not referenced by the last ``RETAINED_VERSIONS`` versions.

        Call this only when no write is in progress.
        """
        self._manifest()
        versions = range(
            max(self._version - RETAINED_VERSIONS, 0) + 1, self._version + 1
        )
        manifests = (
            files.read_json(self._spark, self._version_path(version))
            for version in versions
        )
        referenced = {part for manifest in manifests for part in manifest["parts"]}
        entries = files.entries(self._spark, f"{self._root}/parts")
        return [
            self._part_path(entry.name)
            for entry in entries
            if entry.name not in referenced
        ]

    def _expire(self) -> None:
        for path in self._written.intersection(self.unlisted_parts()):
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)

    def _manifest(self) -> dict | None:
        while files.exists(self._spark, self._version_path(self._version + 1)):
            self._version += 1
        if self._version == 0:
            return None
        manifest = files.read_json(self._spark, self._version_path(self._version))
        self._buckets = manifest.get("buckets", 1)
        return manifest

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self._keys[0]), lit(self._buckets))

    def _version_path(self, version: int) -> str:
        return f"{self._root}/versions/{version:010d}.json"

    def _part_path(self, part: str) -> str:
        return f"{self._root}/parts/{part}"

    def _read_parts(
        self, parts: Sequence[str], schema: str, buckets: Sequence[int] | None = None
    ) -> list[DataFrame]:
        reader = self._spark.read.schema(f"{schema}, _bucket bigint")
        dfs = [
            reader.parquet(files.escape_glob(self._part_path(part))) for part in parts
        ]
        if buckets is not None and self._buckets > 1:
            dfs = [df.filter(col("_bucket").isin(buckets)) for df in dfs]
        return [df.drop("_bucket") for df in dfs]

    def _newest_rows(self, parts: list[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        indexed_dfs = [
            part.withColumn("_part", lit(index)) for index, part in enumerate(parts)
        ]
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_part"))
        )
        ranked_df = reduce(DataFrame.unionByName, indexed_dfs).withColumn(
            "_age", row_number
        )
        return ranked_df.filter("_age = 1").drop("_part", "_age")
