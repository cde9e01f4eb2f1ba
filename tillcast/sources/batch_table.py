"""Versioned Parquet tables with atomic batch commits.

Each batch is a standard Spark write to its own directory, ``version=<n>/batch=<name>``, and is
committed once its ``_SUCCESS`` marker exists. Readers never see partial batches, named batch writes
are idempotent, and an interrupted job can be rerun. A table supports one writer at a time. This
module never deletes data; ``obsolete_folders`` lists what a retention policy may remove.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.tables import create_summary_table

SNAPSHOT = "snapshot"
# Merge-on-read tables are compacted to keep the number of live batches within this limit.
MAX_LIVE_BATCHES = 16

_BATCH_NAME_PATTERN = r"[\w.-]+"
_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(.*/version=(\d+)/batch=({_BATCH_NAME_PATTERN}))/_SUCCESS"
)


class StoredBatch(NamedTuple):
    version: int
    name: str
    folder: str


class BatchTable:
    """A table consisting of the latest snapshot, if any, and the batches appended after it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = partition_by

    def finished(self) -> list[StoredBatch]:
        """Return all committed batches, oldest first."""
        markers = files.find(self.spark, self.path, "version=*/batch=*/_SUCCESS")
        parsed_markers = (
            _SUCCESS_MARKER_PATTERN.fullmatch(marker).groups() for marker in markers
        )
        return sorted(
            StoredBatch(int(version), name, batch_dir)
            for batch_dir, version, name in parsed_markers
        )

    def live(self, version: int | None = None) -> list[StoredBatch]:
        """Return the batches that make up the table as of ``version`` (the latest by default)."""
        batches = self.finished()
        if version is not None:
            batches = [batch for batch in batches if batch.version <= version]
        snapshot_indices = [
            index for index, batch in enumerate(batches) if batch.name == SNAPSHOT
        ]
        return batches[max(snapshot_indices, default=0) :]

    def obsolete_folders(self) -> list[str]:
        """Return the directories of abandoned writes and of batches superseded by a snapshot."""
        live_versions = {batch.version for batch in self.live()}
        obsolete_versions = (
            version
            for version in range(1, max(live_versions, default=0))
            if version not in live_versions
        )
        version_dirs = (
            f"{self.path}/version={version}" for version in obsolete_versions
        )
        return [
            version_dir
            for version_dir in version_dirs
            if files.exists(self.spark, version_dir)
        ]

    def has(self, name: str | None) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(batch.name == name for batch in self.finished())

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append a batch. Named batches are idempotent: an already committed name is skipped."""
        if name is None:
            self._write("unnamed", rows)
        elif name == SNAPSHOT or not re.fullmatch(_BATCH_NAME_PATTERN, name):
            raise ValueError(f"{name!r} cannot name a batch")
        elif not self.has(name):
            self._write(name, rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        self._write(SNAPSHOT, rows)

    def read(self) -> DataFrame:
        """Read the current version of the table; later commits do not affect the result."""
        return self.scan(self.live()).drop("version")

    def scan(self, batches: Sequence[StoredBatch]) -> DataFrame:
        """Read the given batches, including the ``version`` that wrote each row."""
        schema = f"{self.schema}, version int"
        if not batches:
            return create_summary_table(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, batch string").option(
            "basePath", self.path
        )
        return reader.parquet(*(batch.folder for batch in batches)).to(
            StructType.fromDDL(schema)
        )

    def _write(self, name: str, rows: DataFrame) -> None:
        # Never reuse an uncommitted version: its straggler tasks could write into this batch.
        version = files.get_latest_version(self.spark, self.path) + 1
        writer = rows.to(StructType.fromDDL(self.schema)).write.partitionBy(
            *self.partition_by
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/version={version}/batch={name}")


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, whose batches hold only inserts and updates.

    Rows are deduplicated per key by the highest ``precedence`` values, then the latest version.
    If given, ``merge`` combines them instead, so a batch can be written without reading the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.precedence = precedence
        self.merge = merge

    def upsert(self, rows: DataFrame, name: str | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Named batches are idempotent."""
        # Compact before appending so the latest batch, and therefore its name, stays live.
        if len(self.live()) >= MAX_LIVE_BATCHES and not self.has(name):
            self.compact()
        self.append(rows, name)

    def compact(self) -> None:
        """Compact all live batches into one snapshot that can be read without a shuffle."""
        self.replace(self.read())

    def read(self, *columns: str) -> DataFrame:
        """Return the current row for each key, selecting ``columns`` (all by default)."""
        columns = columns or self.columns
        batches = self.live()
        rows = self.scan(batches)
        if len(batches) > 1:
            rows = self.merge(rows) if self.merge else self._newest(rows, columns)
        return rows.select(*columns)

    def _newest(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        value_struct = struct(
            "version", *(name for name in columns if name not in self.key)
        )
        latest_record = max_by(value_struct, struct(*self.precedence, "version")).alias(
            "newest"
        )
        return rows.groupBy(*self.key).agg(latest_record).select(*self.key, "newest.*")
