"""Versioned purchase log with merge-on-read upserts from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from tillcast.operators import merging
from tillcast.operators.cleaning import with_online_text
from tillcast.operators.merging import DELIVERY, latest_deliveries, build_changelog
from tillcast.schema import (
    RECEIVED_AT_COL,
    FEED_SCHEMA,
    PURCHASE_COLUMNS,
    require_columns,
)
from tillcast.session import materialize
from tillcast.sources.batch_table import (
    MAX_LIVE_BATCHES,
    SNAPSHOT,
    BatchTable,
    StoredBatch,
)


def _format_version_range(
    snapshot: StoredBatch, delta_batches: list[StoredBatch]
) -> str:
    return f"{snapshot.version}-{max([snapshot, *delta_batches]).version}"


class PurchaseLog:
    """A snapshot of the log plus the deduplicated deliveries of each batch merged since.

    Corrections are spread across the log, so copy-on-write would rewrite all of it. Instead, a
    merge appends only the batch, and superseded rows are filtered out on read until the next
    compaction. ``settle`` persists the conflicting receipt keys, so that a read only has to scan
    the snapshot and broadcast those keys.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, FEED_SCHEMA)
        # Conflict keys written by ``settle``: one batch per log state, named by its version range.
        self.contested = BatchTable(
            spark, f"{path}/contested", merging.CONFLICT_KEYS_SCHEMA
        )

    def start(self, purchases: DataFrame) -> None:
        """Write the initial snapshot, unless one already exists."""
        if not self.table.has(SNAPSHOT):
            initial_df = with_online_text(require_columns(purchases, *PURCHASE_COLUMNS))
            self.table.replace(
                initial_df.withColumns(
                    dict.fromkeys((DELIVERY, RECEIVED_AT_COL), lit(None))
                )
            )

    def merge(self, deliveries: DataFrame, batch_name: str | None = None) -> None:
        """Upsert a batch of deliveries. Batches may arrive in any order and may overlap."""
        if len(self._live_batches()) >= MAX_LIVE_BATCHES:
            self.compact()
        self.table.append(latest_deliveries(deliveries), batch_name)

    def settle(self) -> None:
        """Persist conflicting receipt keys after merging; compact if they cannot be broadcast."""
        snapshot, *delta_batches = self._live_batches()
        if delta_batches:
            self.contested.append(
                self._find_contested(snapshot, delta_batches),
                _format_version_range(snapshot, delta_batches),
            )
            if not merging.can_broadcast(self._contested(snapshot, delta_batches)):
                self.compact()

    def compact(self) -> None:
        """Rewrite the log as a single snapshot that can be read with a plain scan."""
        self.table.replace(self.read())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the log with all committed batches applied, or as of an earlier version."""
        snapshot, *delta_batches = self._live_batches(version)
        snapshot_df = self.table.scan([snapshot]).drop("version")
        if not delta_batches:
            return snapshot_df
        deliveries = self.table.scan(delta_batches).drop("version")
        return merging.upsert_deliveries(
            snapshot_df, deliveries, self._contested(snapshot, delta_batches)
        )

    def oldest_version(self) -> int:
        """Return the earliest version that can still be read."""
        snapshot_versions = (
            batch.version for batch in self.table.finished() if batch.name == SNAPSHOT
        )
        return min(snapshot_versions, default=1)

    def merges(self, after: int) -> list[StoredBatch]:
        """Return the delivery batches merged after the given version."""
        later_batches = (
            batch for batch in self.table.finished() if batch.version > after
        )
        return [batch for batch in later_batches if batch.name != SNAPSHOT]

    def changes(self, after: int) -> DataFrame:
        """Return the rows added and removed after a version, with ``version`` and ``sign``."""
        snapshot, *delta_batches = [*self._live_batches(after), *self.merges(after)]
        flagged_df = merging.with_conflict_flag(
            self._booked(snapshot), self._contested(snapshot, delta_batches)
        )
        superseded_df = materialize(
            flagged_df.filter("is_contested").drop("is_contested")
        )
        return build_changelog(
            superseded_df, self._deliveries([snapshot, *delta_batches]), after
        )

    def _find_contested(
        self, snapshot: StoredBatch, delta_batches: list[StoredBatch]
    ) -> DataFrame:
        return merging.find_conflicting_receipts(
            self.table.scan([snapshot]), self.table.scan(delta_batches)
        )

    def _contested(
        self, snapshot: StoredBatch, delta_batches: list[StoredBatch]
    ) -> DataFrame:
        batch_name = _format_version_range(snapshot, delta_batches)
        if conflict_batches := [
            batch for batch in self.contested.finished() if batch.name == batch_name
        ]:
            return self.contested.scan(conflict_batches).drop("version")
        return materialize(self._find_contested(snapshot, delta_batches))

    def _booked(self, snapshot: StoredBatch) -> DataFrame:
        return self.table.scan([snapshot]).filter(isnull(DELIVERY)).drop("version")

    def _deliveries(self, batches: list[StoredBatch]) -> DataFrame:
        return self.table.scan(batches).filter(isnotnull(DELIVERY))

    def _live_batches(self, version: int | None = None) -> list[StoredBatch]:
        batches = self.table.live(version)
        if not batches or batches[0].name != SNAPSHOT:
            version_suffix = "" if version is None else f" as of version {version}"
            raise FileNotFoundError(
                f"There is no purchase log at {self.table.path}{version_suffix}"
            )
        return batches
