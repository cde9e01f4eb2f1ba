"""A feature table updated incrementally from the purchase feed and back-office corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.gaps import FEATURE_SCHEMAS
from tillcast.operators import corrections
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.settings import AS_CODED
from tillcast.sources.batch_table import SNAPSHOT, BatchTable, UpsertTable
from tillcast.sources.feed import apply_weekly_batches
from tillcast.sources.tables import divided

_SCHEMA = f"""
    contact_key string, last_purchase_at timestamp_ntz, purchase_days int,
    {FEATURE_SCHEMAS[AS_CODED]}
"""
_LOG_BATCH = "log"


class CorrectedFeatures:
    """Per-customer features that retract a purchase day when corrections leave it with no purchases.

    Retraction needs more than a customer's latest days, so ``claims`` stores the row versions of
    all receipts. Each ``claims`` batch produces one ``features`` batch, named after its version and
    containing only customers who gain or lose a purchase. Both tables resume after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.claims = BatchTable(
            spark, f"{folder}/claims", corrections.ROW_VERSIONS_SCHEMA
        )
        self.features = UpsertTable(
            spark, f"{folder}/features", _SCHEMA, key=[CUSTOMER_KEY_COL]
        )

    def update(
        self, purchases: DataFrame, feed: DataFrame, corrections_df: DataFrame
    ) -> DataFrame:
        """Bootstrap from ``purchases`` if needed, apply new weekly batches and return the features."""
        self.claims.append(corrections.base_row_versions(purchases), _LOG_BATCH)
        apply_weekly_batches(
            corrections.incoming_row_versions(feed, corrections_df),
            self.claims,
            self.claims.append,
        )
        self._catch_up()
        return self.read()

    def read(self) -> DataFrame:
        """Return the current features for each customer with at least one purchase."""
        return self.features.read().filter(col("purchase_days") > 0)

    def _catch_up(self) -> None:
        applied_versions = (
            int(batch.name)
            for batch in self.features.finished()
            if batch.name != SNAPSHOT
        )
        last_applied_version = max(applied_versions, default=0)
        batches = self.claims.finished()
        if pending_versions := [
            batch.version for batch in batches if batch.version > last_applied_version
        ]:
            # Parquet cannot skip rows by arrival time, so select the base log by directory instead.
            base_rows = self.claims.scan(
                [batch for batch in batches if batch.name == _LOG_BATCH]
            )
            updates = self.claims.scan(
                [batch for batch in batches if batch.name != _LOG_BATCH]
            )
            # Compute revisions for all pending batches at once to avoid rescanning the row versions.
            revisions = corrections.feature_revisions(
                base_rows, updates, after=last_applied_version
            )
            with divided(revisions, "version") as staged_revisions:
                for version in pending_versions:
                    self.features.upsert(
                        staged_revisions.filter(col("version") == version), str(version)
                    )
