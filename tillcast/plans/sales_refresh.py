"""Incremental refresh of the stored weekly sales report as the feed is merged into the log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, first, isnull, lit, struct, when

from tillcast.functions.amounts import sum_or_zero, total_quantity, total_revenue
from tillcast.operators.cleaning import filter_dated
from tillcast.operators.sales import SERIES, sales_week, cast_series_to_double
from tillcast.session import materialize
from tillcast.sources.batch_table import SNAPSHOT, UpsertTable
from tillcast.sources.purchase_log import PurchaseLog

_METRICS = ("purchase_count", *SERIES)
_METRICS_SCHEMA = "purchase_count bigint, quantity decimal(32,4), revenue decimal(32,4)"
_SCHEMA = (
    f"week_start date, {_METRICS_SCHEMA}, first_reported struct<{_METRICS_SCHEMA}>"
)


def _signed_totals(sign: Column) -> list[Column]:
    metrics = zip(_METRICS, (lit(1), total_quantity(), total_revenue()), strict=True)
    signed = {name: when(sign > 0, value).otherwise(-value) for name, value in metrics}
    return [sum_or_zero(value).alias(name) for name, value in signed.items()]


class WeeklySalesReport:
    """Weekly sales aggregates, updated incrementally for new, late and corrected purchases.

    Each batch merged into the log produces one report batch, named after the log version and
    containing only the affected weeks. Log batches are immutable, so an interrupted or repeated
    refresh resumes after the last applied version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.weeks = UpsertTable(spark, path, _SCHEMA, key=["week_start"])

    def refresh(self, log: PurchaseLog) -> None:
        """Initialize from the log's oldest snapshot if needed, then apply its pending batches."""
        if not self.weeks.finished():
            self._start(log)
        last_version = max(
            int(batch.name) for batch in self.weeks.finished() if batch.name != SNAPSHOT
        )
        if pending := log.merges(after=last_version):
            # Read the log's changes once for all pending batches.
            revisions = materialize(self._revisions(log.changes(after=last_version)))
            for batch in pending:
                affected_weeks = revisions.filter(col("version") == batch.version)
                self.weeks.upsert(affected_weeks, str(batch.version))

    def read(self) -> DataFrame:
        """Return the report, with ``week_state`` comparing each week against the initial report."""
        week_state = (
            when(isnull("first_reported"), "new")
            .when(struct(*_METRICS) != col("first_reported"), "restated")
            .otherwise("unchanged")
        )
        weeks = self.weeks.read().filter(col("purchase_count") > 0)
        report = weeks.select("week_start", *_METRICS, week_state.alias("week_state"))
        return cast_series_to_double(report)

    def _start(self, log: PurchaseLog) -> None:
        version = log.oldest_version()
        weeks = (
            filter_dated(log.read(version))
            .groupBy(sales_week())
            .agg(*_signed_totals(lit(1)))
        )
        self.weeks.upsert(
            weeks.withColumn("first_reported", struct(*_METRICS)), str(version)
        )

    def _revisions(self, changes: DataFrame) -> DataFrame:
        """Compute the updated totals of the weeks affected by each log version."""
        totals = _signed_totals(col("sign"))
        deltas = filter_dated(changes).groupBy("version", sales_week()).agg(*totals)
        cumulative_window = Window.partitionBy("week_start").orderBy(
            asc_nulls_first("version")
        )
        return deltas.unionByName(self.weeks.read(), allowMissingColumns=True).select(
            "version",
            "week_start",
            *(F.sum(name).over(cumulative_window).alias(name) for name in _METRICS),
            first("first_reported").over(cumulative_window).alias("first_reported"),
        )
