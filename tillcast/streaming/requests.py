"""Streaming jobs that score requests and track their outcomes."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, least, when

from tillcast.functions.times import week_start
from tillcast.models.store import load_model
from tillcast.operators.cleaning import extract_visits, with_clean_keys
from tillcast.operators.features import feature_schema
from tillcast.operators.requests import (
    ASKED_AT,
    REQUEST,
    features_from_payload,
    with_next_purchase,
)
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.session import cached
from tillcast.sources.batch_table import BatchTable, UpsertTable
from tillcast.streaming.job import StreamJob, deduplicate_stream

WEEK = timedelta(days=7)


class RequestScorer(StreamJob):
    """Score each request once with a saved model, using the purchase timestamps in its payload.

    Requests with no prior purchase get a null prediction. Retries resend the full request, so
    deduplication only needs to keep the request ID and features in state.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.classifier, self.settings = load_model(spark, model_path)
        feature_ddl = feature_schema(self.settings)
        schema = f"request_id bigint, purchase_days int, {feature_ddl}, prediction int"
        self.table = BatchTable(spark, f"{folder}/answers", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(features_from_payload(stream_df, self.settings))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        prediction = when(col("purchase_days") > 0, col("prediction"))
        self.table.append(
            self.classifier.predict(batch_df).withColumn("prediction", prediction),
            batch_name,
        )


def union_requests_and_purchases(
    requests_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Union both streams into the input for ``RequestOutcomes``, dropping rows with invalid keys."""
    valid_requests_df = with_clean_keys(
        requests_df.select(REQUEST, CUSTOMER_KEY_COL, ASKED_AT)
    )
    return valid_requests_df.unionByName(
        extract_visits(purchases_df), allowMissingColumns=True
    )


def _in_weeks(week_starts: Iterable[date]) -> Column:
    return col("week").isin(sorted(week_starts))


class RequestOutcomes(StreamJob):
    """Track whether the customer made a purchase within seven days of each request.

    A stream-stream join needs watermarks to emit unmatched requests, and pairs every request for
    a shared card with every purchase. Instead, this job stores both sides by week and performs an
    as-of join on the request time. Each micro-batch reads only the weeks it can affect.
    """

    SCHEMA = """
        request_id bigint, contact_key string, requested_at timestamp_ntz, week date,
        first_purchase_at timestamp_ntz, bought int
    """
    PURCHASES_SCHEMA = "contact_key string, date_key timestamp_ntz, week date"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.purchases = BatchTable(spark, f"{folder}/purchases", self.PURCHASES_SCHEMA)
        self.table = UpsertTable(
            spark, f"{folder}/outcomes", self.SCHEMA, key=[REQUEST, "week"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "week", week_start(coalesce(ASKED_AT, PURCHASE_TIME_COL))
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        is_request = isnotnull(REQUEST)
        with cached(batch_df):
            week_rows = (
                batch_df.select("week", is_request.alias("is_request"))
                .distinct()
                .collect()
            )
            request_weeks = {row.week for row in week_rows if row.is_request}
            purchase_weeks = {row.week for row in week_rows if not row.is_request}

            # New purchases may match stored requests, and new requests may match stored purchases.
            affected_weeks = (
                request_weeks
                | purchase_weeks
                | {week - WEEK for week in purchase_weeks}
            )
            stored_outcomes_df = self.table.read().filter(_in_weeks(affected_weeks))
            lookup_weeks = request_weeks | {week + WEEK for week in request_weeks}
            stored_purchases_df = self.purchases.read().filter(_in_weeks(lookup_weeks))
            new_purchases_df = batch_df.filter(~is_request).select(
                *stored_purchases_df.columns
            )

            changed_df = self._changed(
                stored_outcomes_df,
                batch_df.filter(is_request),
                stored_purchases_df.unionByName(new_purchases_df),
            )
            # Sort by week so later batches can skip irrelevant weeks using Parquet statistics.
            self.purchases.append(
                new_purchases_df.sortWithinPartitions("week"), batch_name
            )
            self.table.upsert(changed_df.sortWithinPartitions("week"), batch_name)

    def read(self) -> DataFrame:
        return self.table.read().drop("week")

    @staticmethod
    def _changed(
        stored_outcomes_df: DataFrame, requests_df: DataFrame, purchases_df: DataFrame
    ) -> DataFrame:
        """Return outcomes for new requests and for stored ones whose first purchase time changed."""
        candidate_requests_df = (
            stored_outcomes_df.unionByName(
                requests_df.drop(PURCHASE_TIME_COL), allowMissingColumns=True
            )
            .groupBy(REQUEST, CUSTOMER_KEY_COL, ASKED_AT, "week")
            .agg(
                F.min("first_purchase_at").alias("stored"),
                F.max("bought").isNull().alias("is_new"),
            )
        )
        next_purchase_at = col("next_purchase_at")
        next_purchase_in_window = when(
            next_purchase_at <= col(ASKED_AT) + WEEK, next_purchase_at
        )
        return (
            with_next_purchase(candidate_requests_df, purchases_df)
            .withColumn("first_purchase_at", least("stored", next_purchase_in_window))
            .filter(col("is_new") | ~col("first_purchase_at").eqNullSafe(col("stored")))
            .withColumn("bought", isnotnull("first_purchase_at").cast("int"))
        )
