"""Point-in-time features and next-purchase outcomes for scoring requests.

A shared card is a hot key in both requests and purchases. These operators avoid a many-to-many
join between a customer's requests and purchases, so cost scales with their sum, not their product.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    spark_partition_id,
    to_date,
)

from tillcast.functions.gaps import (
    coded_features,
    fill_missing_features,
    last_purchase_date,
    merge_purchase_days,
    latest_purchase_days,
)
from tillcast.functions.keys import clean_key
from tillcast.functions.times import timestamp_literal
from tillcast.operators.features import feature_columns
from tillcast.operators.history import build_purchase_calendars
from tillcast.operators.skew import salted_lookup_join
from tillcast.schema import RECEIVED_AT_COL, CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.session import materialize
from tillcast.settings import CODED_SETTINGS, Settings

REQUEST = "request_id"
ASKED_AT = "requested_at"


def point_in_time_features(
    requests: DataFrame, visits: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute each request's gap features from purchases both made and received before it.

    History is aggregated to one row per customer. Purchase days known before the first request
    are reduced to a count and the latest days; each remaining day keeps the time it became
    available. Each request joins to that row and filters out days unavailable at request time.
    """
    first_request_at = requests.agg(F.min(ASKED_AT)).first()[0] or datetime.max
    known_at = greatest(PURCHASE_TIME_COL, RECEIVED_AT_COL)
    is_settled = isnull(RECEIVED_AT_COL) & (
        col(PURCHASE_TIME_COL) < timestamp_literal(first_request_at)
    )
    open_days = (
        visits.filter(~is_settled)
        .groupBy(CUSTOMER_KEY_COL, to_date(PURCHASE_TIME_COL).alias("day"))
        .agg(F.min(known_at).alias("known_at"))
    )
    unsettled_days = F.filter(
        "open_days", lambda entry: ~array_contains("settled_days", entry["day"])
    )
    customer_history = build_purchase_calendars(
        visits.filter(is_settled), open_days
    ).select(
        CUSTOMER_KEY_COL,
        size("settled_days").alias("settled_count"),
        latest_purchase_days(col("settled_days")).alias("newest"),
        unsettled_days.alias("open_days"),
    )

    distinct_requests = requests.select(
        REQUEST, clean_key(CUSTOMER_KEY_COL).alias(CUSTOMER_KEY_COL), ASKED_AT
    ).distinct()
    visible_days = F.filter(
        "open_days", lambda entry: entry["known_at"] < col(ASKED_AT)
    )["day"]
    days = col("days")
    return (
        salted_lookup_join(
            distinct_requests,
            customer_history,
            CUSTOMER_KEY_COL,
            spread_by=col(REQUEST),
        )
        .withColumn("visible", visible_days)
        .withColumn("days", merge_purchase_days(col("newest"), col("visible")))
        .select(
            REQUEST,
            CUSTOMER_KEY_COL,
            coalesce(col("settled_count") + size("visible"), lit(0)).alias(
                "purchase_days"
            ),
            last_purchase_date(days),
            *fill_missing_features(coded_features(days), settings.missing_gap),
        )
    )


def features_from_payload(
    requests: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute model inputs from each request's ``purchase_times``. Supports streaming input."""
    prior_times = F.filter("purchase_times", lambda ts: ts < col(ASKED_AT))
    request_history = requests.select(
        REQUEST,
        clean_key(CUSTOMER_KEY_COL).alias(CUSTOMER_KEY_COL),
        to_date(ASKED_AT).alias("cutoff"),
        array_distinct(prior_times.cast("array<date>")).alias("calendar"),
    )
    return request_history.withColumn(
        "days", latest_purchase_days(col("calendar"))
    ).select(
        REQUEST,
        coalesce(array_size("calendar"), lit(0)).alias("purchase_days"),
        *feature_columns(settings),
    )


def with_next_purchase(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``next_purchase_at``: the customer's first purchase strictly after ``requested_at``.

    Requests with the same customer and timestamp have the same result. They are salted and
    deduplicated per shard, so a burst neither inflates the as-of join nor skews a single task.
    """
    # Use several shards per partition to even out hash collisions.
    num_shards = 4 * int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(F.hash(*requests.columns), lit(num_shards))
    salted_requests = materialize(requests.withColumn("shard", salt))
    join_keys = [CUSTOMER_KEY_COL, ASKED_AT, "shard"]
    next_purchases = _forward_asof_join(
        salted_requests.select(*join_keys).distinct(), visits
    )
    return salted_requests.join(next_purchases, join_keys).select(
        *requests.columns, "next_purchase_at"
    )


def _forward_asof_join(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Match each request to the next purchase with a forward as-of join.

    Both sides are unioned and range-partitioned evenly by customer and time, so a hot customer is
    spread over many tasks even if its timestamps are tightly clustered. Each partition is scanned
    in reverse time order. Partitions containing requests also receive the customer's earliest
    purchase from any later partition, so they can be processed independently.
    """
    request_events = requests.withColumn("at", col(ASKED_AT))
    purchase_events = (
        visits.select(CUSTOMER_KEY_COL, PURCHASE_TIME_COL)
        .distinct()
        .withColumn("at", col(PURCHASE_TIME_COL))
    )
    partitioned = request_events.unionByName(
        purchase_events, allowMissingColumns=True
    ).repartitionByRange(CUSTOMER_KEY_COL, "at")
    # Spark samples range boundaries randomly; materialize so both consumers see the same partitions.
    events = materialize(partitioned.withColumn("stretch", spark_partition_id()))

    latest_first_window = Window.partitionBy(CUSTOMER_KEY_COL).orderBy(desc("stretch"))
    later_partitions_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_purchases = (
        events.groupBy(CUSTOMER_KEY_COL, "stretch")
        .agg(
            F.min(PURCHASE_TIME_COL).alias(PURCHASE_TIME_COL),
            count(ASKED_AT).alias("requests"),
        )
        .withColumn(
            PURCHASE_TIME_COL, F.min(PURCHASE_TIME_COL).over(later_partitions_window)
        )
        .filter((col("requests") > 0) & isnotnull(PURCHASE_TIME_COL))
        .select(
            CUSTOMER_KEY_COL,
            "stretch",
            PURCHASE_TIME_COL,
            col(PURCHASE_TIME_COL).alias("at"),
        )
    )
    # Requests sort first on ties, which excludes purchases with the same timestamp.
    reverse_time_window = (
        Window.partitionBy(CUSTOMER_KEY_COL, "stretch")
        .orderBy(desc("at"), asc_nulls_first(PURCHASE_TIME_COL))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(boundary_purchases, allowMissingColumns=True)
        .withColumn(
            "next_purchase_at", F.min(PURCHASE_TIME_COL).over(reverse_time_window)
        )
        .filter(isnull(PURCHASE_TIME_COL))
        .select(*requests.columns, "next_purchase_at")
    )
