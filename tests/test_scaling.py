"""Tests that plans minimize scans and shuffles and distribute hot keys and duplicate rows."""

from bisect import bisect_right
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    make_dt_interval,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import assert_rows_equal, customer, get_physical_plan, settings_of
from tillcast.functions.times import timestamp_literal
from tillcast.operators import customers, merging
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.diagnostics import late_row_restatement
from tillcast.operators.features import scoring_table, training_table
from tillcast.operators.history import View, histories_for_views, histories_at
from tillcast.operators.merging import (
    find_conflicting_receipts,
    build_changelog,
    with_conflict_flag,
)
from tillcast.operators.numbering import number_rows, number_rows_per_key
from tillcast.operators.requests import _forward_asof_join, with_next_purchase
from tillcast.operators.skew import hot_keys, salted_lookup_join
from tillcast.queries import steps
from tillcast.session import materialize
from tillcast.sources.tables import read_feed, read_purchases, read_weekly_runs

NUM_ROWS = 24_000
HOT_KEY = customer(500)


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast, AQE coalescing and skew joins so only the plan distributes rows."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings_of(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame spanning 40 days in which one customer has half of the rows."""
    row_id = col("id")
    key = when(row_id % 2 == 0, HOT_KEY).otherwise(format_string("%032x", row_id % 997))
    timestamp = timestamp_literal(date(2022, 1, 1)) + make_dt_interval(
        secs=row_id * 7919 % 3_456_000
    )
    df = spark.range(NUM_ROWS, numPartitions=12)
    return df.select(row_id, key.alias("contact_key"), timestamp.alias("date_key"))


def collect_with_max_partition_share(df):
    """Return the collected rows and the fraction of them in the largest partition."""
    rows = df.select("*", spark_partition_id()).collect()
    partition_ids = [row[-1] for row in rows]
    max_share = max(map(partition_ids.count, set(partition_ids))) / len(rows)
    return [row[:-1] for row in rows], max_share


@pytest.mark.parametrize(
    "operator",
    [
        training_table,
        scoring_table,
        customers.gap_mean_std,
        customers.customer_weekly_activity,
    ],
)
def test_per_customer_tables_use_one_shuffle(spark, sample_dir, operator):
    plan = get_physical_plan(operator(read_purchases(spark, sample_dir)))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        steps.fill_sentinels,
        steps.next_purchase_gap,
        steps.attach_gap_to_customers,
        steps.attach_gap_stats,
        steps.attach_features,
        steps.purchase_label,
    ],
)
def test_step_queries_use_one_scan_and_one_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_training_and_scoring_histories_share_one_scan_and_one_shuffle(
    spark, sample_dir
):
    visits_df = extract_visits(read_purchases(spark, sample_dir))
    plan = get_physical_plan(
        histories_at(visits_df, [date(2021, 12, 27), date(2022, 1, 3)])
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_scan_prunes_columns_and_pushes_down_date_filter(spark, sample_dir):
    plan = get_physical_plan(scoring_table(read_purchases(spark, sample_dir)))
    assert "ReadSchema: struct<contact_key:string,date_key:timestamp_ntz>" in plan
    assert "LessThan(date_key,2022-01-03T00:00)" in plan
    assert plan.count("unhex(") == 1


def test_additional_views_add_no_scans_or_shuffles(spark, sample_dir):
    visits_df = extract_visits(
        read_purchases(spark, sample_dir), read_feed(spark, sample_dir)
    )
    runs = read_weekly_runs(spark, sample_dir)
    plan = get_physical_plan(
        histories_for_views(visits_df, [*runs, View(date(2022, 2, 7))])
    )
    # Both tables are scanned twice: for rows common to all views and for view-dependent rows.
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 2)
    assert "GreaterThanOrEqual(date_key,2021-12-27T00:00)" in plan
    assert "IsNull(received_at)" in plan
    assert (
        get_physical_plan(late_row_restatement(visits_df, runs)).count("Exchange") == 3
    )


def test_global_numbering_matches_unpartitioned_window(skewed):
    order_by = [desc("contact_key"), col("id")]
    numbered_df, total = number_rows(skewed, order_by)
    rows, max_share = collect_with_max_partition_share(numbered_df)
    assert_rows_equal(
        rows,
        skewed.withColumn("position", row_number().over(Window.orderBy(*order_by))),
    )
    assert total == NUM_ROWS
    assert max_share < 0.15


def test_global_numbering_distributes_duplicate_rows(skewed):
    rows, max_share = collect_with_max_partition_share(
        number_rows(skewed.select("contact_key"), ["contact_key"]).rows
    )
    assert [position for _, position in sorted(rows)] == list(range(1, NUM_ROWS + 1))
    assert max_share < 0.15


def test_per_key_numbering_distributes_hot_key(skewed):
    order_by = ["date_key", "id"]
    rows, max_share = collect_with_max_partition_share(
        number_rows_per_key(skewed, "contact_key", order_by)
    )
    window = Window.partitionBy("contact_key").orderBy(*order_by)
    assert_rows_equal(rows, skewed.withColumn("position", row_number().over(window)))
    assert max_share < 0.15


def test_detects_only_hot_keys(skewed):
    assert list(hot_keys(skewed, "contact_key")) == [HOT_KEY]
    assert hot_keys(skewed.filter(col("contact_key") != HOT_KEY), "contact_key") == {}


@pytest.mark.parametrize("hot_value", [HOT_KEY, None])
def test_salted_join_distributes_hot_and_null_keys(skewed, hot_value):
    df = skewed.replace({HOT_KEY: hot_value}, subset="contact_key")
    lookup_df = (
        skewed.filter("id < 700")
        .groupBy("contact_key")
        .agg(F.min("id").alias("first_id"))
    )
    rows, max_share = collect_with_max_partition_share(
        salted_lookup_join(df, lookup_df, "contact_key", col("id"))
    )
    assert_rows_equal(rows, df.join(lookup_df, "contact_key", "left"))
    assert max_share < 0.2


@pytest.mark.parametrize("in_one_burst", [False, True])
def test_request_matching_distributes_hot_key(skewed, in_one_burst):
    timestamp = timestamp_literal(date(2022, 1, 9)) if in_one_burst else col("date_key")
    requests_df = skewed.filter("id % 3 = 0").select(
        "id", "contact_key", timestamp.alias("requested_at")
    )
    matched_df = with_next_purchase(requests_df, skewed)
    rows, max_share = collect_with_max_partition_share(matched_df)
    assert len(rows) == NUM_ROWS / 3
    assert max_share < 0.15
    # The only join looks up results by request timestamp; requests are never joined to purchases.
    (join_node,) = (
        line for line in get_physical_plan(matched_df).splitlines() if "Join" in line
    )
    assert "requested_at" in join_node and "date_key" not in join_node


def test_asof_join_distributes_subsecond_burst_on_hot_key(spark, as_if_large):
    timestamp = timestamp_literal(date(2022, 1, 9)) + make_dt_interval(
        secs=col("id") / 10**6
    )
    events_df = spark.range(NUM_ROWS).select(
        "id", lit(HOT_KEY).alias("contact_key"), timestamp.alias("at")
    )
    requests_df = events_df.filter("id % 2 = 0").select(
        "contact_key", col("at").alias("requested_at")
    )
    # Most time ranges contain no purchase, so their matches come from much later ranges.
    purchases_df = events_df.filter("id % 5000 < 9").withColumnRenamed("at", "date_key")
    rows, max_share = collect_with_max_partition_share(
        _forward_asof_join(requests_df, purchases_df)
    )
    purchase_times = sorted(row.date_key for row in purchases_df.collect())
    assert len(rows) == NUM_ROWS / 2 and max_share < 0.3
    assert all(
        actual == [*purchase_times, None][bisect_right(purchase_times, requested_at)]
        for _, requested_at, actual in rows
    )


def make_duplicate_heavy_log(df, transaction_id):
    """Build a log in which half of the rows are duplicates with the given transaction ID."""
    is_duplicate = col("id") % 2 == 0
    return df.select(
        when(is_duplicate, transaction_id)
        .otherwise(col("id").cast("string"))
        .alias("transaction_id"),
        when(is_duplicate, 0).otherwise(col("id")).alias("delivery_id"),
        timestamp_literal(date(2022, 1, 5)).alias("received_at"),
    )


def get_uncontested_rows(log_df, deliveries_df):
    conflicts_df = materialize(find_conflicting_receipts(log_df, deliveries_df))
    return with_conflict_flag(log_df, conflicts_df).filter("NOT is_contested")


@pytest.mark.parametrize("broadcast_limit", [merging.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("receipt", ["flood", None])
def test_merge_distributes_retained_duplicates(
    skewed, monkeypatch, receipt, broadcast_limit
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_BYTES", broadcast_limit)
    log_df = make_duplicate_heavy_log(skewed, receipt)
    rows, max_share = collect_with_max_partition_share(
        get_uncontested_rows(
            log_df, materialize(log_df.filter("delivery_id IN (1, 3)"))
        )
    )
    assert len(rows) == NUM_ROWS - 2
    assert max_share < 0.2


def test_changelog_distributes_duplicates_replaced_by_correction(skewed):
    log_df = make_duplicate_heavy_log(skewed, "flood")
    correction_df = materialize(log_df.filter("delivery_id = 0").distinct())
    rows, max_share = collect_with_max_partition_share(
        build_changelog(log_df, correction_df.withColumn("version", lit(2)), 1)
    )
    assert (get_uncontested_rows(log_df, correction_df).count(), len(rows)) == (
        NUM_ROWS / 2,
        NUM_ROWS / 2 + 1,
    )
    # The changelog covers only the duplicated transaction, which makes up half of the log.
    assert max_share / 2 < 0.2
