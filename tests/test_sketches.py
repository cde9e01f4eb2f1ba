"""Test that approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, md5, when

from tests.support import assert_matches_sql, connect_duckdb
from tillcast.operators import sketches
from tillcast.operators.customers import METRICS
from tillcast.queries import common_sql, reports, reports_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


def assert_percentiles(rows, values_by_group, percents):
    """Assert that (group, percent, size, value) rows are monotonic and within rank tolerance."""
    groups = {
        group: list(points)
        for group, points in groupby(sorted(rows), lambda row: row[0])
    }
    assert groups.keys() == {
        group for group, values in values_by_group.items() if values
    }
    for group, points in groups.items():
        values = sorted(values_by_group[group])
        assert [point[1] for point in points] == list(percents)
        assert [point[3] for point in points] == sorted(point[3] for point in points)
        for _, percent, size, value in points:
            first_rank = bisect_left(values, value) + 1
            last_rank = bisect_right(values, value)
            tolerance = 0.002 * size + 1
            assert size == len(values) and first_rank <= last_rank
            assert (
                first_rank - tolerance <= size * percent / 100 <= last_rank + tolerance
            )


@parametrize_datasets
def test_customer_curves(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = (
        connect_duckdb(data_dir)
        .execute(reports_sql.build_customer_activity_sql("purchases"))
        .fetchall()
    )
    values = {
        metric: [
            round(row[col_index], 9) for row in exact if row[col_index] is not None
        ]
        for col_index, metric in enumerate(METRICS, start=1)
    }
    rows = reports.approx_customer_curves(spark, data_dir).collect()
    assert_percentiles(
        [(*row[:3], round(row[3], 9)) for row in rows], values, range(1, 100)
    )


@parametrize_datasets
def test_gap_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    gaps_sql = f"""
        SELECT date_trunc('month', next_day)::DATE, list(next_day - day)
        FROM {common_sql.PURCHASE_DAYS} WHERE next_day IS NOT NULL GROUP BY ALL
    """
    gaps_by_month = dict(connect_duckdb(data_dir).execute(gaps_sql).fetchall())
    rows = reports.approx_gap_quantiles(spark, data_dir).collect()
    assert_percentiles(rows, gaps_by_month, sketches.GAP_PERCENTS)


@parametrize_datasets
def test_weekly_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weekly_sql = f"SELECT {common_sql.WEEK}, list(contact_key) FROM {common_sql.LOG_VISITS} GROUP BY ALL"
    keys_by_week = dict(connect_duckdb(data_dir).execute(weekly_sql).fetchall())
    rows = reports.approx_weekly_customers(spark, data_dir).collect()
    assert sorted(row.week_start for row in rows) == sorted(keys_by_week)
    for last_week, purchase_count, *estimates in rows:
        assert purchase_count == len(keys_by_week[last_week])
        for first_week, estimate in zip(
            (last_week, last_week - timedelta(weeks=3), date.min), estimates
        ):
            exact = {
                key
                for week, keys in keys_by_week.items()
                if first_week <= week <= last_week
                for key in keys
            }
            assert estimate == pytest.approx(len(exact), rel=0.05, abs=2)


def test_merged_sketches_estimate_distinct_customers_for_week_range(spark):
    purchases = spark.range(400_000).select(
        md5((col("id") % 150_000).cast("string")).alias("contact_key"),
        expr("CAST(DATE '2021-01-04' + int(id / 100000) * 7 AS TIMESTAMP_NTZ)").alias(
            "date_key"
        ),
    )
    two_weeks_df = sketches.weekly_customer_sketches(purchases).filter(
        "week_start < '2021-01-18'"
    )
    assert sketches.estimate_customers(two_weeks_df).first()[0] == pytest.approx(
        150_000, rel=0.03
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, num_rows = col("id"), 400_000
    customer_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 999 == 1, -2)
        .when(row_id.between(200_000, 200_600), -3)
        .when(row_id % 2100 == 2, -4)
        .otherwise(row_id)
    )
    key = md5(customer_id.cast("string")).alias("contact_key")
    purchases = spark.range(num_rows, numPartitions=7).select(key)
    exact_counts = dict(
        purchases.groupBy("contact_key").count().filter("count > 1").collect()
    )
    heavy_hitters = sketches.approx_heavy_customers(purchases).collect()

    assert sorted(exact_counts.values())[:2] == [191, 401]
    assert {row.contact_key for row in heavy_hitters} == {
        key for key, count in exact_counts.items() if count >= 400
    }
    for key, estimate, total_rows in heavy_hitters:
        assert (
            total_rows == num_rows
            and 0 <= estimate - exact_counts[key] <= 0.0005 * num_rows
        )


@parametrize_datasets
def test_heavy_hitters_are_exact_within_sketch_capacity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT contact_key, count(*) AS estimated_purchases,
            (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM {common_sql.CUSTOMER_ROWS} GROUP BY contact_key
        QUALIFY 1000 * estimated_purchases >= total_rows
    """
    assert_matches_sql(
        reports.approx_heavy_customers(spark, data_dir), expected_sql, data_dir
    )
