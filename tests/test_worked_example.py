"""Test output tables against hand-calculated results for 16 synthetic transactions."""

from datetime import date

import pytest
from pyspark.sql.functions import left, lit

from tests.support import assert_rows_equal
from tillcast.operators import customers, sales, stepwise
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.features import scoring_table, training_table
from tillcast.operators.ordering import slice_summary, with_period
from tillcast.session import materialize
from tillcast.settings import CODED_SETTINGS, DOCUMENTED_SETTINGS, Settings
from tillcast.sources.exports import read_exports

EXPORT = """\
contact_key;transaction;date_key;is_online;core_quantity;other_quantity;core_revenue;other_revenue
aaaaaaaa-0000-4000-8000-000000000001;t01;2021-12-15 10:00:00;Y;1;1;10.00;2.50
aaaaaaaa-0000-4000-8000-000000000001;t02;2021-12-01 10:00:00;Y;1;0;10.00;0.00
aaaaaaaa-0000-4000-8000-000000000001;t03;2021-12-05 10:00:00;N;2;1;20.00;5.00
aaaaaaaa-0000-4000-8000-000000000001;t04;2021-12-22 09:00:00;N;3;0;30.00;0.00
AAAAAAAA-0000-4000-8000-000000000001;t05;2021-12-22 17:00:00;y;1;0;10.00;0.00
aaaaaaaa-0000-4000-8000-000000000001;t06;2021-12-28 12:00:00;Y;2;0;20.00;0.00
bbbbbbbb-0000-4000-8000-000000000002;t07;2021-11-01 00:00:00;;4;;40.00;1.00
cccccccc-0000-4000-8000-000000000003;t08;2021-12-01 00:00:00;N;1;1;10.00;5.00
{cccccccc-0000-4000-8000-000000000003};t09;2021-12-10 00:00:00;N;-1;0;-10.00;0.00
cccccccc000040008000000000000003;t10;2021-12-27 00:00:00;Y;5;0;50.00;0.00
dddddddd-0000-4000-8000-000000000004;t11;2021-12-20 18:00:00;N;1;0;10.00;0.00
urn:uuid:dddddddd-0000-4000-8000-000000000004;t12;2021-12-28 09:00:00;N;2;0;20.00;0.00
eeeeeeee-0000-4000-8000-000000000005;t13;2021-12-30 00:00:00;Y;0;3;0.00;7.50
ffffffff-ffff-ffff-ffff-ffffffffffff;t14;2021-09-18 00:00:00;N;1;0;10.00;0.00
ffffffff-ffff-ffff-ffff-ffffffffffff;t15;2021-12-26 00:00:00;N;1;0;10.00;0.00
ffffffff-ffff-ffff-ffff-ffffffffffff;t16;2022-01-03 00:00:00;N;1;0;10.00;0.00
"""

TRAINING_TABLE = [
    ("a", 5, 7, 17, 17, 7.0, 99.0, 1),
    ("b", 999, 99, 99, 99, 99.0, 99.0, 0),
    ("c", 17, 9, 99, 99, 9.0, 99.0, 0),
    ("d", 7, 99, 99, 99, 99.0, 99.0, 1),
    ("f", 8, 99, 99, 99, 99.0, 99.0, 0),
]


def load(spark, directory, csv_text):
    (directory / "export.csv").write_text(csv_text)
    exports = read_exports(spark, str(directory / "export.csv"))
    exports.require_loadable()
    return exports.purchases()


@pytest.fixture(scope="module")
def purchases(spark, tmp_path_factory):
    return materialize(load(spark, tmp_path_factory.mktemp("example"), EXPORT))


def abbreviate_contact_key(df):
    return df.withColumn("contact_key", left("contact_key", lit(1)))


def test_slices_and_online_flag(purchases):
    summary = slice_summary(
        with_period(purchases, CODED_SETTINGS.cutoff, CODED_SETTINGS.scoring_date)
    )
    expected = [("past", 11), ("future", 5), ("scoring", 15), ("undated", 0)]
    assert_rows_equal(summary.select("slice_name", "row_count"), expected)
    assert purchases.filter("is_online").count() == 5


def test_training_table(purchases):
    assert_rows_equal(abbreviate_contact_key(training_table(purchases)), TRAINING_TABLE)


def test_columns_are_resolved_by_name(spark, tmp_path):
    reordered_csv = "\n".join(
        ";".join(reversed(line.split(";"))) for line in EXPORT.splitlines()
    )
    assert_rows_equal(
        abbreviate_contact_key(training_table(load(spark, tmp_path, reordered_csv))),
        TRAINING_TABLE,
    )


def test_stepwise_pipeline_matches_training_table(purchases):
    unfilled_df = stepwise.unfilled_values(
        extract_visits(purchases), CODED_SETTINGS.cutoff
    )
    input_df = unfilled_df.drop(
        "last_purchase_date", "first_purchase_date", "purchase_day"
    )
    training_df = stepwise.with_purchase_label(stepwise.fill_sentinels(input_df))
    assert_rows_equal(abbreviate_contact_key(training_df), TRAINING_TABLE)


def test_custom_cutoff_horizon_and_sentinel_values(purchases):
    settings = Settings(
        date(2021, 12, 6), horizon_days=9, missing_gap=-1, no_return=500
    )
    assert_rows_equal(
        abbreviate_contact_key(training_table(purchases, settings)),
        [
            ("a", 10, 4, -1, -1, 4.0, -1.0, 0),
            ("b", 500, -1, -1, -1, -1.0, -1.0, 0),
            ("c", 9, -1, -1, -1, -1.0, -1.0, 1),
            ("f", 99, -1, -1, -1, -1.0, -1.0, 0),
        ],
    )


def test_scoring_table(purchases):
    assert_rows_equal(
        abbreviate_contact_key(scoring_table(purchases)),
        [
            ("a", 6, 13, 13, 6.0, 99.0),
            ("b", 99, 99, 99, 99.0, 99.0),
            ("c", 17, 26, 26, 17.0, 99.0),
            ("d", 8, 99, 99, 8.0, 99.0),
            ("e", 99, 99, 99, 99.0, 99.0),
            ("f", 99, 99, 99, 99.0, 99.0),
        ],
    )


def test_training_table_with_documented_settings(purchases):
    assert_rows_equal(
        abbreviate_contact_key(training_table(purchases, DOCUMENTED_SETTINGS)).drop(
            "last_purchase_date"
        ),
        [
            ("a", 5, 7, 10, 4, 7.0, 3.0, 1),
            ("b", 56, 99, 99, 99, 99.0, 99.0, 0),
            ("c", 17, 9, 99, 99, 9.0, 99.0, 1),
            ("d", 7, 99, 99, 99, 99.0, 99.0, 1),
            ("f", 1, 99, 99, 99, 99.0, 99.0, 0),
        ],
    )


def test_customer_metrics(purchases):
    activity = customers.customer_activity(purchases).select(
        "contact_key", *customers.METRICS
    )
    assert_rows_equal(
        abbreviate_contact_key(activity),
        [
            ("a", 6, 2.0, 27 / 7),
            ("b", 1, None, 0.0),
            ("c", 3, 2.0, 26 / 7),
            ("d", 2, 1.5, 1.0),
            ("e", 1, 3.0, 0.0),
            ("f", 3, 1.0, 107 / 7),
        ],
    )


def test_weekly_sales(purchases):
    expected_weeks = [
        (date(2021, 9, 13), 1.0, 10.0),
        (date(2021, 11, 1), 0.0, 41.0),
        (date(2021, 11, 29), 6.0, 50.0),
        (date(2021, 12, 6), -1.0, -10.0),
        (date(2021, 12, 13), 2.0, 12.5),
        (date(2021, 12, 20), 6.0, 60.0),
        (date(2021, 12, 27), 12.0, 97.5),
        (date(2022, 1, 3), 1.0, 10.0),
    ]
    assert_rows_equal(
        sales.weekly_sales(purchases), [(*week, -10.0, 97.5) for week in expected_weeks]
    )
