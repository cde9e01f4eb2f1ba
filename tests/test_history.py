"""Test purchase histories against a brute-force reference implementation."""

from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, at, customer, create_df, make_purchase
from tillcast.operators.features import training_table
from tillcast.operators.history import (
    View,
    histories_for_views,
    histories_at,
    history_at,
    weekly_histories,
)
from tillcast.operators.requests import features_from_payload, with_next_purchase
from tillcast.schema import REQUESTS_SCHEMA

VISITS_SCHEMA = "contact_key string, date_key timestamp_ntz, received_at timestamp_ntz"
COLUMNS = ("contact_key", "cutoff", "days", "last_purchase_at", "next_purchase_at")
MONDAYS = [date(2021, 12, 6) + timedelta(weeks=offset) for offset in range(4)]

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)
timestamp_strategy = st.integers(0, 140).map(
    lambda step: at("2021-11-29") + timedelta(hours=6 * step)
)
customers = st.integers(1, 8).map(customer)
visits_strategy = st.lists(
    st.tuples(customers, timestamp_strategy, st.none() | timestamp_strategy),
    min_size=40,
    max_size=60,
)


def reference_history(rows, cutoff, known_until=None):
    visible_rows = [
        row for row in rows if not (known_until and row[2]) or row[2] < known_until
    ]
    for key in {row[0] for row in visible_rows}:
        times = [row[1] for row in visible_rows if row[0] == key]
        past_times = [ts for ts in times if ts < datetime.combine(cutoff, time())]
        if past_times:
            days = sorted({ts.date() for ts in past_times}, reverse=True)[:4]
            yield key, cutoff, days, max(past_times), min(
                set(times) - set(past_times), default=None
            )


@few_examples
@given(visits_strategy)
def test_all_history_builders_match_reference(rows):
    visits_df = create_df(rows, VISITS_SCHEMA)
    expected = [row for monday in MONDAYS for row in reference_history(rows, monday)]
    assert_rows_equal(
        weekly_histories(visits_df, MONDAYS[0], MONDAYS[-1]).select(*COLUMNS), expected
    )
    assert_rows_equal(histories_at(visits_df, MONDAYS).select(*COLUMNS), expected)
    single_cutoff_df = history_at(visits_df, MONDAYS[2]).select(*COLUMNS)
    assert_rows_equal(single_cutoff_df, reference_history(rows, MONDAYS[2]))

    early, late = at("2021-12-01"), at("2021-12-15")
    views = [View(MONDAYS[1]), View(MONDAYS[1], late), View(MONDAYS[3], early)]
    expected = [row for view in views for row in reference_history(rows, *view)]
    assert_rows_equal(histories_for_views(visits_df, views).select(*COLUMNS), expected)


base_timestamp = at("2021-12-31 21:00")
nearby_timestamp_strategy = st.integers(0, 30).map(
    lambda step: base_timestamp + timedelta(minutes=20 * step)
)
event_strategy = st.tuples(st.integers(1, 3).map(customer), nearby_timestamp_strategy)
event_list_strategy = st.lists(event_strategy, min_size=20, max_size=30)


@few_examples
@given(event_list_strategy, event_list_strategy)
def test_next_purchase_matches_brute_force_join(request_rows, visit_rows):
    requests_df = create_df(
        request_rows, "contact_key string, requested_at timestamp_ntz"
    )
    visits_df = create_df(visit_rows, "contact_key string, date_key timestamp_ntz")
    expected = []
    for key, requested_at in request_rows:
        later_times = (
            ts for visit_key, ts in visit_rows if visit_key == key and ts > requested_at
        )
        expected.append((key, requested_at, min(later_times, default=None)))
    assert_rows_equal(with_next_purchase(requests_df, visits_df), expected)


def test_payload_features_use_only_timestamps_before_request():
    now = at("2022-01-10 12:00")
    times = list(
        map(at, ("2022-01-03", "2022-01-10 11:00", "2021-12-01", "2022-01-03 09:00"))
    )
    payloads = [
        None,
        [],
        [None, now, at("2022-02-01")],
        times[:1],
        [*times, now, None, *times],
    ]
    rows = [
        (request_id, None, now, payload) for request_id, payload in enumerate(payloads)
    ]
    requests_df = create_df(rows, REQUESTS_SCHEMA)
    features_df = features_from_payload(requests_df)
    assert_rows_equal(
        features_df.select(
            "request_id", "purchase_days", "day_difference", "day_difference_2"
        ),
        [(0, 0, 99, 99), (1, 0, 99, 99), (2, 0, 99, 99), (3, 1, 99, 99), (4, 3, 7, 40)],
    )


@pytest.mark.parametrize("column", ["contact_key", "date_key"])
def test_missing_column_error_includes_column_name(column):
    with pytest.raises(ValueError, match=column):
        training_table(create_df([make_purchase(1, "2021-12-01")]).drop(column))


def test_weekly_cutoffs_must_be_mondays():
    with pytest.raises(ValueError, match="Mondays"):
        weekly_histories(
            create_df([], VISITS_SCHEMA), date(2021, 12, 7), date(2021, 12, 27)
        )
