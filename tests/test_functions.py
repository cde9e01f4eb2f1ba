"""Test column expressions against pure-Python references. Malformed keys and lines are synthetic."""

import re
import uuid
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, transform

from tests.support import at, create_df, make_purchase
from tillcast.functions.amounts import exact_mean_sort_key
from tillcast.functions.fields import split_fields, unescape
from tillcast.functions.keys import clean_key, display_key, key_as_number
from tillcast.functions.times import parse_time, whole_days_between
from tillcast.operators.cleaning import with_clean_keys
from tillcast.settings import Settings

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(column_fn, values, data_type="string"):
    df = create_df([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def reference_clean_key(raw_key):
    digits = (
        raw_key.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    )
    return digits.lower() if re.fullmatch("[0-9a-fA-F]{32}", digits) else None


@st.composite
def damaged_keys(draw):
    text = draw(st.sampled_from([str, lambda key: key.hex.upper()]))(draw(st.uuids()))
    for token in draw(
        st.lists(st.sampled_from(["urn:", "uuid:", *"{}- \ngé"]), max_size=3)
    ):
        position = draw(st.sampled_from([0, 2, 9, len(text)]))
        text = (
            text[:position]
            + token
            + text[position + draw(st.sampled_from([0, 0, 1, 2])) :]
        )
    return text


@few_examples
@given(st.lists(damaged_keys(), min_size=60, max_size=60))
def test_clean_key_matches_reference(keys):
    assert evaluate(clean_key, keys) == [reference_clean_key(key) for key in keys]


@few_examples
@given(st.lists(st.uuids(), min_size=10, max_size=10))
def test_keys_convert_to_display_and_numeric_formats(keys):
    keys = [*keys, uuid.UUID(int=0), uuid.UUID(int=2**128 - 1)]
    hex_keys = [key.hex for key in keys]
    assert evaluate(display_key, [*hex_keys, None]) == [*map(str, keys), None]
    assert evaluate(key_as_number, hex_keys) == pytest.approx(
        [float(key.int) for key in keys]
    )


@pytest.mark.parametrize(
    ("key", "shown"), [("not-a-uuid", "not-a-uuid"), (None, "null")]
)
def test_strict_cleaning_reports_invalid_key_in_error(key, shown):
    df = create_df([make_purchase(1, "2021-12-01"), make_purchase(key, "2021-12-01")])
    assert with_clean_keys(df).count() == 1
    with pytest.raises(PySparkException, match=f"Invalid customer key: {shown}"):
        with_clean_keys(df, strict=True).collect()


def reference_split_fields(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == ";":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser():
    lines = [
        "".join(line) for length in range(8) for line in product('é;"', repeat=length)
    ]
    lines.append('"' + 'long "" text; ' * 50_000 + '";' + ";" * 50_000)
    parsed = evaluate(lambda line: transform(split_fields(line), unescape), lines)
    assert parsed == [reference_split_fields(line) for line in lines]


def test_parse_time_applies_pattern_without_time_zone():
    texts = [
        "28/03/2021 02:30",
        "31/02/2021 02:30",
        "2021-03-28",
        "28/03/2021 02:30 x",
        None,
    ]
    parsed = evaluate(lambda text: parse_time(text, "dd/MM/yyyy HH:mm"), texts)
    assert parsed == [at("2021-03-28 02:30"), None, None, None, None]


def test_whole_days_between_uses_elapsed_wall_clock_time():
    intervals = [
        ("2021-12-20 18:00", "2021-12-28 09:00"),
        ("2021-03-27 02:30", "2021-03-28 02:30"),
        ("2021-03-28 02:30", "2021-03-29 03:00"),
        ("0001-01-01 00:00", "9999-12-31 23:59"),
    ]
    df = create_df(
        [(at(start), at(end)) for start, end in intervals],
        "a timestamp_ntz, b timestamp_ntz",
    )
    days = [
        row[0] for row in df.select(whole_days_between(col("a"), col("b"))).collect()
    ]
    assert days == [(at(end) - at(start)).days for start, end in intervals]


def test_exact_mean_sort_key_orders_without_precision_loss():
    means = [
        ("0.3", 3),
        ("0.1", 1),
        ("-0.3", 3),
        ("-0.1", 1),
        ("0", 5),
        ("-0.0001", 7),
        ("1", 3),
    ]
    means += [
        ("99999999999999.9999", 1),
        ("99999999999999.9998", 1),
        ("199999999999999.9997", 2),
    ]
    means += [("1000000000000.0001", 10**12), ("1000000000001.0001", 10**12 + 1)]
    rows = [
        (index, Decimal(total), count) for index, (total, count) in enumerate(means)
    ]
    df = create_df(rows, "number int, total decimal(29,4), count bigint")
    sorted_rows = df.orderBy(
        exact_mean_sort_key(col("total"), col("count")), "number"
    ).collect()
    assert list(map(tuple, sorted_rows)) == sorted(
        rows, key=lambda row: Fraction(row[1]) / row[2]
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"horizon_days": 999},
        {"horizon_days": 0},
        {"feature_set": "other"},
        {"label_rule": "other"},
        {"holdout_ratio": 1},
        {"folds": 1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
