"""Helpers for building small inputs and comparing results."""

import math
import random
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.schema import PURCHASES_SCHEMA

TABLES = (
    "purchases",
    "purchase_feed",
    "purchase_corrections",
    "export_lines",
    "score_requests",
    "weekly_runs",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def customer(number: int) -> str:
    """Return a synthetic customer key in normalized form."""
    return f"{number:032x}"


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def make_purchase(key, time, receipt=None, amounts=(1, 0, 10, 0), flag="N") -> tuple:
    """Build a purchase log row; ``key`` may be an integer and ``time`` may be an ISO string."""
    return (
        customer(key) if isinstance(key, int) else key,
        receipt,
        at(time) if isinstance(time, str) else time,
        flag,
        *(None if amount is None else Decimal(str(amount)) for amount in amounts),
    )


def make_delivery(number: int, received_at: str, *args, **kwargs) -> tuple:
    """Build a feed row; extra arguments are forwarded to ``make_purchase``."""
    return number, at(received_at), *make_purchase(*args, **kwargs)


def make_active_and_lapsed_purchases(num_customers: int) -> list[tuple]:
    """Generate a purchase log with a known predictive signal, ending on 2 January 2022.

    Even-numbered customers are active and buy every 2 to 5 days until the end date. Odd-numbered
    customers buy every 30 to 60 days and lapse weeks before it.
    """
    rng, rows = random.Random(0), []
    for customer_id in range(num_customers):
        gap_range, recency_range = (
            ((30, 60), (20, 40)) if customer_id % 2 else ((2, 5), (0, 1))
        )
        time = at("2022-01-02 12:00") - timedelta(days=rng.randint(*recency_range))
        for _ in range(5 if customer_id % 2 else 12):
            rows.append(make_purchase(customer_id, time))
            time -= timedelta(days=rng.randint(*gap_range))
    return rows


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(rows: Iterable[tuple], schema: str = PURCHASES_SCHEMA) -> DataFrame:
    """Create a DataFrame from rows using the active Spark session."""
    return SparkSession.active().createDataFrame(
        create_arrow_table(rows, schema), schema
    )


def write_rows(path: Path, rows: Iterable[tuple], schema: str) -> str:
    """Atomically write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(create_arrow_table(rows, schema), temp_path)
    return str(temp_path.rename(path))


@contextmanager
def settings_of(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; this is the final plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def on_each_write(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call ``inspect`` with the physical plan of each DataFrame written or checkpointed in the block."""

    def with_plan_inspection(method, get_df):
        def wrapper(self, *args, **kwargs):
            inspect(get_physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text"):
            method = with_plan_inspection(
                getattr(DataFrameWriter, name), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, name, method)
        checkpoint = with_plan_inspection(ClassicDataFrame.checkpoint, lambda df: df)
        patch.setattr(ClassicDataFrame, "checkpoint", checkpoint)
        yield


class Stop(Exception):
    """Raised to simulate a job being killed mid-run."""


def inject_failure_at_call(
    monkeypatch, target, method_name: str, number: int = 1
) -> None:
    """Patch a method to raise ``Stop`` on call ``number`` (1-based); other calls run normally."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == number:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_on_nth_call)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    return repr(exact_values), rounded_floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a small tolerance."""
    left, right = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(left, right):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns, types and rows of ``actual`` match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())
