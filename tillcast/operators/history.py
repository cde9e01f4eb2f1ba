"""Customer histories: the minimal per-customer state needed to compute features and labels.

A history has one row per cutoff and customer with a purchase before that cutoff:

``days``              the four latest distinct purchase days before the cutoff, in descending order
``last_purchase_at``  the last purchase before the cutoff
``next_purchase_at``  the first purchase at or after it, or null

The input always comes from ``cleaning.extract_visits``. Purchases are aggregated to distinct days
before any shuffle, so a hot key with a third of all rows costs no more than a card used once a day:
the sets and windows below are bounded by the number of days, not by the number of purchases.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tillcast.functions.expressions import typed_literal, with_pushdown_barrier
from tillcast.functions.gaps import (
    MAX_PURCHASE_DAYS,
    merge_purchase_days,
    latest_purchase_days,
)
from tillcast.functions.times import timestamp_literal, following_monday, date_literal
from tillcast.schema import RECEIVED_AT_COL, CUSTOMER_KEY_COL, PURCHASE_TIME_COL

PREVIOUS_DAYS = (
    "previous_purchase_day",
    "previous_2_purchase_day",
    "previous_3_purchase_day",
)


class View(NamedTuple):
    """A point-in-time view at a cutoff, using the log and deliveries received before ``known_until``.

    If ``known_until`` is None, the view includes all deliveries regardless of arrival time.
    """

    cutoff: date
    known_until: datetime | None = None


def _history_aggregates(cutoff: date) -> list[Column]:
    """Return the aggregate expressions for a customer's history at one cutoff."""
    is_past = col(PURCHASE_TIME_COL) < timestamp_literal(cutoff)
    return [
        latest_purchase_days(
            collect_set(when(is_past, to_date(PURCHASE_TIME_COL)))
        ).alias("days"),
        F.max(when(is_past, col(PURCHASE_TIME_COL))).alias("last_purchase_at"),
        F.min(when(~is_past, col(PURCHASE_TIME_COL))).alias("next_purchase_at"),
    ]


def history_at(visits: DataFrame, cutoff: date) -> DataFrame:
    """Build customer histories at one cutoff in a single shuffle."""
    customers = visits.groupBy(CUSTOMER_KEY_COL).agg(*_history_aggregates(cutoff))
    return customers.filter(isnotnull("last_purchase_at")).withColumn(
        "cutoff", date_literal(cutoff)
    )


def histories_at(
    visits: DataFrame, cutoffs: Sequence[date], *extra_aggs: Column
) -> DataFrame:
    """Build customer histories at two or three cutoffs with one scan and one shuffle.

    ``extra_aggs`` are computed over all of a customer's visits and added to each of their rows.
    """
    history_structs = (
        struct(*_history_aggregates(cutoff), date_literal(cutoff).alias("cutoff"))
        for cutoff in cutoffs
    )
    customers = visits.groupBy(CUSTOMER_KEY_COL).agg(
        array(*history_structs).alias("histories"), *extra_aggs
    )
    histories = customers.select("*", inline("histories")).drop("histories")
    return histories.filter(isnotnull("last_purchase_at"))


def build_purchase_calendars(
    settled_visits: DataFrame, open_days: DataFrame
) -> DataFrame:
    """Combine always-included visits and conditionally included days into one row per customer.

    Returns the distinct dates (``settled_days``) and latest time (``settled_until``) of
    ``settled_visits``, and the customer's ``open_days`` rows as an array. The number of open days
    per customer must be bounded by the date range.
    """
    day_struct = struct(
        *(name for name in open_days.columns if name != CUSTOMER_KEY_COL)
    ).alias("entry")
    return (
        settled_visits.select(CUSTOMER_KEY_COL, PURCHASE_TIME_COL)
        .unionByName(
            open_days.select(CUSTOMER_KEY_COL, day_struct), allowMissingColumns=True
        )
        .groupBy(CUSTOMER_KEY_COL)
        .agg(
            collect_set(to_date(PURCHASE_TIME_COL)).alias("settled_days"),
            F.max(PURCHASE_TIME_COL).alias("settled_until"),
            collect_list("entry").alias("open_days"),
        )
    )


def histories_for_views(visits: DataFrame, views: Sequence[View]) -> DataFrame:
    """Build histories for any number of recent views with two scans and one shuffle of the log.

    The log before the earliest cutoff is identical in every view, so it is reduced to four days
    per customer once. Only the few remaining days are evaluated per view. The ``view`` column holds
    each view's index in ``views``.
    """
    deadlines = sorted({view.known_until for view in views} - {None})
    # A delivery is visible in a view if its missed-deadline count is at most the view's deadline rank.
    deadline_ranks = {
        deadline: rank for rank, deadline in enumerate([*deadlines, None])
    }
    is_settled = col(PURCHASE_TIME_COL) < timestamp_literal(
        min((view.cutoff for view in views), default=date.max)
    )
    missed_count = lit(0)
    if deadlines:
        is_settled &= isnull(RECEIVED_AT_COL)
        deadline_array = typed_literal(deadlines, "array<timestamp_ntz>")
        missed_count = size(
            F.filter(deadline_array, lambda deadline: deadline <= col(RECEIVED_AT_COL))
        )
    open_days = purchase_days(visits.filter(~is_settled), missed_count.alias("missed"))

    view_specs = [
        {"view": index, "cutoff": cutoff, "tolerated": deadline_ranks[deadline]}
        for index, (cutoff, deadline) in enumerate(views)
    ]
    exploded_views = inline(
        typed_literal(view_specs, "array<struct<view int, cutoff date, tolerated int>>")
    )

    def filter_visible_days(before_cutoff: bool) -> Column:
        return F.filter(
            "open_days",
            lambda day: (day["missed"] <= col("tolerated"))
            & ((day["purchase_day"] < col("cutoff")) == before_cutoff),
        )

    last_purchase_at = greatest("settled_until", array_max("past.last_purchase_at"))
    return (
        build_purchase_calendars(visits.filter(is_settled), open_days)
        .withColumn("settled_days", latest_purchase_days(col("settled_days")))
        .select("*", exploded_views)
        .withColumns(
            {"past": filter_visible_days(True), "future": filter_visible_days(False)}
        )
        .select(
            CUSTOMER_KEY_COL,
            "view",
            "cutoff",
            merge_purchase_days(col("settled_days"), col("past.purchase_day")).alias(
                "days"
            ),
            with_pushdown_barrier(last_purchase_at).alias("last_purchase_at"),
            array_min("future.first_purchase_at").alias("next_purchase_at"),
        )
        .filter(isnotnull("last_purchase_at"))
    )


def purchase_days(visits: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the first and last purchase time per customer and ``purchase_day``."""
    return visits.groupBy(
        CUSTOMER_KEY_COL, to_date(PURCHASE_TIME_COL).alias("purchase_day"), *extra_keys
    ).agg(
        F.min(PURCHASE_TIME_COL).alias("first_purchase_at"),
        F.max(PURCHASE_TIME_COL).alias("last_purchase_at"),
    )


def _over_customer_window(expr: Column) -> Column:
    return expr.over(Window.partitionBy(CUSTOMER_KEY_COL).orderBy("purchase_day"))


def weekly_histories(
    visits: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Build histories for every Monday from ``first_cutoff`` through ``last_cutoff``.

    A purchase day is the latest one for all later cutoffs up to the customer's next purchase day.
    Exploding each day into those cutoffs avoids joining the log to a calendar table.
    """
    if first_cutoff.weekday() or last_cutoff.weekday() or first_cutoff > last_cutoff:
        raise ValueError(f"{first_cutoff} to {last_cutoff} is not a range of Mondays")
    lagged_days = (
        _over_customer_window(lag("purchase_day", offset))
        for offset in range(1, MAX_PURCHASE_DAYS)
    )
    days = purchase_days(visits).select(
        CUSTOMER_KEY_COL,
        "purchase_day",
        "last_purchase_at",
        array("purchase_day", *lagged_days).alias("days"),
        _over_customer_window(row_number()).alias("days_so_far"),
        _over_customer_window(lead("first_purchase_at")).alias("next_purchase_at"),
    )
    start = greatest(following_monday("purchase_day"), date_literal(first_cutoff))
    end = least(to_date("next_purchase_at"), date_literal(last_cutoff))
    return days.filter(start <= end).select(
        CUSTOMER_KEY_COL,
        explode(sequence(start, end, make_dt_interval(lit(7)))).alias("cutoff"),
        F.slice("days", 1, col("days_so_far")).alias("days"),
        "last_purchase_at",
        "next_purchase_at",
    )


def previous_purchase_days(visits: DataFrame) -> DataFrame:
    """Return each purchase day with the previous three and the ``as_coded`` day differences."""
    lagged_days = {
        name: _over_customer_window(lag("purchase_day", offset))
        for offset, name in enumerate(PREVIOUS_DAYS, start=1)
    }
    return (
        purchase_days(visits)
        .drop("last_purchase_at")
        .withColumns(
            lagged_days
            | {"is_latest": _over_customer_window(lead("purchase_day")).isNull()}
        )
        .select(
            CUSTOMER_KEY_COL,
            "purchase_day",
            "first_purchase_at",
            *PREVIOUS_DAYS,
            datediff("purchase_day", "previous_purchase_day").alias("day_difference"),
            datediff("purchase_day", "previous_2_purchase_day").alias(
                "day_difference_2"
            ),
            datediff("purchase_day", "previous_2_purchase_day").alias(
                "day_difference_3"
            ),
            "is_latest",
        )
    )


def purchase_intervals(visits: DataFrame) -> DataFrame:
    """Pair each ``purchase_day`` with the customer's ``next_day``, or null for their latest one.

    The result is still partitioned by customer, so grouping it by key needs no second shuffle.
    """
    sorted_days = sort_array(collect_set(to_date(PURCHASE_TIME_COL))).alias(
        "purchase_day"
    )
    days = visits.groupBy(CUSTOMER_KEY_COL).agg(sorted_days)
    shifted = days.withColumn(
        "next_day", F.slice("purchase_day", 2, size("purchase_day"))
    )
    return shifted.select(
        CUSTOMER_KEY_COL, inline(arrays_zip("purchase_day", "next_day"))
    )
