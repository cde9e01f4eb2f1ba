"""Model features computed from a customer's latest distinct purchase days, d0 (newest) to d3."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    datediff,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
)

from tillcast.settings import AS_CODED, AS_DOCUMENTED, MISSING_GAP_SENTINEL

MAX_PURCHASE_DAYS = 4

FEATURE_SCHEMAS = {
    AS_CODED: (
        "day_difference int, day_difference_2 int, day_difference_3 int, "
        "day_difference_mean double, day_difference_std double"
    ),
    AS_DOCUMENTED: (
        "recency_days int, gap_1 int, gap_2 int, gap_3 int, gap_mean double, gap_std double"
    ),
}
FEATURE_NAMES = {
    variant: tuple(column.split()[0] for column in schema.split(","))
    for variant, schema in FEATURE_SCHEMAS.items()
}
# The two ``as_coded`` features that determine the other three.
GAP_SIGNALS = ("day_difference", "day_difference_2")


def latest_purchase_days(distinct_days: Column) -> Column:
    """Return d0 to d3 as an array, which is shorter for customers with fewer purchase days."""
    return F.slice(sort_array(distinct_days, asc=False), 1, MAX_PURCHASE_DAYS)


def merge_purchase_days(stored_days: Column, new_days: Column) -> Column:
    """Return d0 to d3 from the union of two date arrays, either of which may be null.

    Using a set union makes updates order-independent and idempotent.
    """
    empty_array = array().cast("array<date>")
    return latest_purchase_days(
        array_union(coalesce(stored_days, empty_array), coalesce(new_days, empty_array))
    )


def purchase_gap_days(days: Column, newer_idx: int, older_idx: int) -> Column:
    """Return the calendar days between two entries of ``days``, or null if the older is missing."""
    return datediff(get(days, newer_idx), get(days, older_idx))


def fill_missing_features(
    features: dict[str, Column], fill_value: int = MISSING_GAP_SENTINEL
) -> list[Column]:
    """Return aliased feature columns with nulls replaced by ``fill_value``."""
    fill_literal = lit(fill_value)
    return [
        coalesce(column, fill_literal).alias(name) for name, column in features.items()
    ]


def coded_features(days: Column) -> dict[str, Column]:
    """Build the five ``as_coded`` features, with nulls where undefined.

    They carry only two signals, d0-d1 and d0-d2: the third feature duplicates the second, and the
    mean and standard deviation use only the latest gap. Existing models and tables rely on this.
    """
    latest_gap = purchase_gap_days(days, 0, 1)
    two_gap_span = purchase_gap_days(days, 0, 2)
    return {
        "day_difference": latest_gap,
        "day_difference_2": two_gap_span,
        "day_difference_3": two_gap_span,
        "day_difference_mean": latest_gap.cast("double"),
        "day_difference_std": lit(None).cast("double"),
    }


def consecutive_gaps(days: Column) -> dict[str, Column]:
    """Return d0-d1, d1-d2, d2-d3 and their mean and sample standard deviation, ignoring nulls."""
    gaps = {
        f"gap_{i}": purchase_gap_days(days, i - 1, i)
        for i in range(1, MAX_PURCHASE_DAYS)
    }
    count = size(days) - 1
    filled_gaps = [coalesce(gap.cast("bigint"), lit(0)) for gap in gaps.values()]
    total = sum(filled_gaps)
    sum_squares = sum(gap * gap for gap in filled_gaps)
    # Use integer arithmetic until the division so that equal gaps have a variance of exactly 0.
    variance = try_divide(count * sum_squares - total * total, count * (count - 1))
    return {**gaps, "gap_mean": try_divide(total, count), "gap_std": sqrt(variance)}


def documented_features(days: Column, as_of: Column) -> dict[str, Column]:
    """Build the six ``as_documented`` features for the ``as_of`` date, with nulls where undefined."""
    return {"recency_days": datediff(as_of, get(days, 0)), **consecutive_gaps(days)}


def last_purchase_date(days: Column) -> Column:
    """Return d0 aliased as ``last_purchase_date``."""
    return get(days, 0).alias("last_purchase_date")
