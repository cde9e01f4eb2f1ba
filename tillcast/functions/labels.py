"""Training label expressions.

These read the history columns (see ``tillcast.operators.history``): ``cutoff``,
``last_purchase_at`` (before the cutoff) and ``next_purchase_at`` (at or after the cutoff).
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, to_date, when

from tillcast.functions.times import whole_days_between
from tillcast.settings import AS_CODED, Settings


def days_to_next_purchase() -> Column:
    """Count full 24-hour periods from the last purchase to the next; null if there is none."""
    return whole_days_between(col("last_purchase_at"), col("next_purchase_at"))


def next_purchase_day(settings: Settings) -> Column:
    """Return ``days_to_next_purchase`` with nulls replaced by the ``no_return`` sentinel."""
    return coalesce(days_to_next_purchase(), lit(settings.no_return)).alias(
        "next_purchase_day"
    )


def within_horizon(days: Column, settings: Settings) -> Column:
    """Return 1 if ``days`` is at most the horizon, otherwise 0."""
    return when(days <= settings.horizon_days, 1).otherwise(0)


def gap_label(settings: Settings) -> Column:
    """Build the ``as_coded`` label: 1 for a repurchase within the horizon of the *last purchase*."""
    return within_horizon(days_to_next_purchase(), settings)


def week_label(settings: Settings) -> Column:
    """Build the ``as_documented`` label: 1 for any purchase within the horizon from the *cutoff*."""
    day_of_period = datediff(to_date("next_purchase_at"), "cutoff") + 1
    return within_horizon(day_of_period, settings)


def label(settings: Settings) -> Column:
    """Return the label expression selected by ``settings.label_rule``."""
    return (
        gap_label(settings) if settings.label_rule == AS_CODED else week_label(settings)
    )
