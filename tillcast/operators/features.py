"""Training and scoring tables. Each is a projection of a history and adds no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillcast.functions import labels
from tillcast.functions.gaps import (
    FEATURE_NAMES,
    FEATURE_SCHEMAS,
    coded_features,
    documented_features,
    fill_missing_features,
    last_purchase_date,
)
from tillcast.functions.keys import key_as_number
from tillcast.operators.cleaning import filter_before, extract_visits
from tillcast.operators.history import history_at
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.settings import AS_CODED, CODED_SETTINGS, Settings

LABEL = "label"
KEY_NUMBER = "key_number"


def feature_names(settings: Settings) -> tuple[str, ...]:
    """Return the names of the configured features."""
    return FEATURE_NAMES[settings.feature_set] + (
        (KEY_NUMBER,) if settings.include_key else ()
    )


def feature_schema(settings: Settings) -> str:
    """Return the DDL schema of the configured features."""
    key_field_ddl = f", {KEY_NUMBER} double" if settings.include_key else ""
    return FEATURE_SCHEMAS[settings.feature_set] + key_field_ddl


def feature_columns(settings: Settings) -> list[Column]:
    """Return the feature expressions for a history DataFrame, with missing values filled."""
    days = col("days")
    if settings.feature_set == AS_CODED:
        features = coded_features(days)
    else:
        features = documented_features(days, col("cutoff"))
    if settings.include_key:
        features[KEY_NUMBER] = key_as_number(CUSTOMER_KEY_COL)
    return fill_missing_features(features, settings.missing_gap)


def scoring_columns(settings: Settings) -> list[Column]:
    """Return the columns that project a history DataFrame into a scoring table."""
    date_cols = (
        [] if settings.feature_set == AS_CODED else [last_purchase_date(col("days"))]
    )
    return [col(CUSTOMER_KEY_COL), *date_cols, *feature_columns(settings)]


def training_columns(settings: Settings) -> list[Column]:
    """Return the columns that project a history DataFrame into a training table."""
    key, *features = scoring_columns(settings)
    if settings.label_rule == AS_CODED:
        target = labels.gap_label(settings).alias("purchase_next_week")
        return [key, labels.next_purchase_day(settings), *features, target]
    return [key, *features, labels.week_label(settings).alias(LABEL)]


def training_table(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff label for each customer seen before the cutoff."""
    return history_at(extract_visits(purchases), settings.cutoff).select(
        *training_columns(settings)
    )


def scoring_table(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Build features as of the scoring date, including customers first seen in the label period."""
    as_of = settings.scoring_date
    return history_at(filter_before(extract_visits(purchases), as_of), as_of).select(
        *scoring_columns(settings)
    )


def examples(history: DataFrame, settings: Settings = CODED_SETTINGS) -> DataFrame:
    """Select the key, features and ``label``, omitting days to next purchase to avoid leakage."""
    return history.select(
        CUSTOMER_KEY_COL,
        *feature_columns(settings),
        labels.label(settings).alias(LABEL),
    )
