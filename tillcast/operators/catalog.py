"""Column profiling for shop exports, including non-standard columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, length, lit, when

from tillcast.functions.amounts import sum_or_zero
from tillcast.operators.exports import STANDARD_FORMAT

# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
_TYPES = ("empty", "integer", "decimal", "text")


def column_catalog(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Profile each file's columns: row, non-null and distinct counts, max length and inferred type.

    Values are partially aggregated before the shuffle, so a constant column in a large file
    shuffles only one row per task.
    """
    key_cols = ["file_name", "column_name"]
    value = col("value")
    fields_df = records_df.select(
        "file_name", explode("fields").alias("column_name", "value")
    )
    type_index = (
        when(value.isNull(), 0)
        .when(value.rlike(r"\A-?\d++\z"), 1)
        .when(value.rlike(r"\A-?\d++\.\d++\z"), 2)
        .otherwise(3)
    )
    value_counts_df = fields_df.groupBy(*key_cols, "value").count()
    stats_df = value_counts_df.groupBy(*key_cols).agg(
        F.sum("count").alias("records"),
        sum_or_zero(when(value.isNotNull(), col("count"))).alias("filled"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        F.max(type_index).alias("width"),
    )
    count_cols = ["records", "filled", "distinct_values"]
    catalog_df = headers_df.join(stats_df, key_cols, "left").fillna(
        0, [*count_cols, "width"]
    )
    return catalog_df.select(
        *key_cols,
        "position",
        (~col("column_name").isin(*STANDARD_FORMAT.columns)).alias("is_extra"),
        *count_cols,
        "max_length",
        get(lit(list(_TYPES)), "width").alias("inferred_type"),
    )
