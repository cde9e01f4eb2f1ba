"""Prediction files: semicolon text with the header ``contact_key;prediction``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tillcast.functions.keys import display_key
from tillcast.functions.times import date_literal
from tillcast.operators.numbering import POSITION, number_rows
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import materialize
from tillcast.sources import files

_CSV_OPTIONS = {"sep": ";", "header": "true"}


def _format_for_export(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        display_key(CUSTOMER_KEY_COL).alias(CUSTOMER_KEY_COL),
        col("prediction").cast("int"),
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions in a folder. Customer keys stay hyphenated."""
    return (
        spark.read.schema("contact_key string, prediction int")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def _replace(df: DataFrame, path: str) -> DataFrame:
    files.require_replaceable(df.sparkSession, path, "part-*.csv")
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(path)
    return read_predictions(df.sparkSession, path)


def write_predictions(
    predictions: DataFrame, path: str, parts: int | None = None
) -> DataFrame:
    """Overwrite ``path`` with the predictions and read them back. Input keys must be normalized.

    Each task writes a file with its own header, unless ``parts`` sets the number of files.
    """
    export_df = _format_for_export(predictions)
    return _replace(
        export_df.repartition(parts, CUSTOMER_KEY_COL) if parts else export_df, path
    )


def write_ordered_file(predictions: DataFrame, path: str, *order_by: str) -> DataFrame:
    """Overwrite the folder at ``path`` with a single sorted file and read it back.

    The sort runs in parallel, and one task then streams the sorted partitions into the file. The
    result includes ``line_no``, counting the header as line 1.
    """
    stored_df = _replace(
        materialize(_format_for_export(predictions.orderBy(*order_by))).coalesce(1),
        path,
    )
    file_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    numbered_df = number_rows(
        stored_df.withColumn("in_file", file_position), ["in_file"]
    ).rows
    return numbered_df.select(
        (col(POSITION) + 1).alias("line_no"), CUSTOMER_KEY_COL, "prediction"
    )


def publish_predictions(predictions: DataFrame, path: str, score_date: date) -> None:
    """Overwrite only the ``score_date=<date>`` partition under ``path``.

    Dynamic partition overwrite stages the output and moves the completed folder into place.
    """
    if predictions.isEmpty():
        write_predictions(predictions, f"{path}/score_date={score_date}")
        return
    export_df = _format_for_export(predictions).withColumn(
        "score_date", date_literal(score_date)
    )
    writer = export_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("score_date").options(**_CSV_OPTIONS).csv(path)
