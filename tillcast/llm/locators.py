"""Text lookup in Parquet files by file path and row index, without shuffling unrequested rows.

Requested rows are encoded as bitmasks, one per 64-row block of a file. Files are hash-partitioned
into batches whose masks are small enough to broadcast, so a larger request needs more batches
rather than more memory.
"""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillcast.llm.frames import broadcast_if_small, sanitize_text
from tillcast.session import run_concurrently
from tillcast.sources import files

# Covers up to 16 million rows. A skewed batch can be twice this size and still be broadcast.
MASKS_PER_WAVE = 250_000

_TEXTS_SCHEMA = "file string, row bigint, text string"


def locator_columns() -> list[Column]:
    """Return the ``file`` and ``row`` metadata columns that locate a row in a Parquet table or stream."""
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _row_block_key() -> Column:
    return xxhash64("file", shiftright("row", 6))


def _fetch_text_batch(masks: DataFrame, text_col: str, output_path: str) -> str | None:
    """Write the texts selected by ``masks`` and return ``output_path``, or None if there are no masks."""
    uris = [row.file for row in masks.select("file").distinct().collect()]
    if not uris:
        return None
    paths = (files.escape_glob(unquote(uri)) for uri in uris)
    texts = masks.sparkSession.read.schema(f"`{text_col}` string").parquet(*paths)
    texts = texts.select(*locator_columns(), sanitize_text(text_col).alias("text"))
    is_requested = (_row_block_key() == col("stretch")) & (
        getbit("mask", col("row") % 64) == 1
    )
    selected = texts.join(
        broadcast_if_small(masks.select("stretch", "mask")), is_requested, "left_semi"
    )
    selected.write.parquet(output_path, compression="zstd")
    return output_path


def with_texts(locators: DataFrame, text_col: str, folder: str) -> DataFrame:
    """Add the source ``text`` to a materialized table of ``file`` and ``row`` locators.

    Only files with a requested row are read, once each, and only the requested texts are staged in
    ``folder``, which must be new. Null texts become empty strings. Unmatched locators are dropped.
    """
    spark = locators.sparkSession
    row_bit = call_function("shiftleft", lit(1).cast("bigint"), col("row") % 64)
    masks = locators.groupBy("file", _row_block_key().alias("stretch")).agg(
        bit_or(row_bit).alias("mask")
    )
    num_batches = max(1, math.ceil(masks.count() / MASKS_PER_WAVE))
    masks = masks.dropna().withColumn("wave", pmod(F.hash("file"), lit(num_batches)))
    masks.hint("rebalance", "wave").write.partitionBy("wave").parquet(f"{folder}/masks")
    masks = spark.read.schema(masks.schema).parquet(f"{folder}/masks")

    def fetch_batch(batch_id: int) -> str | None:
        return _fetch_text_batch(
            masks.filter(col("wave") == batch_id),
            text_col,
            f"{folder}/texts-{batch_id}",
        )

    paths = filter(None, run_concurrently(spark, fetch_batch, range(num_batches)))
    return locators.join(
        spark.read.schema(_TEXTS_SCHEMA).parquet(*paths), ["file", "row"]
    )
