"""Read shop exports from semicolon-delimited files or from an archive table of raw lines.

An export is one file, identified by its path relative to the input folder. ``restore_exports``
instead writes it as parts that each repeat the header, in ``export_part=<n>-<file name hash>``
folders. A lookup table next to those folders stores the original file names.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillcast.operators.exports import (
    STANDARD_FORMAT,
    CheckedExports,
    ExportFormat,
    validate_exports,
)
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import defaults, get_file_listing_config, materialize
from tillcast.sources import files
from tillcast.sources.feed import REPLAY_BATCHES, create_file_stream_reader
from tillcast.sources.tables import create_summary_table

log = logging.getLogger(__name__)

MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 2_000_000

_PART_FOLDER_PATTERN = r"^export_part=\d+-([^/]*)/"
_NAMES_TABLE = "_export_names"
# A file with no lines can still have a few bytes: a byte order mark or compression overhead.
_POSSIBLY_EMPTY_BYTES = 512
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    with defaults(spark, get_file_listing_config(spark)):
        text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    value = col("value")
    without_trailing_cr = when(value.endswith("\r"), left(value, length(value) - 1))
    return text_df.select(
        col("_metadata.file_path").alias("source"),
        lit(files.get_folder_depth(spark, path)).alias("input_depth"),
        without_trailing_cr.otherwise(value).alias("line_text"),
        (col("_metadata.file_block_start") == 0).alias("may_be_header"),
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of one export file, or of all files under a folder."""
    return _load_lines(spark, spark.read, path)


def stream_export_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of export files arriving under a folder. Micro-batches hold whole files."""
    return _load_lines(
        spark,
        create_file_stream_reader(spark, files_per_batch),
        files.to_stream_path(spark, folder),
    )


def _with_file_names(sources_df: DataFrame, path: str | None) -> DataFrame:
    """Add the export's ``file_name``, derived from the file URI in ``source``."""
    spark = sources_df.sparkSession
    input_prefix_pattern = format_string(
        "^[^:]+:(?://[^/]*)?(?:/[^/]+){%d}/", "input_depth"
    )
    encoded_path = replace(
        regexp_replace("source", input_prefix_pattern, ""), lit("+"), lit("%2B")
    )
    named_df = sources_df.withColumn("file_name", url_decode(encoded_path)).drop(
        "input_depth"
    )
    if not path or not files.exists(spark, f"{path}/{_NAMES_TABLE}"):
        return named_df
    name_lookup_df = spark.read.schema("name string").parquet(
        f"{path}/{_NAMES_TABLE}/*.parquet"
    )
    join_condition = regexp_extract(
        "file_name", _PART_FOLDER_PATTERN, 1
    ) == _hash_file_name("name")
    joined_df = named_df.join(name_lookup_df, join_condition, "left")
    return joined_df.withColumn("file_name", coalesce("name", "file_name")).drop("name")


def _hash_file_name(column: str) -> Column:
    return sha2(column, 256)


def _extract_headers(lines: DataFrame, path: str | None) -> DataFrame:
    # A file's first split is read by one task, in order, so its lowest row id is line 1.
    header = min_by("line_text", "row_id")
    # A header is unique if it is the only line naming the key column. Otherwise it may be repeated.
    is_unique = header.contains(CUSTOMER_KEY_COL) & (
        count_if(col("line_text").contains(CUSTOMER_KEY_COL)) == 1
    )
    first_lines = (
        lines.filter("may_be_header")
        .withColumn("row_id", monotonically_increasing_id())
        .groupBy("source", "input_depth")
        .agg(header.alias("header"), is_unique.alias("is_unique"))
    )
    return _with_file_names(first_lines, path).withColumn(
        "is_among_lines", col("header") != ""
    )


def find_possibly_skipped_files(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of hidden or possibly empty files. Warn about hidden and zero-byte files."""
    possibly_skipped_uris = []
    for file in files.walk(spark, path, _NAMES_TABLE):
        if file.is_hidden or not file.size:
            reason = (
                "Spark skips names that start with _ or a dot"
                if file.size
                else "it is empty"
            )
            log.warning("%s is not loaded: %s", file.uri, reason)
        if file.is_hidden or file.size <= _POSSIBLY_EMPTY_BYTES:
            possibly_skipped_uris.append(file.uri)
    return possibly_skipped_uris


def check_export_files(
    lines: DataFrame,
    export_format: ExportFormat = STANDARD_FORMAT,
    path: str | None = None,
) -> CheckedExports:
    """Validate the lines of complete files, such as a micro-batch streamed from ``path``."""
    return validate_exports(lines, _extract_headers(lines, path), export_format)


def read_exports(
    spark: SparkSession, path: str, export_format: ExportFormat = STANDARD_FORMAT
) -> CheckedExports:
    """Read and validate one export file, or all files under a folder.

    Empty files and hidden files that Spark skips are treated as missing their header.
    """
    lines = read_export_lines(spark, path)
    headers = _extract_headers(lines, path)
    if possibly_skipped_uris := find_possibly_skipped_files(spark, path):
        depth = files.get_folder_depth(spark, path)
        schema = "source string, input_depth int, header string, is_among_lines boolean"
        candidates_df = create_summary_table(
            spark, ((uri, depth, None, False) for uri in possibly_skipped_uris), schema
        )
        headers = materialize(headers)
        skipped_df = _with_file_names(candidates_df, path).join(
            headers, "file_name", "left_anti"
        )
        headers = headers.unionByName(skipped_df, allowMissingColumns=True)
    return validate_exports(lines, headers, export_format)


def check_export_archive(
    archive: DataFrame, export_format: ExportFormat = STANDARD_FORMAT
) -> CheckedExports:
    """Validate a table of ``file_name``, ``line_no`` and ``line_text`` without restoring files."""
    is_header = col("line_no") == 1
    # Finding files with no line 1 only needs the file name column, which is cheap to scan.
    headers = (
        archive.select("file_name")
        .distinct()
        .unionByName(archive.filter(is_header), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.max("line_text").alias("header"))
        .withColumns({"source": col("file_name"), "is_among_lines": lit(False)})
    )
    lines = archive.filter(~is_header).select(
        col("file_name").alias("source"), "line_text", lit(False).alias("may_be_header")
    )
    return validate_exports(lines, headers, export_format)


def restore_exports(
    archive: DataFrame, folder: str, lines_per_part: int | None = None
) -> str:
    """Write archived exports to a new folder as semicolon-delimited files and return the folder.

    Large exports are split into parts so that several tasks can write them in parallel.
    """
    if lines_per_part is None:
        lines_per_task = archive.count() // (
            4 * archive.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(
            max(lines_per_task, MIN_LINES_PER_PART), MAX_LINES_PER_PART
        )
    is_header = col("line_no") == 1
    lines = archive.withColumn("part", floor((col("line_no") - 1) / lines_per_part))
    header = coalesce("line_text", lit(""))
    # Readers strip one byte order mark (BOM), so add another if the header itself starts with one.
    header_with_extra_bom = when(
        header.startswith(_BYTE_ORDER_MARK), concat(lit(_BYTE_ORDER_MARK), header)
    )
    headers = (
        lines.select("file_name", "part")
        .distinct()
        .join(archive.filter(is_header), "file_name", "left")
        .withColumns(
            {"line_no": lit(None), "line_text": header_with_extra_bom.otherwise(header)}
        )
    )
    (
        lines.filter(~is_header)
        .unionByName(headers)
        .repartition("file_name", "part")
        .withColumn("export_part", concat_ws("-", "part", _hash_file_name("file_name")))
        .sortWithinPartitions("export_part", asc_nulls_first("line_no"))
        .select("export_part", "line_text")
        .write.partitionBy("export_part")
        .text(folder, lineSep="\r\n")
    )
    name_lookup_df = archive.select(col("file_name").alias("name")).distinct()
    name_lookup_df.write.parquet(f"{folder}/{_NAMES_TABLE}")
    return folder


def replay_exports(
    archive: DataFrame, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Restore archived exports to a new folder and stream their lines in several micro-batches."""
    spark = archive.sparkSession
    restore_exports(archive, folder)
    files_per_batch = math.ceil(files.count(spark, folder, "*/*.txt") / num_batches)
    return stream_export_lines(spark, folder, files_per_batch)
