"""Validate and parse the shops' semicolon-delimited exports.

Each file's header is parsed into column indices and joined to the file's lines. Lines can then be
validated independently, so a file of any size is processed with one task per input split.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode,
    row_number,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tillcast.functions.amounts import is_online, parse_amount
from tillcast.functions.expressions import typed_literal, with_pushdown_barrier
from tillcast.functions.fields import null_if_token, split_fields, unescape
from tillcast.functions.keys import clean_key
from tillcast.functions.times import parse_time
from tillcast.operators.cleaning import with_totals
from tillcast.operators.skew import salted_lookup_join
from tillcast.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_KEY_COL,
    PURCHASE_COLUMNS,
    TRANSACTION_ID_COL,
    PURCHASE_TIME_COL,
)
from tillcast.session import cached, materialize

REQUIRED_COLUMNS = tuple(
    sorted((CUSTOMER_KEY_COL, PURCHASE_TIME_COL, "is_online", *AMOUNT_COLUMNS))
)
RECEIPT_COLUMN = "transaction"
QUARANTINE_SCHEMA = "file_name string, line_text string, reason string"
EXTRA_FIELDS = "extra_fields"

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_LAYOUT = 256
# Maximum number of files listed in a query plan. Above it, scan all files for repeated headers.
MAX_NAMED_SOURCES = 10_000

_VALIDATION_COLUMNS = ("file_name", "line_text", "reason", "value", "header_of")


@dataclass(frozen=True)
class ExportFormat:
    """Options for parsing the fields of an export.

    ``date_format`` is a Spark datetime pattern for shops that do not write ISO dates.
    ``extra_columns`` are kept as strings, and are null for files that lack them.
    ``keep_all_columns`` also keeps any remaining columns in a map keyed by header name.
    """

    null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NULL", "NaN")
    date_format: str | None = None
    extra_columns: tuple[str, ...] = ()
    keep_all_columns: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names to look up in the header."""
        return (*REQUIRED_COLUMNS, RECEIPT_COLUMN, *self.extra_columns)


STANDARD_FORMAT = ExportFormat()


class ExportValidationError(ValueError):
    """Raised when a strict load finds a missing column or an invalid record."""


def _sources_with_repeated_headers(headers: DataFrame) -> list[str] | None:
    """Return the files that may repeat their header, or None if unknown or too many to list."""
    if "is_unique" not in headers.columns:
        return None
    candidates = headers.filter(~col("is_unique")).select("source")
    rows = candidates.coalesce(1).take(MAX_NAMED_SOURCES + 1)
    return [row.source for row in rows] if len(rows) <= MAX_NAMED_SOURCES else None


def _drop_header_lines(lines: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Drop one header line per file, keeping any repeats of it as records.

    If ``sources`` lists the files that may repeat their header, only those are read twice.
    """
    candidates = lines if sources is None else lines.filter(col("source").isin(sources))
    occurrence = row_number().over(Window.partitionBy("header_of").orderBy("file_name"))
    header_matches = candidates.filter(isnotnull("header_of")).withColumn(
        "occurrence", occurrence
    )
    repeated_headers = header_matches.filter(col("occurrence") > 1).drop("occurrence")
    return (
        lines.filter(isnull("header_of"))
        .unionByName(repeated_headers)
        .drop("header_of")
    )


@dataclass(frozen=True)
class CheckedExports:
    """Headers and validated lines for a set of exports, with methods for the derived tables.

    With ``keep_all_columns``, ``whole_lines`` holds the lines whose field count matches the header,
    as string maps keyed by header name. Reading them skips key, date and amount parsing.
    """

    headers: DataFrame
    lines: DataFrame
    whole_lines: DataFrame | None = None

    @contextmanager
    def parsed_once(self, *columns: str) -> Iterator["CheckedExports"]:
        """Cache the lines while several outputs are written.

        If ``columns`` is given, keep only those and the validation columns.
        """
        with cached(
            self.lines.select(*_VALIDATION_COLUMNS, *columns) if columns else self.lines
        ) as lines:
            yield replace(self, lines=lines)

    def good_records(self) -> DataFrame:
        """Return ``file_name`` and the typed fields of each valid record."""
        return self.lines.filter(isnull("reason")).drop(*_VALIDATION_COLUMNS[1:])

    def purchases(self) -> DataFrame:
        """Return the valid records with their totals."""
        return with_totals(self.good_records())

    def bad_records(self) -> DataFrame:
        """Return invalid records as ``file_name``, ``line_text``, ``reason`` and offending ``value``."""
        return _drop_header_lines(
            self.lines.filter(isnotnull("reason")).select(*_VALIDATION_COLUMNS)
        )

    def whole_records(self) -> DataFrame:
        """Return ``file_name`` and the ``fields`` map of each record with the expected field count.

        Includes records that fail other checks. Requires a format with ``keep_all_columns``.
        """
        if self.whole_lines is None:
            raise ValueError("Whole records need a format with keep_all_columns")
        return _drop_header_lines(
            self.whole_lines, _sources_with_repeated_headers(self.headers)
        ).drop("source")

    def header_names(self) -> DataFrame:
        """Return each export's distinct ``column_name`` values and their first 1-based ``position``."""
        names = self.headers.select(
            "file_name", posexplode("names").alias("at", "column_name")
        )
        return names.groupBy("file_name", "column_name").agg(
            (F.min("at") + 1).alias("position")
        )

    def only(self, selected_files: DataFrame) -> "CheckedExports":
        """Filter to the exports in ``selected_files``, which must have one row per ``file_name``."""
        flags = selected_files.select("file_name", lit(True).alias("is_chosen"))

        def filter_selected(lines: DataFrame) -> DataFrame:
            flagged = salted_lookup_join(
                lines, flags, "file_name", spread_by=spark_partition_id()
            )
            return flagged.filter("is_chosen").drop("is_chosen")

        headers = self.headers.join(flags, "file_name", "left_semi")
        whole_lines = (
            None if self.whole_lines is None else filter_selected(self.whole_lines)
        )
        return CheckedExports(headers, filter_selected(self.lines), whole_lines)

    def verdicts(self) -> DataFrame:
        """Report each export's missing columns, record counts and whether it passes a strict load."""
        line_counts = self.lines.groupBy("file_name").agg(
            count("*").alias("lines"), count("reason").alias("bad_lines")
        )
        header_summary = self.headers.groupBy("file_name").agg(
            F.max("missing_columns").alias("missing_columns"),
            count_if("is_among_lines").alias("header_lines"),
        )
        record_count, invalid_count = (
            coalesce(count_col, lit(0)) - col("header_lines")
            for count_col in ("lines", "bad_lines")
        )
        return header_summary.join(line_counts, "file_name", "left").select(
            "file_name",
            "missing_columns",
            record_count.alias("records"),
            invalid_count.alias("bad_records"),
            ((col("missing_columns") == "") & (invalid_count == 0)).alias("loadable"),
        )

    def require_loadable(self) -> None:
        """Raise ``ExportValidationError`` on a missing column or invalid record, naming the file."""
        if header := self.headers.filter(col("missing_columns") != "").first():
            missing = header.missing_columns
            detail = (
                "; no header could be read from it" if header.header is None else ""
            )
            raise ExportValidationError(
                f"{header.file_name} lacks the column(s) {missing}{detail}"
            )
        if record := self.bad_records().first():
            raise ExportValidationError(
                f"{record.file_name} has a {record.reason}: {record.value!r}"
            )


def _header_indices(names: Column) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if missing."""
    return transform(names, lambda name: array_position("names", name).cast("int") - 1)


def _parse_header_layouts(headers: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Add each header's ``names``, ``field_count``, ``missing_columns`` and indices (``places``).

    With ``keep_all_columns``, all other columns are indexed too, to avoid per-line header lookups.
    """
    fields = split_fields(nullif("header", lit("")))
    parsed_headers = headers.withColumn(
        "names", coalesce(transform(fields, unescape), array())
    )
    expected_names = typed_literal(export_format.columns, "array<string>")
    missing_names = array_except(
        typed_literal(REQUIRED_COLUMNS, "array<string>"), "names"
    )
    layouts = parsed_headers.select(
        *parsed_headers.columns,
        size("names").alias("field_count"),
        array_join(missing_names, ",").alias("missing_columns"),
        _header_indices(expected_names).alias("places"),
    )
    if not export_format.keep_all_columns:
        return layouts
    all_names = array_distinct("names")
    unlisted_names = array_except("names", expected_names)
    return layouts.withColumns(
        {
            "all_names": all_names,
            "all_places": _header_indices(all_names),
            "unlisted_names": unlisted_names,
            "unlisted_places": _header_indices(unlisted_names),
        }
    )


def _join_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Broadcast-join the layouts if they are small; otherwise salt the join for the largest files."""
    text_bytes = octet_length(concat_ws("", "source", "file_name", "header"))
    estimated_bytes = layouts.agg(F.sum(text_bytes + _BYTES_PER_LAYOUT)).first()[0] or 0
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return lines.join(broadcast(layouts), "source")
    return salted_lookup_join(lines, layouts, "source", spread_by=spark_partition_id())


def _raw_field(name: str) -> Column:
    """Return a field's raw text, or null if it is missing."""
    return col(f"`text of {name}`")


def _is_unparseable(name: str) -> Column:
    return _raw_field(name).isNotNull() & isnull(name)


def _first_validation_error() -> Column:
    """Return the ``reason`` and ``value`` of a line's first failed check, or null if all pass."""
    checks = [
        (col("missing_columns") != "", "missing_column", col("missing_columns")),
        (~col("has_shape"), "bad_shape", col("line_text")),
        (isnull(CUSTOMER_KEY_COL), "bad_key", _raw_field(CUSTOMER_KEY_COL)),
        (_is_unparseable(PURCHASE_TIME_COL), "bad_date", _raw_field(PURCHASE_TIME_COL)),
        *(
            (_is_unparseable(name), "bad_amount", _raw_field(name))
            for name in AMOUNT_COLUMNS
        ),
    ]
    return coalesce(
        *(
            when(failed, struct(lit(reason).alias("reason"), value.alias("value")))
            for failed, reason, value in checks
        )
    )


def _build_field_maps(export_format: ExportFormat) -> tuple[Column, Column]:
    """Build two maps keyed by header name: all fields, and those not listed in the format."""

    def get_field(index: Column) -> Column:
        return unescape(null_if_token(get("fields", index), export_format.null_tokens))

    def build_map(names: str, indices: str) -> Column:
        return when(
            col("has_shape"), map_from_arrays(names, transform(indices, get_field))
        )

    return build_map("all_names", "all_places"), build_map(
        "unlisted_names", "unlisted_places"
    )


def validate_exports(
    lines: DataFrame, headers: DataFrame, export_format: ExportFormat = STANDARD_FORMAT
) -> CheckedExports:
    """Validate each non-empty line against the header of its physical file (``source``).

    ``lines`` has ``source``, ``line_text`` and ``may_be_header``. ``headers`` has one row per
    ``source``, with ``file_name``, ``header`` and ``is_among_lines`` (whether the header also
    appears in ``lines``). An optional ``is_unique`` is true if no other line can match the header.
    """
    layouts = materialize(_parse_header_layouts(headers, export_format))
    line = col("line_text")
    with_layout = _join_layouts(lines.filter(line != ""), layouts)
    tokenized = with_layout.withColumn("fields", split_fields(line))
    field_count_matches = array_size("fields").eqNullSafe(col("field_count"))

    raw_fields = {
        f"text of {name}": null_if_token(
            get("fields", get("places", index)), export_format.null_tokens
        )
        for index, name in enumerate(export_format.columns)
    }
    parsed = tokenized.withColumns(raw_fields).withColumns(
        {
            "has_shape": field_count_matches,
            CUSTOMER_KEY_COL: clean_key(_raw_field(CUSTOMER_KEY_COL)),
            TRANSACTION_ID_COL: unescape(_raw_field(RECEIPT_COLUMN)),
            PURCHASE_TIME_COL: parse_time(
                _raw_field(PURCHASE_TIME_COL), export_format.date_format
            ),
            "is_online": is_online(_raw_field("is_online")),
            **{name: parse_amount(_raw_field(name)) for name in AMOUNT_COLUMNS},
        }
    )
    matches_header = col("may_be_header") & (line == col("header"))
    header_source = when(matches_header, col("source")).alias("header_of")
    all_fields, extra_fields = _build_field_maps(export_format)
    validated = parsed.withColumn(
        "problem", with_pushdown_barrier(_first_validation_error())
    ).select(
        "file_name",
        when(isnotnull("problem"), line).alias("line_text"),
        "problem.reason",
        "problem.value",
        header_source,
        *PURCHASE_COLUMNS,
        *(
            unescape(_raw_field(name)).alias(name)
            for name in export_format.extra_columns
        ),
        *([extra_fields.alias(EXTRA_FIELDS)] if export_format.keep_all_columns else ()),
    )
    if not export_format.keep_all_columns:
        return CheckedExports(layouts, validated)
    whole_lines = (
        with_layout.withColumn("fields", with_pushdown_barrier(split_fields(line)))
        .withColumn("has_shape", field_count_matches)
        .filter("has_shape")
        .select("source", "file_name", all_fields.alias("fields"), header_source)
    )
    return CheckedExports(layouts, validated, whole_lines)
