"""Tests for loading export files from a directory. All valid and invalid records are synthetic."""

import gzip
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import HEADER, SHARED_CARD_ID, make_export_line
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    on_each_write,
    get_physical_plan,
    settings_of,
    inject_failure_at_call,
)
from tillcast.operators import exports as checking
from tillcast.operators.exports import ExportFormat, ExportValidationError
from tillcast.plans import loading
from tillcast.sources.batch_table import BatchTable
from tillcast.sources.exports import (
    check_export_archive,
    read_exports,
    restore_exports,
    stream_export_lines,
)
from tillcast.sources.tables import read_export_archive
from tillcast.streaming.exports import ExportLoader


@pytest.fixture
def inbox(tmp_path):
    directory = tmp_path / "in box"
    directory.mkdir()
    return directory


def write_export_file(directory, name, *lines):
    (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory / name)


def test_multipart_restore_matches_archive_validation(spark, odd_dir, tmp_path):
    archive_df = read_export_archive(spark, odd_dir)
    restored_dir = restore_exports(
        archive_df, str(tmp_path / "restored"), lines_per_part=5
    )
    with read_exports(spark, restored_dir).parsed_once() as restored:
        with check_export_archive(archive_df).parsed_once() as archived:
            assert_rows_equal(restored.verdicts(), archived.verdicts())
            assert_rows_equal(restored.bad_records(), archived.bad_records())
            assert_rows_equal(restored.good_records(), archived.good_records())


@pytest.mark.parametrize("broadcast_limit", [checking.MAX_BROADCAST_BYTES, 0])
def test_validates_large_file_across_partitions(
    spark, inbox, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(checking, "MAX_BROADCAST_BYTES", broadcast_limit)
    records = [make_export_line(receipt=i) for i in range(2000)]
    write_export_file(
        inbox,
        "large.csv",
        HEADER,
        HEADER,
        *records,
        HEADER,
        make_export_line(key="guest"),
    )
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert spark.read.text(str(inbox)).rdd.getNumPartitions() > 10
        assert_rows_equal(
            read_exports(spark, str(inbox)).verdicts(),
            [("large.csv", "", 2003, 3, False)],
        )


def test_handles_crlf_bom_and_gzip(spark, inbox):
    text = f"{HEADER}\r\n{make_export_line()}\r\n"
    (inbox / "windows 1+1.csv").write_bytes(text.encode("utf-8-sig"))
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(text.strip().encode()))
    assert_rows_equal(
        read_exports(spark, str(inbox)).verdicts(),
        [("windows 1+1.csv", "", 1, 0, True), ("packed.csv.gz", "", 1, 0, True)],
    )


def test_distinguishes_same_file_name_across_directories(spark, inbox):
    for shop, key in (("north", SHARED_CARD_ID), ("south 100%", "guest")):
        (inbox / shop).mkdir()
        write_export_file(inbox / shop, "march.csv", HEADER, make_export_line(key))
    validation_df = (
        read_exports(spark, str(inbox)).verdicts().select("file_name", "loadable")
    )
    assert_rows_equal(
        validation_df, [("north/march.csv", True), ("south 100%/march.csv", False)]
    )


def test_supports_custom_date_format_null_tokens_and_extra_columns(
    spark, inbox, tmp_path
):
    write_export_file(
        inbox,
        "shop.csv",
        f"till no.;{HEADER}",
        "7;" + make_export_line(time="28.03.2021", amount="-"),
    )
    export_format = ExportFormat(
        ("-",), "dd.MM.yyyy", extra_columns=("till no.", "note")
    )
    loaded_df = loading.load_new_files(
        spark, str(inbox), str(tmp_path / "out"), export_format
    )
    amounts = (Decimal(2), None, Decimal("3.5"), None, None, None)
    expected = (
        "shop.csv",
        SHARED_CARD_ID.hex,
        "t1",
        at("2021-03-28"),
        True,
        *amounts,
        "7",
        None,
    )
    assert_rows_equal(loaded_df, [expected])


@pytest.mark.parametrize(
    ("lines", "named"),
    [
        ([HEADER.replace("date_key", "day")], "lacks the column.* date_key"),
        (
            [HEADER, make_export_line(), make_export_line(key="not-a-uuid")],
            "bad_key: 'not-a-uuid'",
        ),
        ([HEADER, make_export_line(time="2021-13-45")], "bad_date: '2021-13-45'"),
        ([HEADER, make_export_line(amount="1,5")], "bad_amount: '1,5'"),
    ],
)
def test_strict_load_reports_error_and_writes_nothing(
    spark, inbox, tmp_path, lines, named
):
    write_export_file(inbox, "good.csv", HEADER, make_export_line())
    write_export_file(inbox, "flawed.csv", *lines)
    with pytest.raises(ExportValidationError, match=f"flawed.csv.*{named}"):
        loading.load_new_files(spark, str(inbox), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_reports_empty_and_hidden_files(spark, inbox, tmp_path, caplog):
    (inbox / ".old").mkdir()
    for name in ("a.csv", "_shop.csv", ".old/b.csv"):
        write_export_file(inbox, name, HEADER, make_export_line())
    for name in ("empty.csv", "_SUCCESS"):
        write_export_file(inbox, name)
    (inbox / "mark.csv").write_bytes("".encode("utf-8-sig"))

    skipped_files = ["_shop.csv", ".old/b.csv", "empty.csv", "mark.csv"]
    expected = [
        (name, ",".join(checking.REQUIRED_COLUMNS), 0, 0, False)
        for name in skipped_files
    ]
    assert_rows_equal(
        read_exports(spark, str(inbox)).verdicts(),
        [("a.csv", "", 1, 0, True), *expected],
    )
    with pytest.raises(ExportValidationError, match="no header could be read"):
        loading.load_new_files(spark, str(inbox), str(tmp_path / "out"), strict=True)
    caplog.clear()
    assert loading.load_new_files(spark, str(inbox), str(tmp_path / "out")).count() == 1
    assert all(f"{name} is not loaded" in caplog.text for name in skipped_files[:3])


def test_preserves_undeclared_columns(spark, inbox, tmp_path):
    write_export_file(
        inbox,
        "shop.csv",
        f"till;{HEADER};coupon;till",
        f'7;{make_export_line()};"a;b";8',
    )
    export_format = ExportFormat(keep_all_columns=True)
    loaded_df = loading.load_new_files(
        spark, str(inbox), str(tmp_path / "out"), export_format
    )
    assert loaded_df.first().extra_fields == {"till": "7", "coupon": "a;b"}

    exports = read_exports(spark, str(inbox), export_format)
    catalog_df = loading.catalog_columns(exports, str(tmp_path / "catalog")).drop(
        "file_name"
    )
    expected = [
        ("till", 1, True, 1, 1, 1, 1, "integer"),
        ("coupon", 10, True, 1, 1, 1, 3, "text"),
    ]
    assert_rows_equal(catalog_df.filter("is_extra"), expected)
    fields = spark.read.parquet(str(tmp_path / "catalog/records")).first().fields
    assert (len(fields), fields["core_revenue"]) == (10, "3.5")


@pytest.mark.parametrize(("last_line", "scans"), [(make_export_line(), 1), (HEADER, 2)])
def test_whole_records_splits_once_per_scan_without_parsing_values(
    spark, inbox, last_line, scans
):
    write_export_file(inbox, "shop.csv", HEADER, make_export_line(), last_line)
    exports = read_exports(spark, str(inbox), ExportFormat(keep_all_columns=True))
    plan = get_physical_plan(exports.whole_records())
    assert plan.count("split(") == plan.count("FileScan") == scans
    assert not any(expr in plan for expr in ("array_position(", "unhex(", "try_cast("))


@pytest.mark.parametrize("broadcast_limit", [checking.MAX_BROADCAST_BYTES, 0])
def test_whole_records_preserves_duplicates_and_nulls(
    spark, inbox, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(checking, "MAX_BROADCAST_BYTES", broadcast_limit)
    header = "a;;a;NA"
    quoted_line = '"x""y";"NULL";ignored;'
    write_export_file(
        inbox,
        "odd.csv",
        header,
        quoted_line,
        "",
        header,
        quoted_line,
        "too;few",
        'a";b;c;d',
    )
    write_export_file(inbox, "other.csv", "b", "1")
    write_export_file(inbox, "header only.csv", header)
    write_export_file(inbox, "empty header.csv", "", "1")
    write_export_file(inbox, "broken header.csv", '"a', '"a', "1")
    exports = read_exports(spark, str(inbox), ExportFormat(keep_all_columns=True))

    def collect_records(exports):
        records = exports.whole_records().collect()
        return [(name, sorted(fields.items())) for name, fields in records]

    duplicate = ("odd.csv", [("", None), ("NA", None), ("a", 'x"y')])
    second_header = ("odd.csv", [("", None), ("NA", None), ("a", "a")])
    other = ("other.csv", [("b", "1")])
    assert_rows_equal(
        collect_records(exports), [duplicate, duplicate, second_header, other]
    )
    assert_rows_equal(
        collect_records(exports.only(create_df([("other.csv",)], "file_name string"))),
        [other],
    )


def test_rescans_only_files_with_possible_duplicate_headers(spark, inbox, monkeypatch):
    write_export_file(inbox, "plain.csv", HEADER, make_export_line())
    write_export_file(
        inbox, "joined 100%+1.csv", HEADER, make_export_line(), HEADER, HEADER
    )
    write_export_file(inbox, "foreign.csv", "a;b", "contact_key;1", "a;b")
    exports = read_exports(spark, str(inbox), ExportFormat(keep_all_columns=True))
    expected = ["foreign.csv"] * 2 + ["joined 100%+1.csv"] * 3 + ["plain.csv"]

    def count_files_per_scan():
        with settings_of(spark, {"spark.sql.adaptive.enabled": "false"}):
            records_df = exports.whole_records()
            assert sorted(row.file_name for row in records_df.collect()) == expected
        leaves = records_df._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = (
            leaves.apply(index).metrics().get("numFiles")
            for index in range(leaves.size())
        )
        return [metric.get().value() for metric in metrics if metric.isDefined()]

    assert count_files_per_scan() == [3, 2]
    monkeypatch.setattr(checking, "MAX_NAMED_SOURCES", 1)
    assert count_files_per_scan() == [3, 3]


def test_whole_records_from_restored_files_match_archive(spark, odd_dir, tmp_path):
    archive_df = read_export_archive(spark, odd_dir)
    restored_dir = restore_exports(archive_df, str(tmp_path / "restored"))
    export_format = ExportFormat(keep_all_columns=True)
    sources = read_exports(spark, restored_dir, export_format), check_export_archive(
        archive_df, export_format
    )
    assert_rows_equal(
        *(
            source.whole_records().selectExpr("file_name", "to_json(fields)")
            for source in sources
        )
    )


def test_revalidating_file_overwrites_its_quarantine_entries(spark, inbox, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    for name in ("a.csv", "b.csv", "c.csv"):
        write_export_file(inbox, name, HEADER, make_export_line(key="guest"))
    loading.quarantine_bad_records(read_exports(spark, str(inbox)), quarantine_path)

    write_export_file(inbox, "a.csv", HEADER, make_export_line())
    write_export_file(inbox, "b.csv", HEADER, make_export_line(time="never"))
    quarantined_df = loading.quarantine_bad_records(
        read_exports(spark, f"{inbox}/[ab].csv"), quarantine_path
    )
    assert_rows_equal(
        quarantined_df.drop("line_text"), [("b.csv", "bad_date"), ("c.csv", "bad_key")]
    )
    assert all("/reason=bad_" in file for file in quarantined_df.inputFiles())


def test_loads_files_exactly_once_across_failures_and_reruns(
    spark, inbox, tmp_path, monkeypatch
):
    def load():
        return loading.load_new_files(spark, str(inbox), str(tmp_path / "out")).select(
            "file_name"
        )

    write_export_file(
        inbox, "a.csv", HEADER, make_export_line(), make_export_line(), "broken"
    )
    # Fail after the batch is committed to the main table but before the quarantine write.
    inject_failure_at_call(monkeypatch, BatchTable, "append", 2)
    with pytest.raises(StreamingQueryException):
        load()
    assert_rows_equal(load(), [("a.csv",)] * 2)

    old_mtime = at("2001-01-01").timestamp()
    os.utime(
        write_export_file(inbox, "b.csv", HEADER, make_export_line()),
        (old_mtime, old_mtime),
    )
    for _ in range(2):
        assert_rows_equal(load(), [("a.csv",), ("a.csv",), ("b.csv",)])
    quarantined_df = ExportLoader(spark, str(tmp_path / "out")).quarantine.read()
    assert_rows_equal(quarantined_df, [("a.csv", "broken", "bad_shape")])


def test_recovers_batch_committed_only_to_quarantine(spark, inbox, tmp_path):
    write_export_file(inbox, "a.csv", HEADER, make_export_line(), "broken")
    loader = ExportLoader(spark, str(tmp_path / "out"))
    quarantined_df = create_df(
        [("a.csv", "broken", "bad_shape")], checking.QUARANTINE_SCHEMA
    )
    loader.quarantine.append(quarantined_df, "stream-0")
    loader.run(stream_export_lines(spark, str(inbox)))
    assert_rows_equal(loader.summary().select("loaded", "quarantined"), [(1, 1)])


def test_write_that_populates_cache_scans_it_once(spark, inbox, tmp_path):
    write_export_file(inbox, "a.csv", HEADER, make_export_line(), HEADER, "broken")
    plans = []
    with on_each_write(plans.append):
        loading.load_new_files(spark, str(inbox), str(tmp_path / "out"))
    first_cached_plan = next(plan for plan in plans if "InMemoryTableScan" in plan)
    assert first_cached_plan.count("InMemoryTableScan") == 1


def test_loads_batches_with_nulls_duplicates_or_no_records(spark, inbox, tmp_path):
    null_date_line = make_export_line(time="NA", amount="")
    write_export_file(
        inbox,
        "odd.csv",
        HEADER,
        null_date_line,
        null_date_line,
        "",
        HEADER,
        make_export_line(key=""),
    )
    write_export_file(inbox, "header only.csv", HEADER)
    write_export_file(inbox, "blank.csv", "", "")
    loader = ExportLoader(spark, str(tmp_path / "out"))
    loader.run(stream_export_lines(spark, str(inbox), files_per_batch=1))
    assert_rows_equal(loader.summary(), [("odd.csv", 2, 2, 1, None, 0.0)])
    assert len(loader.table.finished()) == len(loader.quarantine.finished()) == 3
