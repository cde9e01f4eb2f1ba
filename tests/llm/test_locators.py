import pytest

from tests.support import assert_rows_equal, create_df, write_rows
from tillcast.llm import frames, locators
from tillcast.llm.locators import locator_columns, with_texts

SCHEMA = "doc_id bigint, body string"
# Row indices at the bitmask boundaries, including the sign bit.
REQUESTED_ROWS = (0, 1, 62, 63, 64, 127, 199)


def text_for_key(key: int) -> str | None:
    return f"text {key}" if key % 1000 else None


@pytest.fixture
def table(spark, tmp_path):
    for file_index, name in enumerate(["a", "b c", "[d]", "é%20+", "f"]):
        keys = range(1000 * file_index, 1000 * file_index + 200)
        write_rows(
            tmp_path / "in" / f"{name}.parquet",
            [(key, text_for_key(key)) for key in keys],
            SCHEMA,
        )
    return spark.read.parquet(str(tmp_path / "in")).select("doc_id", *locator_columns())


@pytest.mark.parametrize(
    ("masks_per_wave", "broadcast_rows"), [(100, 200), (2, 200), (100, 0)]
)
def test_only_requested_texts_are_materialized(
    spark, table, tmp_path, monkeypatch, masks_per_wave, broadcast_rows
):
    monkeypatch.setattr(locators, "MASKS_PER_WAVE", masks_per_wave)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    requested_df = table.filter(table.row.isin(*REQUESTED_ROWS))
    result_df = with_texts(
        frames.store(requested_df.union(requested_df)), "body", str(tmp_path / "out")
    )

    keys = [
        1000 * file_index + row_index
        for file_index in range(5)
        for row_index in REQUESTED_ROWS
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(key, text_for_key(key) or "") for key in keys] * 2,
    )
    batch_paths = [str(path) for path in (tmp_path / "out").glob("texts-*")]
    assert (len(batch_paths) > 1) == (masks_per_wave == 2)
    assert spark.read.parquet(*batch_paths).count() == len(keys)


def test_empty_or_unmatched_locators_return_no_rows(table, tmp_path):
    file = table.first().file
    for case_name, rows in {
        "none": [],
        "odd": [(file, 200), (file, None), (None, 0)],
    }.items():
        requested_df = create_df(rows, "file string, row bigint")
        assert (
            with_texts(requested_df, "body", str(tmp_path / case_name)).collect() == []
        )
