from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, settings_of
from tillcast.llm import sharding
from tillcast.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 40_000


def count_shard_moves(spark, old_layout, new_layout) -> Counter:
    assignments_df = spark.range(NUM_KEYS).select(
        *(shard_for_key(col("id"), layout) for layout in (old_layout, new_layout))
    )
    return Counter(map(tuple, assignments_df.collect()))


def assert_slots_are_contiguous(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_matches_weights_at_every_level(spark):
    weights = {0: 1, 1: 3, 2: 0, 5: 4, 9: 2}
    locations = [
        ("north", "a"),
        ("north", "a"),
        ("north", "b"),
        ("north", "b"),
        ("south", "a"),
    ]
    layout = [
        Shard(*location, *shard) for location, shard in zip(locations, weights.items())
    ]
    counts = count_shard_moves(spark, layout, layout[::-1])
    assert set(counts) == {(0, 0), (1, 1), (5, 5), (9, 9)}
    for shard_id, weight in weights.items():
        assert counts[shard_id, shard_id] / NUM_KEYS == pytest.approx(
            weight / 10, abs=0.01
        )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    counts = count_shard_moves(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    )
    moved_counts = {pair: count for pair, count in counts.items() if pair[0] != pair[1]}
    assert {new_shard for _, new_shard in moved_counts} == {16}
    assert sum(moved_counts.values()) / NUM_KEYS == pytest.approx(1 / 17, abs=0.005)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    layout = build_uniform_layout(24)
    for old_shard, new_shard in count_shard_moves(
        spark, layout, [layout[0]._replace(weight=3), *layout[1:]]
    ):
        target_subtree_size = 8 if old_shard >= 8 else 4 if old_shard >= 4 else 1
        assert new_shard == old_shard or new_shard < target_subtree_size


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS * 9), (None, "a"), (None, "b")]
    rows += [(3, "x" * 10**6), (8, "repeated"), (8, "repeated")]
    sharded_rows = assign_shards(
        create_documents_df(rows), build_uniform_layout(3)
    ).collect()
    assert_rows_equal([row[:2] for row in sharded_rows], rows)
    assert_slots_are_contiguous(sharded_rows)
    with settings_of(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            assign_shards(
                create_documents_df(rows[::-1]).coalesce(1), build_uniform_layout(3)
            ),
            sharded_rows,
        )
    assert (
        assign_shards(create_documents_df([]), build_uniform_layout(3)).collect() == []
    )


def test_overwrites_existing_output_columns_and_preserves_others():
    docs = with_conflicting_columns(create_documents_df([(1, "a")]), "Shard", "slot")
    sharded_df = assign_shards(
        docs.withColumn("tags", create_map("text", "text")), build_uniform_layout(1)
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert_rows_equal(sharded_df.select("shard", "slot"), [(0, 0)])


def test_hot_key_slots_are_assigned_across_tasks_without_python_udfs(spark):
    docs = spark.range(8000).select(col("id").alias("doc_id"), lit("one").alias("host"))
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(docs, build_uniform_layout(16), key_col="host")
        rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.shard for row in rows}) == 1
    assert_slots_are_contiguous(rows)
    assert max(Counter(row.task for row in rows).values()) < 2400
    assert "Python" not in get_physical_plan(sharded_df)


@pytest.mark.parametrize(
    ("hot_id", "texts"), [(7, 1), (None, NUM_KEYS)], ids=["copies", "no id"]
)
def test_hot_id_slots_are_assigned_across_tasks_without_changing_order(
    spark, monkeypatch, hot_id, texts
):
    doc_id = when(col("id") % 2 == 0, col("id")).otherwise(hot_id).alias("doc_id")
    text = (col("id") % texts).cast("string").alias("text")
    docs = spark.range(NUM_KEYS, numPartitions=8).select(
        doc_id, text, lit("mine").alias("position")
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(docs, build_uniform_layout(16))
        rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_slots_are_contiguous(rows)
    assert max(Counter(row.task for row in rows).values()) < NUM_KEYS / 4
    monkeypatch.setattr(sharding, "hot_keys", lambda *_: {})
    assert_rows_equal(
        assign_shards(docs, build_uniform_layout(16)), [row[:-1] for row in rows]
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(enumerate(EDGE_CASE_TEXTS * 3)), build_uniform_layout(2)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard("r", "k", 0, -1)], [Shard("r", "k", 0)] * 2]
)
def test_invalid_layout_raises(layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)
