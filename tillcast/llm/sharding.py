"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score, derived from a hash of the key
and the child's name, with a rate equal to its weight. The child with the lowest score is selected.
Each child therefore receives keys in proportion to its weight, and changing that weight moves keys
only to or from that child, never between its siblings. Only built-in Spark expressions are used.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    get,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from tillcast.functions.expressions import typed_literal
from tillcast.llm.frames import (
    carried,
    rank_within_group,
    hash_to_uniform,
    restore_columns,
    prefix_columns,
)
from tillcast.operators.numbering import POSITION, number_rows
from tillcast.operators.skew import hot_keys

_LEVEL_TYPE = "array<array<struct<name: string, weight: double, node: int>>>"
# A single task can number this many rows, so hot key detection is skipped up to this size.
_SMALL_SHARD_ROWS = 20_000


class Shard(NamedTuple):
    """A shard's location in the tree and its relative weight. A weight of 0 drains it."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Return equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves keys only to that shard. Adding one to a partly filled
    region increases the region's weight, so its other shards also receive some of the moved keys.
    """
    racks = (shard_id // shards_per_rack for shard_id in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Validate the layout and return the nodes at each tree level, grouped by parent."""
    shard_ids = [shard.number for shard in layout]
    if len(set(shard_ids)) < len(shard_ids) or min(shard_ids, default=0) < 0:
        raise ValueError("Shard numbers must be distinct and not negative")
    if not all(0 <= shard.weight < math.inf for shard in layout):
        raise ValueError("Shard weights must be finite and not negative")
    active_shards = sorted(shard for shard in layout if shard.weight)
    if not active_shards:
        raise ValueError("At least one shard must have a positive weight")

    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights, children = Counter(), defaultdict(list)
        for shard in active_shards:
            weights[shard[:depth]] += shard.weight
        for index, (path, weight) in enumerate(weights.items()):
            node = path[-1] if depth == 3 else index
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "node": node}
            )
        levels.append([children[parent] for parent in parents])
        parents = list(weights)
    return levels


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other value."""

    def score_child(child: Column) -> Column:
        score = (
            -log(hash_to_uniform(lit(seed), child["name"], key.cast("string")))
            / child["weight"]
        )
        return struct(score.alias("wait"), child["node"].alias("node"))

    node = lit(0)
    for level in _build_tree_levels(layout):
        children = get(typed_literal(level, _LEVEL_TYPE), node)
        node = array_min(transform(children, score_child))["node"]
    return node


def _with_slots(
    sharded_df: DataFrame, shard_sizes: Mapping[int, int], tiebreaker: Column
) -> DataFrame:
    """Number each shard's rows as ``slot``, ordered by ``draw`` and then by ``tiebreaker``."""
    ids_df = sharded_df.select(xxhash64("draw").alias("id"))
    if sum(shard_sizes.values()) <= _SMALL_SHARD_ROWS or not hot_keys(ids_df, "id"):
        ranked_df = rank_within_group(
            sharded_df, "shard", shard_sizes, col("draw"), [tiebreaker]
        )
        return ranked_df.withColumnRenamed("rank", "slot")
    # Rows with the same id share a draw value, so a hot id would skew one ranking bucket.
    # Range partitioning gives the same order while splitting those rows across tasks.
    numbered_df = number_rows(
        sharded_df.withColumn("tie", tiebreaker), ["shard", "draw", "tie"]
    ).rows
    shard_starts = accumulate(
        (shard_sizes.get(shard_id, 0) for shard_id in range(max(shard_sizes))),
        initial=1,
    )
    shard_start = get(typed_literal(list(shard_starts), "array<bigint>"), col("shard"))
    return numbered_df.withColumn("slot", col(POSITION) - shard_start)


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    seed: int = 0,
    id_col: str = "doc_id",
    key_col: str | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    The shard key is the id, unless ``key_col`` is set to co-locate rows by another column. Slots
    are ordered by a hash of the id, so each shard is read in shuffled order. Rows with duplicate or
    null ids share a shard and get adjacent slots, with ties broken by a hash of their values.
    Shard assignment does not depend on the text, and row numbering stays distributed even when
    shards or ids are skewed.
    """
    shard = shard_for_key(col(key_col or id_col), layout, seed)
    sharded_df = prefix_columns(
        docs, shard=shard, draw=hash_to_uniform(lit(seed), col(id_col).cast("string"))
    )
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    # Spark cannot hash maps, so cast them to strings for tie-breaking.
    hashable_cols = (
        carried(name).cast("string") if "map<" in dtype else carried(name)
        for name, dtype in docs.dtypes
    )
    return restore_columns(
        _with_slots(sharded_df, shard_sizes, xxhash64(*hashable_cols)), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
