"""Exact top-k search using exhaustive term-at-a-time scoring.

Queries and corpus rows are sparse integer vectors with an ``id`` and (term, weight) ``entries``.
The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each
(block, shard) pair, or tile, is processed once: an inverted index is built for the shard, each
query accumulates its terms' weighted postings into a dense score array, and a partial sort selects
the local top k. Only those candidates are merged.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from tillcast.llm.batches import list_lengths, lengths_to_offsets, list_parent_indices
from tillcast.llm.frames import store

# Target number of entries per shard or block, about 16 MB in a task.
TILE_ENTRIES = 1 << 20


def quantize(
    vectors: DataFrame,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse rows in which term i has weight ``floor(scale * x[i])``.

    Zero weights are omitted. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Vectors may differ in length or be empty; missing components are treated as 0.
    """
    vector = col(vector_col).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    entries = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    return vectors.filter(isnotnull(id_col) & is_finite).select(
        col(id_col).alias("id"),
        F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries"),
    )


def _flatten_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row entry counts and the flattened terms and weights."""
    entries = table["entries"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    return list_lengths(entries), terms.to_numpy(), weights.to_numpy()


def _max_norm(lengths: np.ndarray, weights: np.ndarray) -> float:
    return math.sqrt(
        np.bincount(list_parent_indices(lengths), weights.astype(float) ** 2).max(
            initial=0
        )
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of the k highest scores, breaking ties by lowest index."""
    if k >= len(scores):
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )


def _search_tile(
    queries: pa.Table, shard: pa.Table, *, k: int, skip_own: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    lengths, terms, weights = _flatten_entries(shard)
    query_lengths, query_terms, query_weights = _flatten_entries(queries)
    if _max_norm(lengths, weights) * _max_norm(query_lengths, query_weights) >= 2.0**63:
        raise OverflowError(
            "Scores may not fit in 64 bits; quantize with a smaller scale"
        )

    term_order = np.argsort(terms, kind="stable")
    terms = terms[term_order]
    posting_rows = list_parent_indices(lengths)[term_order]
    posting_weights = weights[term_order]
    posting_starts = np.searchsorted(terms, query_terms, side="left")
    posting_ends = np.searchsorted(terms, query_terms, side="right")
    lookups = np.column_stack([posting_starts, posting_ends, query_weights])

    results = [np.empty((3, 0), np.int64)]
    offsets = lengths_to_offsets(query_lengths)
    for query_id, query_start, query_end in zip(
        query_ids, offsets[:-1], offsets[1:], strict=True
    ):
        scores = np.zeros(len(ids), np.int64)
        for start, end, weight in lookups[query_start:query_end].tolist():
            np.add.at(
                scores, posting_rows[start:end], posting_weights[start:end] * weight
            )
        candidates = (
            np.flatnonzero(ids != query_id) if skip_own else np.arange(len(ids))
        )
        top_idx = candidates[_top_k_indices(scores[candidates], k)]
        results.append(
            np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]])
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )


def _prepare_sparse_rows(df: DataFrame) -> DataFrame:
    def cast_entry(entry: Column) -> Column:
        return struct(
            *(entry[name].cast("bigint").alias(name) for name in ("term", "weight"))
        )

    valid_entries = F.filter(
        "entries", lambda entry: entry.term.isNotNull() & entry.weight.isNotNull()
    )
    entries = coalesce(transform(valid_entries, cast_entry), array())
    valid_df = df.filter(isnotnull("id"))
    return valid_df.select(col("id").cast("bigint"), entries.alias("entries"))


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``serial`` so that duplicates do not skew partitions."""
    return store(df.withColumn("serial", monotonically_increasing_id()))


def _count_partitions(df: DataFrame, tile_entries: int) -> int:
    (num_entries,) = df.agg(F.sum(size("entries") + 1)).first()
    return math.ceil((num_entries or 1) / tile_entries)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row to a partition and replicate it for every partition of the other input."""
    partition_id = pmod(F.hash("serial"), lit(num_partitions))
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    return df.select(
        "id",
        "entries",
        partition_id.alias(partition_col),
        replica_id.alias(replica_col),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = False,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return the top k corpus rows by inner product for each query.

    The output columns are ``query_id``, a one-based ``rank``, ``id`` and ``score``. Every corpus
    row is a candidate, even with a zero or negative score; ``skip_own`` excludes rows with the
    query's id. Ties are broken by ascending id. Rows with a null id are dropped, and null entries
    are treated as 0. Duplicate corpus rows are separate candidates. Identical queries are
    deduplicated, and different queries with the same id share one set of k results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _materialize_with_row_ids(_prepare_sparse_rows(queries).distinct())
    corpus = _materialize_with_row_ids(_prepare_sparse_rows(corpus))
    num_blocks = _count_partitions(queries, tile_entries)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _count_partitions(corpus, tile_entries), math.ceil(parallelism / num_blocks)
    )

    query_tiles = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    corpus_tiles = _partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    candidates_df = query_tiles.cogroup(corpus_tiles).applyInArrow(
        partial(_search_tile, k=k, skip_own=skip_own),
        "query_id bigint, id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
