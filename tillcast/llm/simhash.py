"""Near-duplicate detection by SimHash, with a byte-position index and count filtering.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs
that reach the minimum count are verified by Hamming distance.

A single index over the whole corpus would have only 2,048 posting lists, so it is sharded by LSH
band. One 32-bit half of a near-duplicate pair holds at least half of its matching bytes, so each
combination of that many byte positions within a half forms a band. Matches at the remaining
positions are counted within each shard. Oversized shards are split into blocks that are compared
pairwise. Identical fingerprints are indexed once, and each task emits only enough edges to connect
its matches, rather than every pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tillcast.llm.batches import (
    to_utf8_bytes,
    list_lengths,
    list_parent_indices,
    concat_ranges,
    runs,
    slice_by_size,
    iter_text_slices,
)
from tillcast.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tillcast.llm.frames import join_narrow, apply_dedup_decisions, store, sanitize_text
from tillcast.sources.files import temporary_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 2048

_SEED = 42
_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_INDEX_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute each text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        utf8_texts = (
            text
            for row_slice in iter_text_slices(texts)
            for text in to_utf8_bytes(texts[row_slice])
        )
        packed = b"".join(_compute_simhash(text, shingle_words) for text in utf8_texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return arrow_udf(simhash, "bigint")(sanitize_text(text_col))


def _lsh_bands(max_distance: int) -> list[tuple[int, ...]]:
    """Return bands of byte positions; any pair within ``max_distance`` matches on at least one."""
    band_size = (_BYTES - max_distance + 1) // 2
    return [
        band
        for half in (range(4), range(4, 8))
        for band in combinations(half, band_size)
    ]


def _band_key(band_index: int, band: tuple[int, ...]) -> Column:
    """Build a shard key: the band index in the high 32 bits, the band's bytes in the low 32."""
    half = shiftrightunsigned("fingerprint", band[0] // 4 * 32)
    return half.bitwiseAND(sum(0xFF << position % 4 * 8 for position in band)) + (
        band_index << 32
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, block_size: int, folder: str
) -> DataFrame:
    """Bucket fingerprints so that every pair within ``max_distance`` shares a bucket.

    Each row holds a band index (``route``) and at most about two blocks of ``members``.
    """
    shard_keys = array(
        *(
            _band_key(*indexed_band)
            for indexed_band in enumerate(_lsh_bands(max_distance))
        )
    )
    sharded_df = fingerprints.select(
        "fingerprint", explode(shard_keys).alias("shard_key")
    )
    num_blocks = ceil(count("*") / block_size).alias("blocks")
    oversized_shards_df = store(
        sharded_df.groupBy("shard_key").agg(num_blocks).filter("blocks > 1"), folder
    )
    sharded_df = join_narrow(
        sharded_df, oversized_shards_df, "shard_key", col("fingerprint")
    )

    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    replicated_df = sharded_df.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    buckets = replicated_df.groupBy(
        "shard_key", least(block_id, "other"), greatest(block_id, "other")
    )
    buckets = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return buckets.select(shiftright("shard_key", 32).alias("route"), "members")


def _find_candidate_pairs(
    bucket_ids: np.ndarray, values: np.ndarray, min_matches: int
) -> Iterator[np.ndarray]:
    """Yield same-bucket row pairs that match in at least ``min_matches`` columns of ``values``."""
    num_rows, num_positions = values.shape
    keys = (
        (bucket_ids[:, None] * num_positions + np.arange(num_positions)) << 8 | values
    ).ravel()
    order = np.argsort(keys, kind="stable")
    postings = order // num_positions
    list_starts, list_sizes = runs(keys[order])
    # Pair each posting with the later entries in its posting list.
    tail_starts, tail_sizes = np.empty((2, len(keys)), np.int64)
    tail_starts[order] = np.arange(1, len(keys) + 1)
    tail_sizes[order] = (
        np.repeat(list_starts + list_sizes, list_sizes) - tail_starts[order]
    )
    tail_starts = tail_starts.reshape(values.shape)
    tail_sizes = tail_sizes.reshape(values.shape)

    pairs_per_row = tail_sizes.sum(axis=1)
    for probe_slice in slice_by_size(pairs_per_row, _PAIR_BATCH_SIZE):
        matched_rows = postings[
            concat_ranges(
                tail_starts[probe_slice].ravel(), tail_sizes[probe_slice].ravel()
            )
        ]
        pairs = (
            np.repeat(
                np.arange(probe_slice.start, probe_slice.stop),
                pairs_per_row[probe_slice],
            )
            * num_rows
            + matched_rows
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        yield np.stack(np.divmod(pairs[match_counts >= min_matches], num_rows))


def _generate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    bands = _lsh_bands(max_distance)
    non_band_positions = np.array(
        [sorted({*range(_BYTES)} - {*band}) for band in bands]
    )
    min_matches = _BYTES - max_distance - len(bands[0])
    for batch in batches:
        bucket_sizes = list_lengths(batch["members"])
        for row_slice in slice_by_size(bucket_sizes, _INDEX_BATCH_SIZE):
            members = batch["members"][row_slice].flatten().to_numpy()
            bucket_ids = list_parent_indices(bucket_sizes[row_slice])
            positions = non_band_positions[
                batch["route"][row_slice].to_numpy()[bucket_ids]
            ]
            for candidates in _find_candidate_pairs(
                bucket_ids, members[:, None] >> 8 * positions & 0xFF, min_matches
            ):
                left, right = members[candidates]
                is_near_duplicate = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield compute_star_edges(
                    left[is_near_duplicate], right[is_near_duplicate]
                )


def _find_representatives(
    distinct_df: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Map each fingerprint to its cluster's representative (``leader``), omitting singletons."""
    members_df = components.select(
        explode(array("node", "parent")).alias("fingerprint"),
        col("parent").alias("root"),
    )
    joined_df = distinct_df.join(members_df.distinct(), "fingerprint", "left")
    clustered_df = joined_df.filter("root IS NOT NULL OR rows > 1")
    clustered_df = store(
        clustered_df.withColumn("root", coalesce("root", "fingerprint")), folder
    )
    representatives_df = clustered_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    assignments_df = join_narrow(
        clustered_df, representatives_df, "root", col("fingerprint")
    )
    return store(assignments_df.select("fingerprint", "leader"))


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster documents by the Hamming distance between their fingerprints.

    Expects a materialized DataFrame of ``doc_id``, ``fingerprint`` and ``text_hash``. Adds
    ``component_id``, the smallest id reachable in steps of at most ``max_distance`` bits, and
    ``kept``, which flags each cluster's first document by id (nulls last), then by ``text_hash``.
    """
    if not 0 <= max_distance <= _BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {_BYTES - 2}")
    doc_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    with temporary_folder(df.sparkSession, "simhash") as folder:
        agg_exprs = F.min(doc_key).alias("first"), count("*").alias("rows")
        distinct_df = store(df.groupBy("fingerprint").agg(*agg_exprs), folder)
        buckets_df = _build_candidate_buckets(
            distinct_df, max_distance, block_size, folder
        )
        edges_df = buckets_df.mapInArrow(
            partial(_generate_edges, max_distance=max_distance), EDGES_SCHEMA
        )
        representatives_df = _find_representatives(
            distinct_df, connected_components(edges_df, folder), folder
        )
    representative = coalesce("leader", doc_key)
    return join_narrow(df, representatives_df, "fingerprint", col("doc_id")).select(
        *df.columns,
        representative["doc_id"].alias("component_id"),
        (doc_key == representative).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``text_hash``, ``component_id`` and ``kept`` per row.

    Null and empty texts have fingerprint 0 and are clustered like any other. Duplicate input rows
    each produce an output row. Rows with a null id can still connect other rows; a cluster of only
    such rows has a null ``component_id``.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
        xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )
    return cluster_fingerprints(store(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the smallest id (nulls last).

    Ties on id are broken by text hash.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    return apply_dedup_decisions(docs, groups, id_col, text_col)
