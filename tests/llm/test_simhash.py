import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, settings_of
from tillcast.llm import frames, simhash
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import drop_near_duplicates, fingerprint, cluster_fingerprints


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


def create_fingerprints_df(fingerprints: dict[int, int]):
    rows = [(doc_id, to_signed_int64(bits), 0) for doc_id, bits in fingerprints.items()]
    return create_df(rows, "doc_id bigint, fingerprint bigint, text_hash bigint")


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        random_text(random.Random(0), 500),
        "la " * 70_000 + "end",
    ]
    result_df = create_documents_df(enumerate(texts)).select(
        "doc_id", fingerprint("text")
    )
    assert_rows_equal(
        result_df,
        enumerate(to_signed_int64(reference_fingerprint(text)) for text in texts),
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 2048), (3, 4), (0, 2048), (6, 50)]
)
def test_clusters_match_brute_force(distance, block_size):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    while len(values) < 700:
        bits_to_flip = rng.sample(
            range(64), rng.choice([0, 1, distance, distance, distance + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = dict(zip(rng.sample(range(-900, 900), len(values)), values))
    clustered_df = cluster_fingerprints(
        create_fingerprints_df(fingerprints), distance, block_size
    )
    expected = reference_components(fingerprints, distance)
    assert_rows_equal(clustered_df.select("doc_id", "component_id"), expected.items())


def test_skewed_shard_is_split_into_bounded_buckets(tmp_path):
    skewed_df = create_fingerprints_df({doc_id: doc_id << 40 for doc_id in range(3000)})
    buckets_df = simhash._build_candidate_buckets(
        skewed_df, max_distance=3, block_size=200, folder=str(tmp_path)
    )
    assert buckets_df.agg(F.max(size("members"))).first()[0] < 500


def test_clusters_match_brute_force_with_broadcast_disabled(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    duplicates = [2**64 - 1] * 200
    chain = [(1 << 3 * step) - 1 for step in range(15)]
    fingerprints = dict(
        enumerate([*duplicates, *chain, *(rng.getrandbits(64) for _ in range(50))])
    )
    clustered_df = cluster_fingerprints(create_fingerprints_df(fingerprints))
    assert_rows_equal(
        clustered_df.select("doc_id", "component_id"),
        reference_components(fingerprints, 3).items(),
    )


def test_connected_components_handles_chain_and_star_graphs_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    chain = random.Random(0).sample(range(-1000, 1000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(2000, 2500)),
        (5000, 5000),
    ]
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            create_df(edges * 2, "a bigint, b bigint"), str(tmp_path)
        )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster():
    rng = random.Random(1)
    base_text, unique_text, null_id_text, duplicate_text = (
        random_text(rng, 3000) for _ in range(4)
    )
    rows = [
        (9, base_text),
        (4, f"{base_text} more"),
        (None, base_text.upper()),
        (9, unique_text),
    ]
    rows += [(2, None), (3, " "), (None, null_id_text), (None, null_id_text)]
    rows += [(7, duplicate_text), (7, duplicate_text), (7, duplicate_text.upper())]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(rows), "component_id")
    )
    assert_conflicting_columns_preserved(deduped_df)
    expected = [
        (4, f"{base_text} more"),
        (9, unique_text),
        (2, None),
        (None, null_id_text),
        (7, duplicate_text),
    ]
    assert_rows_equal(deduped_df.select("doc_id", lower("text")), expected)
    assert drop_near_duplicates(create_documents_df([])).collect() == []
