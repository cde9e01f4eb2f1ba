import math
import random

import pytest
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tillcast.llm.search import quantize, top_k

SPARSE_SCHEMA = "id bigint, entries array<struct<term: bigint, weight: bigint>>"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(queries, corpus, k: int, skip_own: bool) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (
                -sum(
                    a * b
                    for query_term, a in query
                    for doc_term, b in entries
                    if query_term == doc_term
                ),
                doc_id,
            )
            for doc_id, entries in corpus
            if not (skip_own and doc_id == query_id)
        ]
        top_matches = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_matches
        ]
    return results


@pytest.mark.parametrize(
    ("k", "skip_own", "tile_entries"), [(5, True, 60), (400, False, 10**6)]
)
def test_top_k_matches_brute_force(k, skip_own, tile_entries):
    rng = random.Random(0)
    corpus = [
        (
            doc_id,
            [
                (rng.randrange(12) << 40, rng.randint(-2, 2))
                for _ in range(rng.randrange(5))
            ],
        )
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    queries = [*corpus[:40], (999, [(7, 1)])]
    corpus += [corpus[50]] * 30
    input_dfs = [create_df(rows, SPARSE_SCHEMA) for rows in (queries * 2, corpus)]
    input_dfs = [
        df.selectExpr("*", "0 AS shard", "0 AS block", "0 AS score") for df in input_dfs
    ]
    assert_rows_equal(
        top_k(*input_dfs, k, skip_own, tile_entries),
        brute_force_top_k(queries, corpus, k, skip_own),
    )


def test_invalid_vectors_are_excluded_and_short_vectors_are_zero_padded():
    rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 1.0]),
        (None, [1.0]),
        (5, None),
    ]
    rows += [(6, [1.0, None]), (7, [math.nan]), (8, [math.inf]), (9, [-math.inf, 0.0])]
    vectors_df = quantize(with_conflicting_columns(create_df(rows, VECTORS_SCHEMA)))
    result_df = top_k(vectors_df.filter("id = 1"), vectors_df, 5, skip_own=True)
    assert_rows_equal(result_df, [(1, 1, 2, 256 * 128), (1, 2, 3, 0), (1, 3, 4, -256)])


def test_top_k_handles_empty_inputs_and_nulls():
    nulls_df = create_df(
        [(1, None), (2, [None, (None, 1), (3, None), (3, 2)]), (None, [])],
        SPARSE_SCHEMA,
    )
    empty_df = create_df([], SPARSE_SCHEMA)
    assert (
        top_k(nulls_df, empty_df, 3).collect()
        == top_k(empty_df, nulls_df, 3).collect()
        == []
    )
    assert_rows_equal(top_k(nulls_df, nulls_df, 1), [(1, 1, 1, 0), (2, 1, 2, 4)])


def test_large_scores_are_exact_and_overflow_raises():
    large_weight_df = create_df([(1, [(0, 2**31 + 1)])], SPARSE_SCHEMA)
    assert top_k(large_weight_df, large_weight_df, 1).first().score == (2**31 + 1) ** 2
    with pytest.raises(PythonException, match="64 bits"):
        top_k(
            large_weight_df, create_df([(1, [(0, 2**33)])], SPARSE_SCHEMA), 1
        ).collect()
