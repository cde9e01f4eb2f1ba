import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, settings_of
from tillcast.llm import frames
from tillcast.llm.mixing import mix_sources, poisson_quantiles, temperature_weights

SCHEMA = "doc_id bigint, text string, source string"


def create_corpus(**sources: tuple[int, int]):
    """Create a corpus from a ``(document count, document size)`` pair for each source."""
    rows = [
        ("x" * (size - 1), name)
        for name, (num_docs, size) in sources.items()
        for _ in range(num_docs)
    ]
    return create_df([(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)


def sizes_by_source(mixed_df) -> dict:
    return dict(mixed_df.groupBy("source").agg(F.sum(length("text") + 1)).collect())


@pytest.mark.parametrize("rate", [1e-6, 0.3, 1, 7.5, 60])
def test_poisson_quantiles_match_inverse_cdf(rate):
    pmf = (
        math.exp(-rate) * rate**count / math.factorial(count) for count in range(150)
    )
    cdf = list(accumulate(pmf))
    draws = np.random.default_rng(0).random(2000)
    assert poisson_quantiles(rate, draws).tolist() == [
        sum(p < u for p in cdf) for u in draws
    ]


def test_poisson_mean_and_variance_match_large_rate():
    counts = poisson_quantiles(1e7, (np.arange(10_000) + 0.5) / 10_000)
    assert (counts.mean(), counts.var()) == pytest.approx((1e7, 1e7), rel=1e-3)


def test_mix_matches_target_proportions_and_size():
    docs = create_corpus(web=(6000, 10), books=(1000, 30), spam=(1000, 10))
    mixed_df = mix_sources(docs, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    assert sizes_by_source(mixed_df) == pytest.approx(
        {"web": 50_000, "books": 150_000}, rel=0.05
    )
    uniform_counts_df = (
        mix_sources(docs, temperature_weights(0), size=lit(1)).groupBy("source").count()
    )
    assert [row["count"] for row in uniform_counts_df.collect()] == pytest.approx(
        [8000 / 3] * 3, rel=0.06
    )


def test_order_is_shuffled_and_depends_only_on_seed(spark, monkeypatch):
    docs = create_corpus(web=(900, 5), books=(100, 5))
    mixed_rows = mix_sources(docs, temperature_weights(0)).collect()
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert 70 < Counter(row.source for row in mixed_rows[:200])["books"] < 130
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)
    assert mix_sources(docs, temperature_weights(0), seed=1).collect() != mixed_rows
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with settings_of(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            mix_sources(docs.repartition(5), temperature_weights(0)).collect()
            == mixed_rows
        )


def test_upsampled_source_has_contiguous_copy_indices():
    mixed_rows = mix_sources(
        create_corpus(web=(4000, 5), note=(1, 5)), {"note": 1}
    ).collect()
    assert sorted(row.copy for row in mixed_rows) == list(range(len(mixed_rows)))
    assert len(mixed_rows) == pytest.approx(4001, rel=0.06)


def test_mix_sources_handles_edge_case_rows():
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "x" * 200_000, "")
    ] * 2
    docs = with_conflicting_columns(create_df(rows, SCHEMA), "Copy", "rate")
    mixed_df = mix_sources(docs, {None: 7, "": 2}, epochs=20, size=lit(1))
    assert_conflicting_columns_preserved(mixed_df)
    assert_rows_equal(mixed_df.select("doc_id", "text", "source").distinct(), set(rows))
    assert (
        mix_sources(docs, temperature_weights(1), with_draws=False).columns
        == docs.columns
    )
    assert mix_sources(docs, {"absent": 1}).collect() == []
    assert mix_sources(create_df([], SCHEMA), temperature_weights(0.5)).collect() == []
