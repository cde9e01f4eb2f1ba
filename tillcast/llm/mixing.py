"""Weighted source mixing by Poisson resampling.

A source of size s with target share w in a mixture of size S is sampled at rate w * S / s. Each
document's hash determines its number of copies, a Poisson count with that mean. Sampling does not
depend on partitioning or timing, so retried tasks produce the same output.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    pandas_udf,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tillcast.functions.expressions import typed_literal
from tillcast.llm.frames import (
    join_narrow,
    get_shuffle_partitions,
    store,
    hash_to_uniform,
    restore_columns,
    prefix_columns,
)

Weights = Mapping[str | None, float] | Callable[[Column], Column]

# A document's copies are generated in chunks, which are spread across tasks at high sampling rates.
_COPIES_PER_CHUNK = 256


def temperature_weights(exponent: float) -> Callable[[Column], Column]:
    """Return a ``size ** exponent`` weight function: 1 keeps source proportions, 0 makes them uniform."""
    return lambda size: F.pow(size, exponent)


def poisson_quantiles(rate: float, draws: np.ndarray) -> np.ndarray:
    """Return the smallest count whose Poisson CDF is at least each draw (the inverse CDF)."""
    # The probability mass outside this range is far below the precision of a draw.
    half_width = 10 * np.sqrt(rate) + 20
    counts = np.arange(max(0, int(rate - half_width)), int(rate + half_width))
    log_mass = np.concatenate([[0], np.cumsum(np.log(rate) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], draws)]


def _poisson_counts(rates: pd.Series, draws: pd.Series) -> pd.Series:
    counts = np.zeros(len(draws), np.int64)
    for rate, indices in draws.groupby(rates).indices.items():
        counts[indices] = poisson_quantiles(rate, draws.to_numpy()[indices])
    return pd.Series(counts)


def _source_weight(weights: Weights) -> Column:
    if callable(weights):
        return weights(col("size")).cast("double")
    if not all(0 <= weight < np.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    named_weights = {
        source: weight for source, weight in weights.items() if source is not None
    }
    weight_lookup = try_element_at(
        typed_literal(named_weights, "map<string,double>"), col("source")
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(weight_lookup)


def _with_sampling_rates(
    rows: DataFrame, weights: Weights, epochs: float
) -> tuple[DataFrame, float]:
    """Add each source's sampling ``rate``; return the rows with a positive rate and the maximum rate."""
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    source_sizes = store(
        source_sizes.where("size > 0").withColumn("weight", _source_weight(weights))
    )
    positive_weight = when(col("weight") > 0, col("weight"))
    total_size, total_weight, max_weight_per_size = source_sizes.agg(
        F.sum("size"), F.sum(positive_weight), F.max(positive_weight / col("size"))
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0

    # Use a fixed-width, null-safe join key so a null source matches like any other.
    join_key = md5(to_json(struct("source")))
    rates = source_sizes.select(
        join_key.alias("key"), (positive_weight / col("size") * scale).alias("rate")
    )
    rows_with_rates = join_narrow(
        rows.withColumn("key", join_key), rates, "key", col("identity")
    )
    return rows_with_rates.where("rate > 0"), (max_weight_per_size or 0.0) * scale


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    with_draws: bool = True,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Resample documents to the target source weights and shuffle across and within partitions.

    ``weights`` is a mapping of sources to relative weights, or a function of source size such as
    the one returned by ``temperature_weights``. Proportions are measured by ``size``, which defaults
    to the text's UTF-8 byte length plus 1 so that null and empty texts are included. The expected
    output size is ``epochs`` times the input size. Sources without a positive weight or size are
    excluded, and the weight of a source with no rows is redistributed to the others. Null is treated
    as a separate source, under the key ``None``.

    ``with_draws`` adds the source's sampling ``rate``, the zero-based ``copy`` index and the
    ``shuffle_key`` that orders the output. Sampling is seeded by each row's id (which may be null)
    and text, so duplicate rows get identical draws.
    """
    if epochs <= 0:
        raise ValueError("epochs must be positive")
    if size is None:
        size = coalesce(octet_length(text_col), lit(0)) + 1
    rows = prefix_columns(
        docs,
        source=col(source_col).cast("string"),
        size=size,
        identity=xxhash64(lit(seed), id_col, text_col),
    )
    rows_with_rates, max_rate = _with_sampling_rates(rows, weights, epochs)
    num_copies = pandas_udf(_poisson_counts, "bigint")(
        "rate", hash_to_uniform("identity")
    )
    sampled = rows_with_rates.withColumn("last", num_copies - 1)

    num_partitions = get_shuffle_partitions(docs.sparkSession)
    chunk_start = col("first")
    last_copy = col("last")
    chunk_offsets = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_CHUNK))
    )
    chunks = sampled.withColumn("first", explode(chunk_offsets))
    if max_rate > _COPIES_PER_CHUNK:
        chunks = chunks.repartition(num_partitions, "identity", "first")
    copy_indices = sequence(
        chunk_start, least(last_copy, chunk_start + _COPIES_PER_CHUNK - 1)
    )
    copies = chunks.withColumn("copy", explode(copy_indices))
    copies = copies.withColumn("shuffle_key", hash_to_uniform("identity", "copy"))

    # The key is uniform, so it can be range-partitioned without the sampling pass of a global sort.
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    shuffled = copies.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    return (
        restore_columns(shuffled, "rate", "copy", "shuffle_key")
        if with_draws
        else restore_columns(shuffled)
    )
