"""Training examples aggregated into label counts per distinct feature vector.

Features are measured in whole days, so their cardinality is bounded by the date range regardless
of the number of customers. Models are trained on these counts, either as sample weights or
expanded into a bounded sample of individual examples. The counts are also used for evaluation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillcast.functions.amounts import sum_or_zero
from tillcast.operators.features import LABEL
from tillcast.session import materialize

WEIGHT = "weight"


def count_examples(
    examples_df: DataFrame, group_cols: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Count negative and positive examples, grouped by ``group_cols``."""
    return examples_df.groupBy(*group_cols).agg(
        count_if(col(label_col) == 0).alias("negatives"),
        count_if(col(label_col) == 1).alias("positives"),
    )


@dataclass(frozen=True)
class Tally:
    """An aggregated training set with one ``counts`` row per feature vector, plus totals."""

    counts: DataFrame
    features: tuple[str, ...]
    vectors: int
    negatives: int
    positives: int

    @classmethod
    def of_counts(cls, counts_df: DataFrame, features: Sequence[str]) -> "Tally":
        """Re-aggregate the output of ``count_examples`` by ``features``."""
        sum_exprs = [
            sum_or_zero(name).alias(name) for name in ("negatives", "positives")
        ]
        aggregated_df = materialize(counts_df.groupBy(*features).agg(*sum_exprs))
        return cls(
            aggregated_df,
            tuple(features),
            *aggregated_df.agg(count("*"), *sum_exprs).first()
        )

    @classmethod
    def of_examples(cls, examples_df: DataFrame, features: Sequence[str]) -> "Tally":
        """Aggregate a DataFrame with one labelled row per example."""
        return cls.of_counts(count_examples(examples_df, features), features)

    @property
    def examples(self) -> int:
        return self.negatives + self.positives

    def weighted(self) -> DataFrame:
        """Return one row per feature vector and observed ``label``, with its count as ``weight``."""
        label_weights = posexplode(array("negatives", "positives")).alias(LABEL, WEIGHT)
        return self.counts.select(*self.features, label_weights).filter(col(WEIGHT) > 0)

    def sample(self, max_rows: int, seed: int) -> DataFrame:
        """Expand the counts into at most ``max_rows`` individual examples, indexed by ``copy``.

        Sampling is stratified by feature vector and label. Each stratum's examples are spaced
        evenly over the unit interval from a seeded hash offset, and the lowest overall are kept.
        """
        weight = col(WEIGHT)
        fraction = min(1, max_rows / max(self.examples, 1))
        stratum_hash = xxhash64(lit(seed), *self.features, LABEL)
        offset = shiftrightunsigned(stratum_hash, 11) / 2.0**53
        # Explode at most one row beyond each stratum's quota to avoid generating every example.
        max_copy_index = least(weight - 1, floor(weight * fraction))
        candidates_df = self.weighted().withColumn(
            "copy", explode(sequence(lit(0), max_copy_index))
        )
        sampled_df = candidates_df.orderBy(
            (col("copy") + offset) / weight, stratum_hash
        ).limit(max_rows)
        return sampled_df.drop(WEIGHT)
