"""Configuration for the prediction pipeline."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

# The features and the label each have two variants, which can be selected independently.
# They are defined in ``tillcast.functions.gaps`` and ``tillcast.functions.labels``.
AS_CODED = "as_coded"
AS_DOCUMENTED = "as_documented"
VARIANTS = (AS_CODED, AS_DOCUMENTED)

# Sentinel values, in days, for a missing purchase gap and for a customer with no repurchase.
MISSING_GAP_SENTINEL = 99
NO_REPURCHASE_SENTINEL = 999


@dataclass(frozen=True)
class Settings:
    """Model training and validation settings.

    History ends and the label period starts at midnight on ``cutoff``. Customers are scored
    ``horizon_days`` later, with the label period included in their history. ``include_key`` adds
    the customer key as a feature; it is noise and is only useful for comparisons.

    To bound model size, a forest trains on at most ``max_training_rows`` examples, sampled by a
    seeded hash; validation and scoring cover every customer. ``max_bins`` limits the candidate
    split thresholds per feature; the default covers every gap length within a year.
    """

    cutoff: date = date(2021, 12, 27)
    horizon_days: int = 7
    feature_set: str = AS_CODED
    label_rule: str = AS_CODED
    include_key: bool = False
    holdout_ratio: float = 0.2
    folds: int = 3
    seed: int = 42
    missing_gap: int = MISSING_GAP_SENTINEL
    no_return: int = NO_REPURCHASE_SENTINEL
    max_training_rows: int = 100_000
    max_bins: int = 366

    def __post_init__(self) -> None:
        if not 0 < self.horizon_days < self.no_return:
            raise ValueError(
                f"horizon_days must lie between 1 and {self.no_return - 1}, not "
                f"{self.horizon_days}: {self.no_return} stands for a customer who never returns"
            )
        for variant in (self.feature_set, self.label_rule):
            if variant not in VARIANTS:
                raise ValueError(
                    f"Unknown variant {variant!r}; choose from {', '.join(VARIANTS)}"
                )
        if not 0 < self.holdout_ratio < 1:
            raise ValueError(
                f"holdout_ratio must lie between 0 and 1, not {self.holdout_ratio}"
            )
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.folds}"
            )
        if min(self.max_training_rows, self.max_bins) < 2:
            raise ValueError("max_training_rows and max_bins must be at least 2")

    @property
    def scoring_date(self) -> date:
        """The first day after the label period."""
        return self.cutoff + timedelta(days=self.horizon_days)

    def at(self, cutoff: date) -> "Settings":
        """Return a copy of these settings with the given cutoff."""
        return replace(self, cutoff=cutoff)


CODED_SETTINGS = Settings()
DOCUMENTED_SETTINGS = Settings(feature_set=AS_DOCUMENTED, label_rule=AS_DOCUMENTED)
