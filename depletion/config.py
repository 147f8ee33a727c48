"""Column names and business constants shared by every job.

The defaults describe the November 2024 chilled-dairy panel: a daily balance on
hand per SKU, a training cut-off after the 25th and three holidays at the end of
the month. Every job takes a ``PanelConfig`` so that another month, another key
or other windows need no code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelConfig:
    """Names and parameters of the inventory panel jobs."""

    # Series key of the panel; the model card speaks of store level, the
    # labelling code of the SKU alone.
    keys: tuple[str, ...] = ("itemsku",)
    sku_col: str = "itemsku"
    date_col: str = "daydate"
    boh_col: str = "DailyBOH"
    store_col: str = "storeid"
    extracted_col: str = "extracted_at"
    label_col: str = "days_to_oos"
    oos_col: str = "oos_date"
    holiday_col: str = "is_holiday"
    # Trailing row-count windows of the rolling balance features.
    windows: tuple[int, ...] = (3, 7)
    # Holidays of November 2024 used by the holiday flag.
    holidays: tuple[dt.date, ...] = (
        dt.date(2024, 11, 28),
        dt.date(2024, 11, 29),
        dt.date(2024, 11, 30),
    )
    # Last day of the training period; later days form the hold-out.
    cutoff: dt.date = dt.date(2024, 11, 25)
    # Drop SKUs whose balance was always zero from training (the documented
    # intent). False keeps them, which reproduces the historical training set.
    exclude_always_zero: bool = True

    @property
    def rolling_cols(self) -> list[str]:
        out = []
        for w in self.windows:
            out += [f"boh_mean_{w}", f"boh_std_{w}"]
        return out

    @property
    def derived_cols(self) -> list[str]:
        """Columns the preprocessing job appends to the clean panel, in order."""
        return [self.holiday_col, self.oos_col, self.label_col] + self.rolling_cols


@dataclass(frozen=True)
class ModelConfig:
    """Boosted-tree settings.

    The historical run used 500 trees at rate 0.05, 80% of features per tree
    and seed 42 with squared loss. ``trees`` may be lowered for quick runs.
    """

    trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    max_bins: int = 255
    min_instances_per_node: int = 20
    feature_fraction: str = "0.8"
    seed: int = 42
    folds: int = 5
    # Split on the SKU itself instead of on its dictionary code.
    native_sku: bool = False
    categorical: tuple[str, ...] = ("itemsku",)
    exclude: tuple[str, ...] = ("daydate", "oos_date", "days_to_oos")
    extra: dict = field(default_factory=dict)

    def hyperparams(self) -> dict[str, str]:
        """Settings as text, as recorded in the run record."""
        return {
            "objective": "regression",
            "loss": "squared",
            "n_estimators": str(self.trees),
            "learning_rate": str(self.learning_rate),
            "max_depth": str(self.max_depth),
            "max_bins": str(self.max_bins),
            "min_instances_per_node": str(self.min_instances_per_node),
            "colsample": self.feature_fraction,
            "random_state": str(self.seed),
            "metric": "mae",
        }


DEFAULT = PanelConfig()
