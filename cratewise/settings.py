"""Job settings and the audit metadata added to stored rows."""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from datetime import datetime, timezone

from cratewise.errors import ConfigurationError


def _setting_field(default: float, description: str, minimum: float = 1):
    return field(default=default, metadata={"meaning": description, "minimum": minimum})


@dataclass(frozen=True)
class Settings:
    """Tunable job parameters. Each is exposed as a command-line option of the same name."""

    start_year: int = _setting_field(2018, "first year taken from the source")
    rows_per_period: int = _setting_field(
        1500, "rows in one page of the source and in one month of the balanced extract"
    )
    request_timeout: int = _setting_field(
        45, "seconds to wait for one reply of the source"
    )

    top_suppliers: int = _setting_field(
        20, "suppliers that get series of their own; the rest share OTHER"
    )
    test_months: int = _setting_field(
        4, "latest observed months held out for testing", minimum=0
    )
    max_missing_share: float = _setting_field(
        0.4, "largest share of nulls in a model input", minimum=0
    )
    max_category_cardinality: int = _setting_field(
        40, "most distinct values in a categorical model input"
    )

    random_state: int = _setting_field(42, "seed of every random choice", minimum=0)
    estimators: int = _setting_field(120, "trees in the forest")
    max_depth: int = _setting_field(9, "depth limit of a tree")
    min_leaf_rows: int = _setting_field(3, "fewest rows in a leaf")
    max_bins: int = _setting_field(
        128, "quantiles of each numeric input that are tried as thresholds", minimum=2
    )
    permutation_repeats: int = _setting_field(
        8, "shuffles per feature for permutation importance"
    )

    cluster_count: int = _setting_field(4, "supplier segments")
    cluster_top_item_types: int = _setting_field(
        6, "item types whose sales shares describe a supplier", minimum=0
    )
    cluster_starts: int = _setting_field(
        10, "k-means starts, of which the best is kept"
    )
    cluster_max_iterations: int = _setting_field(
        300, "iteration limit of one k-means start"
    )

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            minimum = setting.metadata["minimum"]
            if value < minimum:
                raise ConfigurationError(
                    f"{setting.name} must be at least {minimum}, not {value}"
                )


DEFAULTS = Settings()


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Audit:
    """Audit metadata shared by all rows of a load: the record source and the UTC load timestamp."""

    record_source: str = "sales_feed"
    load_dttm: datetime = field(default_factory=_utc_now)

    def __post_init__(self) -> None:
        if self.load_dttm.utcoffset():
            raise ConfigurationError(f"load_dttm must be in UTC, not {self.load_dttm}")
