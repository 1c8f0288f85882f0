"""Vocabulary of the sales table: columns, dimensions, metrics and filter sets.

Every report in the library works on one flat sales table with the columns
below. Reports pick a *dimension* (a categorical column used as legend or row
label) and a *metric* (a numeric column that is summed). Filters are plain
Python values that turn into one boolean Spark ``Column``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Mapping, Sequence

# The nine categorical columns a user can filter on or use as legend, in table order.
DIMENSIONS: tuple[str, ...] = (
    "type",
    "category",
    "currency",
    "counterparty",
    "groupclient",
    "product_country",
    "country_group",
    "item_name",
    "product_name",
)

# The four numeric columns of a sale line.
MEASURES: tuple[str, ...] = ("amount_usd", "profit_usd", "margin_pct", "qty")

# The fourteen sales columns, date first, then dimensions and measures.
SALES_COLUMNS: tuple[str, ...] = ("date",) + DIMENSIONS + MEASURES

# Columns that describe the delivery of a row, not the sale.
LOAD_COLUMNS: tuple[str, ...] = ("source_file", "landed_at")

ALL_COLUMNS: tuple[str, ...] = SALES_COLUMNS + LOAD_COLUMNS

# Metric aliases shown in the dashboard and the column each one sums.
METRICS: dict[str, str] = {
    "revenue": "amount_usd",
    "profit": "profit_usd",
    "margin": "margin_pct",
    "qty": "qty",
}

# The KPI cards in display order, with the column behind each.
KPI_METRICS: tuple[tuple[str, str], ...] = tuple(METRICS.items())

DEFAULT_DIMENSION = "category"
DEFAULT_METRIC = "revenue"
OTHER = "Other"

INTERVALS: tuple[str, ...] = ("day", "week", "month")

DATE_MODES: tuple[str, ...] = ("all", "between", "before", "after", "relative")
RELATIVE_UNITS: tuple[str, ...] = ("day", "week", "month", "quarter", "year")


def metric_column(metric: str) -> str:
    """Resolve a metric alias (``revenue``) or a raw measure column (``amount_usd``)."""
    if metric in METRICS:
        return METRICS[metric]
    if metric in MEASURES:
        return metric
    raise ValueError(f"unknown metric {metric!r}; use one of {sorted(METRICS)} or {list(MEASURES)}")


def check_dimension(dimension: str) -> str:
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; use one of {list(DIMENSIONS)}")
    return dimension


def check_interval(interval: str) -> str:
    if interval not in INTERVALS:
        raise ValueError(f"unknown interval {interval!r}; use one of {list(INTERVALS)}")
    return interval


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class DateFilter:
    """One of the dashboard's date modes.

    ``between`` keeps start <= D <= end, ``before`` keeps D <= end, ``after``
    keeps D >= start and ``relative`` keeps D >= as_of minus ``value`` units,
    with no upper bound. ``all``, an unknown mode or a missing bound keeps every
    row, as the dashboard does.
    """

    mode: str = "all"
    start: dt.date | None = None
    end: dt.date | None = None
    value: int | None = None
    unit: str = "day"
    as_of: dt.date | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        object.__setattr__(self, "as_of", _as_date(self.as_of))
        if self.unit not in RELATIVE_UNITS:
            raise ValueError(f"unknown relative unit {self.unit!r}; use one of {list(RELATIVE_UNITS)}")

    @property
    def effective_mode(self) -> str:
        """The mode that actually applies once missing bounds are taken into account."""
        if self.mode == "between" and self.start is not None and self.end is not None:
            return "between"
        if self.mode == "before" and self.end is not None:
            return "before"
        if self.mode == "after" and self.start is not None:
            return "after"
        if self.mode == "relative" and self.value:
            return "relative"
        return "all"

    @property
    def is_active(self) -> bool:
        return self.effective_mode != "all"


@dataclass(frozen=True)
class Filters:
    """Dimension filters plus one date filter, the state shared by all reports.

    ``dimensions`` maps column names to lists of accepted values. A row passes
    when, for every column with a non-empty list, its value equals one of the
    listed values exactly. Columns with an empty list filter nothing.
    """

    dimensions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    date: DateFilter = field(default_factory=DateFilter)

    def __post_init__(self) -> None:
        for column in self.dimensions:
            check_dimension(column)
        object.__setattr__(
            self,
            "dimensions",
            {c: tuple(v) for c, v in self.dimensions.items() if v is not None},
        )

    def active_dimensions(self) -> dict[str, tuple[str, ...]]:
        return {c: tuple(v) for c, v in self.dimensions.items() if len(v) > 0}


NO_FILTERS = Filters()
