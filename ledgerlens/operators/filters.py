"""Row filters shared by every report: dimension multi-selects, date modes, search.

Each filter is built as one boolean ``Column`` so that Catalyst can combine
them, push the date and equality tests into the Parquet scan and keep the
whole predicate inside generated code.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import DateFilter, Filters, check_dimension

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER_UNIT = {"day": 1, "week": 7}


def dimension_predicate(dimensions: Mapping[str, Sequence[str]]) -> Column | None:
    """Any listed value within a column, AND across columns; empty lists filter nothing.

    Matching is exact: case, white space and Unicode count, and a null value
    never matches.
    """
    tests = []
    for column, values in dimensions.items():
        check_dimension(column)
        values = list(values)
        if values:
            tests.append(F.col(column).isin(values))
    if not tests:
        return None
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def relative_cutoff(n: int, unit: str = "day", as_of: dt.date | Column | None = None) -> Column:
    """``as_of`` minus ``n`` units: days and weeks by day count, longer units by month arithmetic."""
    base = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    if unit in _DAYS_PER_UNIT:
        return F.date_sub(base, int(n) * _DAYS_PER_UNIT[unit])
    if unit in _MONTHS_PER_UNIT:
        return F.add_months(base, -int(n) * _MONTHS_PER_UNIT[unit])
    raise ValueError(f"unknown relative unit {unit!r}")


def date_predicate(date_filter: DateFilter, column: str = "date") -> Column | None:
    """The date test of one dashboard date mode, or ``None`` when it keeps every row."""
    d = F.col(column)
    mode = date_filter.effective_mode
    if mode == "between":
        return d.between(F.lit(date_filter.start), F.lit(date_filter.end))
    if mode == "before":
        return d <= F.lit(date_filter.end)
    if mode == "after":
        return d >= F.lit(date_filter.start)
    if mode == "relative":
        return d >= relative_cutoff(date_filter.value, date_filter.unit, date_filter.as_of)
    return None


def filters_predicate(filters: Filters) -> Column | None:
    parts = [p for p in (dimension_predicate(filters.active_dimensions()), date_predicate(filters.date)) if p is not None]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0] & parts[1]


def apply_filters(df: DataFrame, filters: Filters | None) -> DataFrame:
    """Dimension filters AND the date filter, as one ``where``."""
    if filters is None:
        return df
    pred = filters_predicate(filters)
    return df if pred is None else df.where(pred)


def filter_dimensions(df: DataFrame, dimensions: Mapping[str, Sequence[str]]) -> DataFrame:
    pred = dimension_predicate(dimensions)
    return df if pred is None else df.where(pred)


def filter_date_between(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Both ends inclusive; ``start`` after ``end`` keeps nothing."""
    return df.where(date_predicate(DateFilter("between", start=start, end=end)))


def filter_date_before(df: DataFrame, end: dt.date) -> DataFrame:
    """Sold on or before ``end``."""
    return df.where(date_predicate(DateFilter("before", end=end)))


def filter_date_after(df: DataFrame, start: dt.date) -> DataFrame:
    """Sold on or after ``start``."""
    return df.where(date_predicate(DateFilter("after", start=start)))


def filter_date_relative(df: DataFrame, n: int, unit: str = "day", as_of: dt.date | None = None) -> DataFrame:
    """Sold on or after ``as_of`` minus ``n`` units, with no upper bound."""
    if int(n) <= 0:
        raise ValueError("n must be a positive integer")
    return df.where(F.col("date") >= relative_cutoff(n, unit, as_of))


def like_pattern(search: str) -> str:
    """A ``LIKE`` pattern for 'contains ``search``'.

    ``%`` and ``_`` typed by the user keep their wildcard meaning; every other
    character is literal. The backslash is Spark's escape character, so it is
    doubled to stay literal.
    """
    return "%" + search.replace("\\", "\\\\") + "%"


def search_predicate(column: Column | str, search: str | None) -> Column:
    """Non-null values containing ``search`` ignoring case (Unicode lower case)."""
    c = F.col(column) if isinstance(column, str) else column
    if not search:
        return c.isNotNull()
    return c.isNotNull() & F.lower(c).like(like_pattern(search.lower()))


def search_predicate_column(column: Column, search: Column) -> Column:
    """:func:`search_predicate` with the search text taken from a column.

    A null or empty search matches every non-null value.
    """
    escaped = F.replace(F.lower(search), F.lit("\\"), F.lit("\\\\"))
    pattern = F.concat(F.lit("%"), escaped, F.lit("%"))
    plain = search.isNull() | (search == F.lit(""))
    return column.isNotNull() & (plain | F.like(F.lower(column), pattern))


def filter_group(df: DataFrame, dimension: str, group: str | None) -> DataFrame:
    """Drill-down: rows whose ``dimension`` equals ``group``; no or empty group keeps all."""
    check_dimension(dimension)
    if group is None or group == "":
        return df
    return df.where(F.col(dimension) == F.lit(group))
