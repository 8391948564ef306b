"""Reporting period expressions. Only labels formatted like ``2023 Q2`` are treated as quarters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.functions.recodes import map_values
from wardline.functions.values import to_column

_QUARTER_PATTERN = "[0-9]{4} Q[1-4]"


def quarter_index(label: Column | str) -> Column:
    """Convert a quarter label to a sequential index, or null if the label is not a valid quarter."""
    label = to_column(label)
    index = label.substr(1, 4).try_cast("int") * 4 + label.substr(7, 1).try_cast("int")
    return F.when(label.rlike(rf"\A{_QUARTER_PATTERN}\z"), index)


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a year and quarter as a label, returning null if either is null."""
    return F.concat(
        to_column(year).cast("string"), F.lit(" Q"), to_column(quarter).cast("string")
    )


def rolling_year(label: Column | str, last_quarter: str, years: int = 4) -> Column:
    """Map a quarter to its rolling year, or null if it is out of range.

    Labels run from ``Year 1`` (oldest) to ``Year <years>``, which ends at ``last_quarter``.
    """
    if not re.fullmatch(_QUARTER_PATTERN, last_quarter):
        raise InputError(f"{last_quarter!r} is not a quarter like '2023 Q2'")
    last_year = int(last_quarter[:4])
    all_quarters = [
        f"{year} Q{quarter}"
        for year in range(last_year - years, last_year + 1)
        for quarter in range(1, 5)
    ]
    window_quarters = all_quarters[: all_quarters.index(last_quarter) + 1][-4 * years :]
    return map_values(
        label,
        {
            quarter: f"Year {index // 4 + 1}"
            for index, quarter in enumerate(window_quarters)
        },
    )
