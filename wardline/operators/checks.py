"""Control totals: compute table-level aggregates and reconcile them against expected values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.errors import CheckFailed


def totals(df: DataFrame, aggregates: Mapping[str, Column]) -> dict[str, Any]:
    """Compute named aggregates over the whole table in one job."""
    return dict(zip(aggregates, df.agg(*aggregates.values()).first()))


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> dict[str, int]:
    """Count the rows matching each named condition."""
    return totals(
        df, {name: F.count_if(condition) for name, condition in conditions.items()}
    )


def join_audit(df: DataFrame, marker_cols: Sequence[str]) -> dict[str, dict[str, int]]:
    """Count matched and unmatched rows for each match indicator column added by a lookup join."""
    aggregates = {
        marker: F.struct(
            F.count_if(marker).alias("matched"),
            F.count_if(~F.col(marker)).alias("unmatched"),
        )
        for marker in marker_cols
    }
    return {
        marker: counts.asDict() for marker, counts in totals(df, aggregates).items()
    }


def reconcile_counts(actual: Mapping[str, int], expected: Mapping[str, int]) -> None:
    """Raise ``CheckFailed`` if any expected count differs from the actual count."""
    mismatches = [
        f"{name}: {actual[name]} instead of {count}"
        for name, count in expected.items()
        if actual[name] != count
    ]
    if mismatches:
        raise CheckFailed("row counts disagree; " + "; ".join(mismatches))
