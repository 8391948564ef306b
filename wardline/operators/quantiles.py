"""Exact quantiles computed from value counts, so no task has to hold a group's raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.values import to_column
from wardline.operators.ordering import cumulative_frame


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``running`` and ``total`` to the value counts of a low-cardinality column, such as a date.

    For high-cardinality columns, use ``ordering.running_total``, which adds the same two columns.
    """
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "running": F.sum(weight).over(cumulative_frame(window.orderBy(value))),
            "total": F.sum(weight).over(window),
        }
    )


def quantile(value: Column | str, weight: str, probability: float) -> Column:
    """Aggregate cumulative counts into a quantile, interpolating linearly between adjacent values."""
    value = to_column(value).cast("double")
    position = (F.col("total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (F.col("running") - F.col(weight) <= index)
                & (index < F.col("running")),
                value,
            )
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return lower * (1 - fraction) + upper * fraction
