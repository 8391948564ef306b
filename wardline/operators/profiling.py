"""Data profiling: column completeness, cardinality, value distributions and date statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import is_missing_marker_sql, or_default
from wardline.operators.columns import text_array
from wardline.operators.ordering import number_rows
from wardline.operators.quantiles import with_cumulative_counts, quantile

QUARTILES = {"q1_day": 0.25, "median_day": 0.5, "q3_day": 0.75}


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each string column's non-null cells (``value``, ``is_marker``) and count ``total_rows`` in one pass.

    Grouping by column position keeps the query plan small for wide tables. An extra non-null sentinel
    cell provides the row count. Every column gets an output row, with null aggregates if it is entirely null.
    """
    rows = df.selectExpr(f"array({', '.join(columns)}, '') AS cells")
    cells = rows.selectExpr("posexplode_outer(cells) AS (place, value)")
    cells = cells.filter(F.col("value").isNotNull()).withColumn(
        "is_marker", F.expr(is_missing_marker_sql("value"))
    )
    stats = cells.groupBy("place").agg(
        F.struct(*aggregates, F.count("*").alias("cells")).alias("tally")
    )
    stats_map = stats.agg(
        F.map_from_entries(F.collect_list(F.struct("place", "tally"))).alias("tallies")
    )
    with_names = stats_map.select(
        "tallies", F.posexplode(text_array(columns)).alias("place", "column_name")
    )
    total_rows = or_default(F.col("tallies")[len(columns)].cells, 0).alias("total_rows")
    per_column = with_names.select(
        "place",
        "column_name",
        F.col("tallies")[F.col("place")].alias("tally"),
        total_rows,
    )
    return per_column.select("place", "column_name", "tally.*", "total_rows").drop(
        "cells"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null, null and missing-value marker counts and the maximum length of each string column.

    Missing-value markers count as null.
    """
    is_marker = F.col("is_marker")
    profile = _aggregate_per_column(
        df,
        columns,
        F.count_if(~is_marker).alias("filled"),
        F.count_if(is_marker).alias("markers"),
        F.max(F.when(~is_marker, F.length("value"))).alias("max_length"),
    )
    return profile.select(
        "column_name",
        (F.col("place") + 1).alias("column_no"),
        "total_rows",
        or_default("filled", 0).alias("non_null_count"),
        (F.col("total_rows") - or_default("filled", 0)).alias("null_count"),
        or_default("markers", 0).alias("marker_count"),
        "max_length",
    )


def estimate_cardinalities(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.02
) -> DataFrame:
    """Compute exact non-null and approximate distinct counts per string column, excluding missing-value markers."""
    cleaned_value = F.when(~F.col("is_marker"), F.col("value"))
    estimates = _aggregate_per_column(
        df,
        columns,
        F.count(cleaned_value).alias("non_null_count"),
        F.approx_count_distinct(cleaned_value, relative_error).alias("approx_distinct"),
    )
    return estimates.drop("place", "total_rows").fillna(0)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``record_count`` per ``field_name`` and ``field_value`` for all columns at once, including nulls."""
    unpivoted = df.unpivot(list(by), list(columns), "field_name", "field_value")
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("record_count"))


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each value's count, fraction of all rows and rank within its column by descending frequency."""
    order_by = [F.desc("record_count"), F.asc_nulls_last("field_value")]
    ranked = number_rows(
        value_counts(df, columns), ["field_name"], order_by, "value_rank"
    )
    total_rows = ranked.agg(F.sum("record_count") / len(columns)).scalar()
    return ranked.select(
        "field_name",
        "field_value",
        "record_count",
        (F.col("record_count") / total_rows).alias("fraction"),
        F.col("value_rank").cast("int"),
    )


def describe_dates(
    df: DataFrame, date_col: Column, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute a date column's count, min and max, plus its mean and exact quartiles in days since the Unix epoch."""
    row_count = F.sum(weight) if weight else F.count("*")
    date_counts = df.groupBy(*by, date_col.alias("date")).agg(
        row_count.alias("all_rows")
    )
    date_counts = date_counts.withColumn(
        "dated", F.when(F.col("date").isNull(), 0).otherwise(F.col("all_rows"))
    )
    epoch_day = F.unix_date("date")
    return (
        with_cumulative_counts(date_counts, by, "date", "dated")
        .groupBy(*by)
        .agg(
            or_default(F.sum("all_rows"), 0).alias("total_rows"),
            or_default(F.sum("dated"), 0).alias("date_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.try_divide(F.sum(epoch_day * F.col("dated")), F.sum("dated")).alias(
                "mean_day"
            ),
            *[
                quantile(epoch_day, "dated", probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
    )
