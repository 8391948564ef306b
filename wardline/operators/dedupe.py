"""Deduplication and duplicate metrics.

These operators use aggregations, so rows are combined map-side and a key with millions of duplicates
shuffles at most one row per task. For narrow, mostly unique rows, partial aggregation would hold a
task's whole input in memory for no benefit; pass such tables through ``repartition_by_row_count`` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import or_default

ROWS_PER_TASK = 500_000


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key in ``order_by`` order. Null keys are grouped together.

    ``aggregates`` are additional aggregations over all rows of each key. Supports streaming DataFrames.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    grouped = df.groupBy(*keys).agg(
        last_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(*keys, "_last.*", *aggregates)


def drop_full_duplicates(
    df: DataFrame, row_hash: Column, keep: Sequence[Column | str]
) -> DataFrame:
    """Return the ``keep`` columns once per distinct row. Only those columns and ``row_hash`` are shuffled."""
    return df.select(row_hash.alias("_digest"), *keep).distinct().drop("_digest")


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Repartition by key, targeting ``ROWS_PER_TASK`` rows per partition. Runs a count job unless ``rows`` is given.

    Aggregations whose grouping includes the keys then need no further shuffle, and their per-task memory
    does not grow with the table. Spark sizes partitions by compressed bytes, which packs in too many narrow rows.
    """
    rows = df.count() if rows is None else rows
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, *keys)


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def duplicate_metrics(
    rows: Column, distinct_rows: Column, keys: Column, conflicting_keys: Column
) -> dict[str, Column]:
    """Build duplicate-check metrics from total row, distinct row, distinct key and conflicting key counts."""
    return {
        "total_rows": rows,
        "distinct_rows": distinct_rows,
        "full_duplicates": rows - distinct_rows,
        "key_duplicates": rows - keys,
        "conflicting_keys": conflicting_keys,
        "passed": rows == keys,
    }


def duplicate_counts(copies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise the output of ``count_copies`` as one row of full-row and key duplicate counts."""
    per_key = copies.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    total_rows = or_default(F.sum("copies"), 0)
    distinct_rows = or_default(F.sum("variants"), 0)
    metrics = duplicate_metrics(
        total_rows, distinct_rows, F.count("*"), F.count_if(F.col("variants") > 1)
    )
    return per_key.agg(*[metric.alias(name) for name, metric in metrics.items()])
