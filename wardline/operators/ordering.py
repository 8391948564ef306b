"""Skew-resistant window operations for groups of any size.

A plain window sends a whole group to one task. These operators split each group into blocks of
consecutive rows, compute within each block, and combine only one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.functions.values import to_column
from wardline.operators.joins import never_broadcast, salt_count
from wardline.workspace import checkpoint

MAX_BLOCKS = 16_384


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span from the partition's first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def _sort_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows, adding ``_block`` (key and partition) and a ``_row`` id consecutive within it.

    Range boundaries are sampled, so the result is checkpointed to stop rows from changing blocks
    if an executor is lost mid-computation.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    block = F.struct(*keys, F.spark_partition_id().alias("_range"))
    return checkpoint(
        sorted_df.withColumns(
            {"_block": block, "_row": F.monotonically_increasing_id()}
        )
    )


def _block_offsets(
    df: DataFrame, keys: Sequence[str], weight: Column | str
) -> DataFrame:
    """Return each block's first row id, the summed weight of its key's preceding blocks, and the key's ``total``."""
    blocks = df.groupBy("_block").agg(
        F.sum(weight).alias("_weight"), F.min("_row").alias("_first_row")
    )
    window = Window.partitionBy(*[f"_block.{key}" for key in keys])
    offset = F.sum("_weight").over(
        cumulative_frame(window.orderBy("_first_row"))
    ) - F.col("_weight")
    return blocks.select(
        "_block",
        "_first_row",
        offset.alias("_offset"),
        F.sum("_weight").over(window).alias("total"),
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` per key as ``running``, and the key's overall sum as ``total``."""
    sorted_df = _sort_into_blocks(df, keys, order_by)
    running = F.col("_offset") + F.sum(weight).over(
        cumulative_frame(Window.partitionBy("_block").orderBy("_row"))
    )
    with_offsets = never_broadcast(sorted_df).join(
        _block_offsets(sorted_df, keys, weight), "_block"
    )
    return with_offsets.select(*df.columns, running.alias("running"), "total")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number in ``rank_col``, per key or across the whole table if ``keys`` is empty."""
    sorted_df = _sort_into_blocks(df, keys, order_by)
    offsets = _block_offsets(sorted_df, keys, F.lit(1))
    # Without keys there is one block per shuffle partition, so the offsets are small enough to broadcast.
    with_offsets = sorted_df.join(
        never_broadcast(offsets) if keys else F.broadcast(offsets), "_block"
    )
    return with_offsets.select(
        *df.columns, F.expr("_offset + _row - _first_row + 1").alias(rank_col)
    )


def equal_frequency_blocks(df: DataFrame, value_col: str) -> Column:
    """Return an expression that bins a unique numeric column into blocks of roughly equal size. Runs a job."""
    num_blocks = min(salt_count(df), MAX_BLOCKS)
    quantiles = df.approxQuantile(
        value_col,
        [block / num_blocks for block in range(1, num_blocks)],
        0.5 / num_blocks,
    )
    bounds = F.lit(np.array(quantiles, dtype=float))

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, index + stride) <= F.col(value_col), index + stride
        ).otherwise(index)

    # Binary search for the number of bounds less than or equal to the value.
    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(num_blocks.bit_length()))]),
        F.lit(0),
        advance,
    )


@dataclass(frozen=True)
class BlockedOrder:
    """A per-key row ordering split into blocks. ``block`` must be non-decreasing in ``order_by`` order."""

    keys: Sequence[str]
    order_by: Sequence[str]
    block: Column

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order_by)

    @property
    def _across_blocks(self) -> WindowSpec:
        """Window over the first and last rows of all of a key's blocks; interior rows stay partitioned by block."""
        return Window.partitionBy(*self.keys, "_inner_block").orderBy(*self.order_by)

    def _mark_edges(self, df: DataFrame, value: Column) -> DataFrame:
        is_first, is_last = (
            shift("_block").over(self._within_block).isNull()
            for shift in (F.lag, F.lead)
        )
        return df.withColumn("_block", self.block).withColumns(
            {
                "_first": is_first,
                "_inner_block": F.when(~is_first & ~is_last, F.col("_block")),
                "_before": F.lag(value).over(self._within_block),
            }
        )

    def with_previous(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag) as ``output_col``; null for the first row of each key."""
        value = to_column(value)
        previous = F.when(
            F.col("_first"), F.lag(value).over(self._across_blocks)
        ).otherwise(F.col("_before"))
        return self._mark_edges(df, value).select(
            *df.columns, previous.alias(output_col)
        )

    def number_runs(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Number each key's runs of consecutive equal values (gaps and islands) from 1, in ``output_col``."""
        value = to_column(value)
        is_first = F.col("_first")
        block_window = self._within_block
        boundary_window = self._across_blocks
        # Count value changes since the start of the block.
        change_count = F.count_if(~is_first & ~value.eqNullSafe(F.col("_before"))).over(
            cumulative_frame(block_window)
        )
        rows = self._mark_edges(df, value).withColumn("_changes", change_count)
        # Number the boundary rows: a block's first row may start a run, and its last row adds the block's changes.
        is_new_run = (F.row_number().over(boundary_window) == 1) | ~value.eqNullSafe(
            F.lag(value).over(boundary_window)
        )
        rows = rows.withColumn(
            "_step",
            F.when(is_first, is_new_run.cast("long")).otherwise(F.col("_changes")),
        )
        rows = rows.withColumn(
            "_edge_run", F.sum("_step").over(cumulative_frame(boundary_window))
        )
        # Offset each row's change count by the run number of its block's first row.
        run_number = F.first("_edge_run").over(cumulative_frame(block_window)) + F.col(
            "_changes"
        )
        return rows.select(*df.columns, run_number.alias(output_col))


def fill_calendar(
    counts: DataFrame, keys: Sequence[str], date_col: str, step: str
) -> DataFrame:
    """Add a zero-filled row for each missing ``step`` (``day`` or ``month``) within a key's date range.

    ``counts`` must have one row per key and date, so the date range bounds each window partition's size.
    """
    interval = F.expr(f"INTERVAL 1 {step}")
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    date_ranges = counts.withColumn(
        "_until", F.coalesce((next_date - interval).cast("date"), date_col)
    )
    date_spine = date_ranges.withColumn(
        "_day", F.explode(F.sequence(date_col, "_until", interval))
    )
    measures = [
        F.when(F.col("_day") == F.col(date_col), F.col(name)).otherwise(0).alias(name)
        for name in counts.columns
        if name not in (*keys, date_col)
    ]
    return date_spine.select(*keys, F.col("_day").alias(date_col), *measures)
