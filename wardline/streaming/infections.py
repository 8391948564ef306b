"""Streaming aggregation of infection counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.columns import null_missing
from wardline.plans.reporting.infections import (
    YEARLY_KEY,
    assign_rolling_years,
    pooled_ratio,
)
from wardline.streaming.deliveries import LiveTable, StreamOutput

YEARLY_RATIOS = LiveTable("yearly_ratios", YEARLY_KEY, order_by=["row_count"])


def track_infection_ratios(
    counts: DataFrame, output: StreamOutput, last_quarter: str
) -> list[StreamingQuery]:
    """Incrementally update ``YEARLY_RATIOS``; a ratio is reported once the expected infection count reaches 1."""
    yearly_df = (
        assign_rolling_years(null_missing(counts), last_quarter)
        .groupBy(*YEARLY_KEY)
        .agg(
            *pooled_ratio(),
            F.expr("bit_count(bit_or(shiftleft(1, int(quarter_number))))").alias(
                "quarters_reported"
            ),
            F.count("*").alias("row_count"),
        )
    )
    return [output.publish(yearly_df, YEARLY_RATIOS.store)]
