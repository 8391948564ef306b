"""Data quality checks for an assembled split submission, based on its child row counts and records per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.values import or_default
from wardline.layout import CODED_FAMILIES
from wardline.operators.columns import union_by_name
from wardline.plans.intake.split import EXPECTED_POA_PERCENT, FILLED_POA


def _is_family(family: str) -> Column:
    return F.col("family") == family


def _sum_rows_where(condition: Column) -> Column:
    return or_default(F.sum(F.when(condition, F.col("rows"))), 0)


def poa_values(child_counts: DataFrame) -> DataFrame:
    """Return the count and fraction of each submitted POA value, including null."""
    counts = (
        child_counts.filter(_is_family("dx"))
        .groupBy("poa")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.withColumn(
        "fraction", F.col("row_count") / counts.agg(F.sum("row_count")).scalar()
    )


def _rises(child_counts: DataFrame) -> DataFrame:
    """Return one row per provider, family and sequence number n > 1 that has more rows than sequence n - 1."""
    deltas = child_counts.selectExpr(
        "provnum", "family", "stack(2, seq, rows, seq + 1, -rows) AS (step, change)"
    )
    deltas = deltas.filter("step > 1").groupBy("provnum", "family", "step")
    return deltas.agg((F.sum("change") > 0).alias("rises")).filter("rises")


def provider_summary(child_counts: DataFrame, records_per_key: DataFrame) -> DataFrame:
    """Summarize each provider's records, duplicate keys, child rows, sequence anomalies and POA fill rate."""
    record_count = or_default(F.sum("records"), 0)
    dx_count = _sum_rows_where(_is_family("dx"))
    duplicates = record_count - F.count("records")
    poa_filled = _sum_rows_where(F.col("poa").isin(*FILLED_POA))
    labels = [family.label for family in CODED_FAMILIES]
    return (
        union_by_name([records_per_key, child_counts, _rises(child_counts)])
        .groupBy("provnum")
        .agg(
            record_count.alias("records"),
            F.count_if(F.col("records") > 1).alias("repeated_keys"),
            duplicates.alias("surplus_records"),
            *[
                _sum_rows_where(_is_family(family.label)).alias(family.name)
                for family in CODED_FAMILIES
            ],
            *[
                F.max(F.when(_is_family(label), F.col("seq"))).alias(f"max_{label}_seq")
                for label in labels
            ],
            *[
                F.count_if(_is_family(label) & F.col("rises")).alias(f"{label}_rises")
                for label in labels
            ],
            F.try_divide(poa_filled, dx_count).alias("poa_fill_rate"),
            (
                (duplicates == 0)
                & (dx_count > 0)
                & (poa_filled * 100 >= dx_count * EXPECTED_POA_PERCENT)
            ).alias("passed"),
        )
    )
