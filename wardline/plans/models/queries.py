"""Queries that run the stateless models against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.models.anomalies import score_deliveries
from wardline.sources.encounters import load_extracts


def anomalous_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all deliveries and flag those with anomalous volume, fill rates or code mix for their provider."""
    return score_deliveries(load_extracts(spark, data_dir))


def anomalous_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all monthly files and flag those with anomalous volume, fill rates or code mix for their provider."""
    return score_deliveries(
        load_extracts(spark, data_dir, "monthly_deliveries"), overlap=1
    )
