"""Run each streaming job to completion by replaying tables from a data directory as micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.defaults import LEGACY_PROVIDERS, REPORT_SETTINGS
from wardline.layout import VERSION_ORDER
from wardline.operators.records import to_nested
from wardline.sources.encounters import load_extracts
from wardline.sources.tables import load_raw
from wardline.streaming import extracts, infections, submissions
from wardline.streaming.deliveries import StreamOutput, await_all, replay_as_stream
from wardline.workspace import scratch_folder


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return replay_as_stream(load_raw(spark, data_dir, table).select(*columns))


def _replay_extracts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return replay_as_stream(load_extracts(spark, data_dir).select(*columns))


def _create_scratch_output(spark: SparkSession) -> StreamOutput:
    return StreamOutput(spark, scratch_folder(spark, "stream"))


def stream_latest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all extracts and return the latest version of each encounter."""
    extract_stream = _replay_extracts(spark, data_dir, extracts.LATEST_COLUMNS)
    output = _create_scratch_output(spark)
    await_all(extracts.track_latest_encounters(extract_stream, output))
    return to_nested(
        extracts.LATEST_ENCOUNTERS.read(output.release()),
        after=[*VERSION_ORDER, "times_sent"],
    )


def stream_diagnosis_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnoses from all valid extract rows in long format."""
    extract_stream = _replay_extracts(spark, data_dir, extracts.DIAGNOSIS_LOAD_COLUMNS)
    output = _create_scratch_output(spark)
    await_all(extracts.load_diagnoses(extract_stream, output))
    return output.appended("diagnoses")


def stream_monthly_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly discharges, deaths and charges per provider, net of all corrections."""
    extract_stream = _replay_extracts(spark, data_dir, extracts.MONTHLY_TOTAL_COLUMNS)
    output = _create_scratch_output(spark)
    await_all(extracts.track_monthly_totals(extract_stream, output))
    return extracts.read_monthly_totals(output.release())


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per provider and week received."""
    extract_stream = _replay_extracts(spark, data_dir, extracts.MONITOR_COLUMNS)
    output = _create_scratch_output(spark)
    await_all(extracts.monitor_deliveries(extract_stream, output))
    return extracts.WEEKLY_QUALITY.read(output.release())


def stream_legacy_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all legacy lines and return the converted, deduplicated records."""
    output = _create_scratch_output(spark)
    await_all(
        submissions.convert_legacy_lines(
            _replay_table(spark, data_dir, "legacy_records"), output, LEGACY_PROVIDERS
        )
    )
    return to_nested(output.appended("records"))


def stream_split_procedure_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join procedures to their discharges, replaying the two tables as independent streams."""
    discharges = _replay_table(
        spark, data_dir, "split_discharges", submissions.DISCHARGE_COLUMNS
    )
    output = _create_scratch_output(spark)
    await_all(
        submissions.match_procedures(
            discharges, _replay_table(spark, data_dir, "split_procedures"), output
        )
    )
    return output.release().read("matches")


def stream_hai_sir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all quarterly counts and return the yearly standardized infection ratios (SIRs)."""
    counts = _replay_table(spark, data_dir, "infection_counts")
    output = _create_scratch_output(spark)
    await_all(
        infections.track_infection_ratios(
            counts, output, REPORT_SETTINGS.infection_quarter
        )
    )
    return infections.YEARLY_RATIOS.read(output.release())
