"""Streaming jobs for encounter extracts. Each takes the result of ``read_arriving_extracts`` and starts its queries.

Per-encounter state is persisted in tables, so the executors' state stores hold only aggregates
and do not grow with the encounter history.
"""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.measures import MONEY_TOLERANCE, snap_to_zero
from wardline.functions.stays import died
from wardline.functions.values import (
    flag,
    is_malformed,
    or_default,
    parse_date,
    parse_number,
)
from wardline.layout import (
    DIAGNOSES,
    ENCOUNTER_KEY,
    HEADER_DATES,
    RECORD_COLUMNS,
    REQUIRED_FIELDS,
    VERSION_ORDER,
)
from wardline.operators.columns import union_labelled
from wardline.operators.dedupe import keep_last
from wardline.operators.records import to_records
from wardline.plans.encounters import has_key
from wardline.plans.review.tables import diagnosis_long
from wardline.sources.encounters import LINEAGE_COLUMNS
from wardline.sources.keyed import KeyedTable
from wardline.sources.releases import Draft, Release, open_release
from wardline.sources.tables import SCHEMAS
from wardline.streaming.deliveries import LiveTable, StreamOutput, read_parquet_stream
from wardline.workspace import run_concurrently

# Input columns required by each stream.
LATEST_COLUMNS = (*VERSION_ORDER, *RECORD_COLUMNS)
DIAGNOSIS_LOAD_COLUMNS = (
    *VERSION_ORDER,
    *ENCOUNTER_KEY,
    "disdate",
    DIAGNOSES.codes,
    DIAGNOSES.details,
)
MONTHLY_TOTAL_COLUMNS = (
    *VERSION_ORDER,
    *ENCOUNTER_KEY,
    "disdate",
    "status",
    "totalclm",
)
MONITOR_COLUMNS = ("received_at", *REQUIRED_FIELDS)

LATEST_ENCOUNTERS = LiveTable(
    "encounters", ENCOUNTER_KEY, VERSION_ORDER, summed=["times_sent"]
)
WEEKLY_QUALITY = LiveTable(
    "weekly_quality", ("provnum", "week_start"), order_by=["row_count"]
)

_keep_latest_version = partial(keep_last, keys=ENCOUNTER_KEY, order_by=VERSION_ORDER)
_CONTRIBUTIONS = KeyedTable("contributions", ENCOUNTER_KEY, _keep_latest_version)
_PROVIDER_MONTH_KEY = ("provnum", "month_start")
_MONEY_DECIMAL_TYPE = "decimal(38, 6)"


def read_arriving_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream encounter records from a directory of flat Parquet extracts."""
    return to_records(
        read_parquet_stream(spark, folder, SCHEMAS["encounter_extracts"]),
        LINEAGE_COLUMNS,
    )


def _store_encounters(draft: Draft, rows: DataFrame) -> None:
    latest_df = LATEST_ENCOUNTERS.merge(
        rows.filter(has_key()).withColumn("times_sent", F.lit(1))
    )
    run_concurrently(
        draft.spark,
        lambda: LATEST_ENCOUNTERS.store(draft, latest_df),
        lambda: draft.append("quarantine", rows.filter(~has_key())),
    )


def track_latest_encounters(
    arrivals: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Upsert into ``LATEST_ENCOUNTERS``, handling out-of-order data; rows without a key go to ``quarantine``."""
    return [output.publish(arrivals.select(*LATEST_COLUMNS), _store_encounters)]


def load_diagnoses(arrivals: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Append ``diagnoses`` for rows with a key and a valid discharge date; route other rows to ``quarantine``."""
    rejection_reason = (
        F.when(F.isnull("provnum"), "missing_provnum")
        .when(F.isnull("pcn"), "missing_pcn")
        .when(F.isnull("disdate"), "missing_disdate")
        .when(parse_date("disdate").isNull(), "malformed_disdate")
    )
    flagged_df = arrivals.withColumn("reason", rejection_reason)
    diagnoses = diagnosis_long(
        flagged_df.filter(F.isnull("reason")), keep=VERSION_ORDER
    )
    diagnoses = diagnoses.select(
        "line_id", "seq", "batch_no", *ENCOUNTER_KEY, "disdate", "dx", "poa"
    )
    return [
        output.append(diagnoses, "diagnoses"),
        output.append(flagged_df.filter(F.isnotnull("reason")), "quarantine"),
    ]


def _sum_adjustments(adjustments: DataFrame) -> DataFrame:
    measures = [name for name in adjustments.columns if name not in _PROVIDER_MONTH_KEY]
    return adjustments.groupBy(*_PROVIDER_MONTH_KEY).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def _update_monthly_totals(draft: Draft, rows: DataFrame) -> None:
    """Add the latest contribution of each encounter in the micro-batch and retract its previous one."""
    incoming_df = _CONTRIBUTIONS.append(
        draft, _keep_latest_version(rows), at_most=rows.count()
    )
    contributions_by_sign = {1: incoming_df}
    if draft.number > 1:
        previous_df = _keep_latest_version(
            _CONTRIBUTIONS.fetch(
                open_release(draft.spark, draft.root, draft.number - 1), incoming_df
            )
        )
        contributions_by_sign = {
            1: _keep_latest_version(incoming_df.union(previous_df)),
            -1: previous_df,
        }
    # Decimals cancel exactly, so retracting a very large erroneous charge leaves no rounding error.
    # Any remainder the decimal cannot represent is tracked in other_charges.
    exact_charges = or_default(F.col("charges").try_cast("decimal(24, 6)"), 0)
    sign = F.col("sign")
    adjustments = union_labelled(contributions_by_sign, "sign").select(
        *_PROVIDER_MONTH_KEY,
        sign.alias("discharges"),
        (sign * F.col("died")).alias("deaths"),
        (sign * exact_charges).cast(_MONEY_DECIMAL_TYPE).alias("exact_charges"),
        (sign * (F.col("charges") - exact_charges)).alias("other_charges"),
    )
    draft.append(
        "monthly_totals", _sum_adjustments(adjustments), compact=_sum_adjustments
    )


def track_monthly_totals(
    arrivals: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Incrementally update monthly discharges, deaths and charges per provider, applying encounter corrections."""
    contributions = arrivals.filter(has_key()).select(
        *ENCOUNTER_KEY,
        *VERSION_ORDER,
        F.trunc(parse_date("disdate"), "month").alias("month_start"),
        flag(died()).alias("died"),
        or_default(parse_number("totalclm"), 0.0).alias("charges"),
    )
    return [output.publish(contributions, _update_monthly_totals)]


def read_monthly_totals(release: Release) -> DataFrame:
    """Read the totals from ``track_monthly_totals``, omitting months with no discharges after corrections."""
    charges = snap_to_zero(
        F.col("exact_charges") + F.col("other_charges"), MONEY_TOLERANCE
    ).alias("total_charges")
    monthly_df = _sum_adjustments(release.read("monthly_totals")).filter(
        "discharges > 0"
    )
    return monthly_df.select(*_PROVIDER_MONTH_KEY, "discharges", "deaths", charges)


def monitor_deliveries(
    arrivals: DataFrame, output: StreamOutput, alert_percent: int = 5
) -> list[StreamingQuery]:
    """Update ``WEEKLY_QUALITY`` with total and invalid row counts per provider and week received."""
    received_date = F.col("received_at").cast("date")
    flagged_df = arrivals.select(
        "provnum",
        F.date_sub(received_date, F.weekday(received_date)).alias("week_start"),
        reduce(operator.or_, map(F.isnull, REQUIRED_FIELDS)).alias("incomplete"),
        reduce(
            operator.or_, (is_malformed(name, parse_date) for name in HEADER_DATES)
        ).alias("malformed"),
    )
    weekly_df = flagged_df.groupBy(*WEEKLY_QUALITY.keys).agg(
        F.count("*").alias("row_count"),
        F.count_if("incomplete").alias("missing_required"),
        F.count_if("malformed").alias("malformed_dates"),
        F.count_if(F.col("incomplete") | F.col("malformed")).alias("bad_rows"),
    )
    weekly_df = weekly_df.withColumn(
        "alert", F.col("bad_rows") * 100 > F.col("row_count") * alert_percent
    )
    return [output.publish(weekly_df, WEEKLY_QUALITY.store)]
