"""Streaming jobs for legacy and split-file submissions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.values import parse_date, parse_integer
from wardline.layout import ENCOUNTER_KEY, PROCEDURES, RECORD_COLUMNS
from wardline.operators.columns import null_missing, union_by_name
from wardline.operators.joins import find_hot_keys, salted_join, unmatched_rows
from wardline.operators.records import record_digest
from wardline.plans.encounters import has_key
from wardline.plans.intake.legacy import recode_records, parse_submitted_records
from wardline.sources.keyed import KeyedTable
from wardline.sources.releases import Draft
from wardline.streaming.deliveries import StreamOutput
from wardline.workspace import checkpoint

DISCHARGE_COLUMNS = (*ENCOUNTER_KEY, "admdate", "disdate")

_JOIN_STATE = KeyedTable("arrived", ENCOUNTER_KEY, DataFrame.distinct)
_MATCHES = KeyedTable("matches", ENCOUNTER_KEY)


def convert_legacy_lines(
    lines: DataFrame, output: StreamOutput, providers: Mapping[str, str]
) -> list[StreamingQuery]:
    """Convert legacy lines and append them to ``records``, deduplicating across all micro-batches.

    The state store holds one digest per distinct record.
    """
    records = recode_records(parse_submitted_records(lines), providers).withColumn(
        "record", record_digest()
    )
    return [
        output.append(
            records.dropDuplicates(["record"]).select(*RECORD_COLUMNS), "records"
        )
    ]


def _select_procedures(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("px")).select(
        *ENCOUNTER_KEY, "seq", "px", "px_date", "undated"
    )


def _select_discharges(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("px")).select(*ENCOUNTER_KEY, "admit_date", "disch_date")


def _emit_matches(draft: Draft, batch_df: DataFrame) -> None:
    """Join each side's new rows to the other side's accumulated state and append matches not yet emitted.

    Only encounters in this micro-batch are fetched from the join state and matches tables.
    """
    new_df = _JOIN_STATE.append(draft, batch_df.distinct(), at_most=batch_df.count())
    state_df = _JOIN_STATE.fetch(draft, new_df) if draft.number > 1 else new_df
    hot_keys = find_hot_keys(state_df, ENCOUNTER_KEY)
    joined_df = union_by_name(
        salted_join(
            _select_procedures(left),
            _select_discharges(right),
            ENCOUNTER_KEY,
            "inner",
            hot_keys,
        )
        for left, right in ((new_df, state_df), (state_df, new_df))
    )
    matches = joined_df.selectExpr(
        *ENCOUNTER_KEY,
        "seq",
        "px",
        "admit_date",
        "disch_date",
        "IF(undated, admit_date, px_date) AS px_date",
    ).distinct()
    if draft.number > 1:
        matches = unmatched_rows(
            matches, _MATCHES.fetch(draft, new_df), matches.columns
        )
    _MATCHES.append(draft, checkpoint(matches))


def match_procedures(
    discharges: DataFrame, procedures: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Join the procedure and discharge streams and publish ``matches``, regardless of arrival order.

    A matching row can arrive arbitrarily late, so join state is persisted in a Parquet table
    rather than in the executors' state stores.
    """
    parsed_discharges = null_missing(discharges.select(*DISCHARGE_COLUMNS)).select(
        *ENCOUNTER_KEY,
        parse_date("admdate").alias("admit_date"),
        parse_date("disdate").alias("disch_date"),
    )
    parsed_procedures = null_missing(procedures).select(
        *ENCOUNTER_KEY,
        (parse_integer("prcsqn") - 1).alias("seq"),
        F.col("prccode").alias("px"),
        parse_date("prcdate").alias("px_date"),
        F.isnull("prcdate").alias("undated"),
    )
    parsed_procedures = parsed_procedures.filter(
        F.isnotnull("px") & F.col("seq").between(0, PROCEDURES.size - 1)
    )
    return [
        output.publish(
            union_by_name([parsed_discharges, parsed_procedures]).filter(has_key()),
            _emit_matches,
        )
    ]
