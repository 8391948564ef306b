"""Monthly pipeline: convert the new legacy submission, append it to the history and reload the review tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.functions.stays import count_filled_slots
from wardline.functions.values import parse_date, parse_number
from wardline.jobs.intake import merge_step, read_output
from wardline.jobs.review import load_step
from wardline.layout import CODED_FAMILIES
from wardline.operators.columns import union_by_name
from wardline.operators.joins import lookup_join, never_broadcast
from wardline.plans.intake.legacy import convert_records, parse_submitted_records
from wardline.plans.review.tables import STANDARD_RULES, ReviewRules
from wardline.sources.encounters import (
    open_extracts,
    read_encounter_file,
    write_encounter_file,
)
from wardline.sources.legacy import read_legacy_lines
from wardline.sources.releases import Draft, Release, open_release
from wardline.sources.tables import Source
from wardline.workspace import run_concurrently, stage

CONVERTED_FILE = "converted"


def _convert_submission(
    draft: Draft, submission: Source, providers: Mapping[str, str]
) -> None:
    """Convert the submission, preserving row order so that deduplication still keeps the last record per key."""
    records = convert_records(
        parse_submitted_records(read_legacy_lines(draft.spark, submission)), providers
    )
    draft.report(
        rows_written=write_encounter_file(
            records.orderBy("line_id"), draft.new_path(CONVERTED_FILE)
        )
    )


def _write_submitted_step(
    draft: Draft, history_df: DataFrame, incoming_df: DataFrame
) -> int:
    """Write the ``submitted`` encounter numbers, flagging those in the history; return the history's last ``batch_no``."""
    all_keys = union_by_name(
        [
            history_df.select("pcn", "batch_no"),
            incoming_df.select("pcn", F.lit(True).alias("is_submitted")),
        ]
    )
    key_summary = all_keys.groupBy("pcn").agg(
        F.max("batch_no").alias("newest"),
        F.bool_or("is_submitted").alias("is_submitted"),
    )
    observation = Observation()
    submitted_keys = key_summary.observe(
        observation, F.max("newest").alias("last_batch")
    ).filter("is_submitted")
    draft.write(
        "submitted", submitted_keys.selectExpr("pcn", "newest IS NOT NULL AS replaced")
    )
    return observation.get["last_batch"] or 0


def _append_to_history(draft: Draft, history: Source | Sequence[str]) -> None:
    history_df = open_extracts(draft.spark, history, required=["pcn", "disdate"]).rows
    incoming_df = read_encounter_file(
        draft.spark, draft.path(CONVERTED_FILE), place="line_id"
    )
    next_batch_no = _write_submitted_step(draft, history_df, incoming_df) + 1
    extracts = union_by_name(
        [history_df, incoming_df.withColumn("batch_no", F.lit(next_batch_no))]
    )
    merge_step(draft, extracts, ["pcn"])


def _build_summary(records: DataFrame, submitted_keys: DataFrame) -> DataFrame:
    summary_df = records.select(
        "pcn",
        "provnum",
        "sex",
        "race",
        parse_date("disdate").alias("disdate"),
        parse_number("totalclm").alias("totalclm"),
        *[
            count_filled_slots(family.codes).alias(family.name)
            for family in CODED_FAMILIES
        ],
    )
    return lookup_join(summary_df, never_broadcast(submitted_keys), ["pcn"]).selectExpr(
        *summary_df.columns[:2],
        "IF(replaced IS NULL, 'extract', 'legacy') AS origin",
        "coalesce(replaced, false) AS replaced",
        *summary_df.columns[2:],
    )


def _reload_review_tables(draft: Draft, rules: ReviewRules) -> None:
    records = stage(read_output(draft), "merged")
    summary = _build_summary(records, draft.read("submitted"))
    run_concurrently(
        draft.spark,
        partial(load_step, draft, records, rules),
        partial(draft.write, "summary", summary),
    )


def refresh_month(
    spark: SparkSession,
    submission: Source,
    history: Source | Sequence[str],
    output: str,
    run_id: str,
    providers: Mapping[str, str],
    rules: ReviewRules = STANDARD_RULES,
) -> Release:
    """Run the pipeline, publishing after each stage. Rerunning with the same ``run_id`` skips completed stages.

    In addition to the files and review tables, writes a ``summary`` with the origin of each encounter's record.
    """
    stages = {
        "convert": partial(
            _convert_submission, submission=submission, providers=providers
        ),
        "append": partial(_append_to_history, history=history),
        "review": partial(_reload_review_tables, rules=rules),
    }
    release = open_release(spark, output)
    completed_stages = (
        release.figures["stages"] if release.figures.get("run_id") == run_id else {}
    )
    for name, run_stage in stages.items():
        if name not in completed_stages:
            draft = release.draft()
            run_stage(draft)
            completed_stages = {**completed_stages, name: dict(draft.figures)}
            draft.report(run_id=run_id, stages=completed_stages)
            release = draft.publish()
    return release
