"""Convert a legacy submission to standard records and audit the conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.recodes import recode_values, replace_substrings
from wardline.functions.stays import short_zip
from wardline.functions.values import or_default
from wardline.layout import LEGACY_FIELD_COUNT, RECORD_COLUMNS
from wardline.operators.columns import stack
from wardline.operators.joins import never_broadcast, salted_join
from wardline.operators.records import record_digest
from wardline.sources.legacy import parse_legacy_lines
from wardline.workspace import checkpoint

# Mappings from legacy values to the standard layout's codes.
SEX_SPELLINGS = {"Female": "F", "Male": "M", "Unknown": "U"}
UNKNOWN_RACE = "9"
RACE_CODES = {"6": UNKNOWN_RACE}
INPATIENT = "1"


def _recode_expressions(providers: Mapping[str, str]) -> dict[str, Column]:
    return {
        "provnum": replace_substrings("provnum", providers),
        "sex": replace_substrings("sex", SEX_SPELLINGS),
        "zip": short_zip("zip"),
        "race": or_default(recode_values("race", RACE_CODES), UNKNOWN_RACE),
    }


def parse_submitted_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a record with its ``line_id``, without recoding any values."""
    return parse_legacy_lines(lines.filter(F.octet_length("raw_line") > 0)).drop(
        "field_count"
    )


def recode_records(raw_records: DataFrame, providers: Mapping[str, str]) -> DataFrame:
    """Recode legacy values to the standard layout's codes. ``providers`` maps submitter IDs to provider numbers."""
    return raw_records.withColumns(
        {**_recode_expressions(providers), "spttype": F.lit(INPATIENT)}
    )


def convert_records(raw_records: DataFrame, providers: Mapping[str, str]) -> DataFrame:
    """Recode and deduplicate records, returning each with its number of ``copies`` and its last ``line_id``.

    Continuation lines differ only in unused fields, so they are also deduplicated here.
    """
    recoded = recode_records(raw_records, providers)
    return recoded.groupBy(*RECORD_COLUMNS).agg(
        F.count("*").alias("copies"), F.max("line_id").alias("line_id")
    )


def audit_recodes(raw_records: DataFrame, providers: Mapping[str, str]) -> DataFrame:
    """Return each submitted provider, sex, ZIP and race value with its recoded value and line count."""
    changes = {
        name: {"value_before": name, "value_after": expr}
        for name, expr in _recode_expressions(providers).items()
    }
    return (
        raw_records.select("pcn", stack("field_name", changes))
        .groupBy("field_name", "value_before", "value_after")
        .agg(F.count("*").alias("line_count"), F.count("pcn").alias("lines_with_pcn"))
        .withColumn("changed", ~F.col("value_before").eqNullSafe(F.col("value_after")))
    )


def campus_month_counts(records: DataFrame) -> DataFrame:
    """Count records separately by campus, month of the year and provider to help spot missing data."""
    breakdowns = {
        "campus": {"group_value": F.substring("pcn", 1, 2), "counted": "provnum"},
        "month": {"group_value": F.substring("disdate", 1, 2), "counted": "pcn"},
        "provider": {"group_value": "provnum", "counted": "pcn"},
    }
    return (
        records.select(stack("breakdown", breakdowns))
        .filter(F.col("group_value").isNotNull())
        .groupBy("breakdown", "group_value")
        .agg(F.count("counted").alias("record_count"))
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Classify each line by field count and as a record's first line, a continuation or an exact duplicate."""
    hashed_lines = lines.withColumn("bytes_digest", F.unhex(F.sha2("raw_line", 256)))
    parsed = parse_legacy_lines(hashed_lines, ["line_id", "bytes_digest"])
    field_count = F.col("field_count")
    record_hash = F.when(field_count > 0, record_digest()).alias("record")
    digests = checkpoint(
        parsed.select("line_id", "field_count", "bytes_digest", record_hash)
    )
    first_lines = (
        digests.filter(field_count > 0)
        .groupBy("record")
        .agg(F.min("line_id").alias("first_line_id"))
    )
    distinct_lines = digests.groupBy(F.col("bytes_digest").alias("new_bytes")).agg(
        F.min("line_id").alias("line_id")
    )
    shape = (
        F.when(field_count == 0, "empty")
        .when(field_count < LEGACY_FIELD_COUNT, "short")
        .when(field_count == LEGACY_FIELD_COUNT, "standard")
        .otherwise("long")
    )
    line_kind = (
        F.when(field_count == 0, None)
        .when(F.col("line_id") == F.col("first_line_id"), "first")
        .when(F.col("new_bytes").isNull(), "resent")
        .otherwise("continuation")
    )
    joined = salted_join(digests, first_lines, ["record"]).join(
        never_broadcast(distinct_lines), "line_id", "left"
    )
    return joined.select(
        "line_id",
        "field_count",
        shape.alias("shape"),
        "first_line_id",
        line_kind.alias("line_kind"),
    )
