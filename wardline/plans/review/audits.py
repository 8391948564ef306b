"""Checks of an encounter file: required fields, malformed values, providers, slots and charges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.functions.measures import (
    MONEY_TOLERANCE,
    array_sum,
    percent,
    snap_to_zero,
)
from wardline.functions.values import is_malformed, or_default, parse_date, parse_number
from wardline.layout import (
    CHARGES,
    CODED_FAMILIES,
    ENCOUNTER_KEY,
    HEADER_DATES,
    PROCEDURES,
    REQUIRED_FIELDS,
)
from wardline.operators.columns import stack, text_array, union_by_name, union_labelled
from wardline.operators.joins import lookup_join
from wardline.operators.records import unpivot_slots
from wardline.plans.encounters import current_encounters
from wardline.workspace import checkpoint


def required_fields_check(
    extracts: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count nulls per delivery and required field, and report the first affected line."""
    null_stats = [
        F.struct(
            F.count_if(F.isnull(name)).alias("missing_rows"),
            F.min(F.when(F.isnull(name), F.col("line_id"))).alias("first_line_id"),
        ).alias(f"{name}_gaps")
        for name in fields
    ]
    deliveries = extracts.groupBy("batch_no", "provnum").agg(
        F.count("*").alias("total_rows"), *null_stats
    )
    per_field = deliveries.select(
        "*", stack("field_name", {name: {"gaps": f"{name}_gaps"} for name in fields})
    )
    passed = (F.col("gaps.missing_rows") == 0).alias("passed")
    return per_field.select(
        "batch_no", "provnum", "field_name", "total_rows", "gaps.*", passed
    )


def _malformed_cells(
    values: Column, names: Sequence[str], kind: str, parse: Callable[[Column], Column]
) -> Column:
    def check_value(value: Column, index: Column) -> Column:
        error = F.struct(
            text_array(names)[index].alias("column_name"),
            F.lit(kind).alias("expected_kind"),
            value.alias("raw_value"),
        )
        return F.when(is_malformed(value, parse), error)

    return F.transform(values, check_value)


def malformed_values(extracts: DataFrame) -> DataFrame:
    """Return each unparseable date and amount with its line and column. Requires no shuffle."""
    errors = F.concat(
        _malformed_cells(F.array(*HEADER_DATES), HEADER_DATES, "date", parse_date),
        _malformed_cells(
            F.col(PROCEDURES.details), PROCEDURES.detail_columns, "date", parse_date
        ),
        _malformed_cells(F.array("totalclm"), ["totalclm"], "number", parse_number),
        _malformed_cells(
            F.col(CHARGES.details), CHARGES.detail_columns, "number", parse_number
        ),
    )
    return extracts.select(
        "line_id", "batch_no", *ENCOUNTER_KEY, F.inline(F.array_compact(errors))
    )


def raise_if_malformed(malformed: DataFrame) -> None:
    """Raise ``InputError`` if ``malformed_values`` returned any rows (strict mode). The message omits raw values."""
    count, first_error = malformed.agg(
        F.count("*"), F.min(F.struct("line_id", "column_name"))
    ).first()
    if count:
        raise InputError(
            f"{count} malformed values, the first in {first_error.column_name} of line {first_error.line_id}"
        )


def records_per_provider(records: DataFrame) -> DataFrame:
    """Count records, non-null encounter numbers and distinct encounter numbers per non-null provider."""
    return (
        records.filter(F.isnotnull("provnum"))
        .groupBy("provnum")
        .agg(
            F.count("*").alias("record_count"),
            F.count("pcn").alias("records_with_pcn"),
            F.count_distinct("pcn").alias("distinct_pcns"),
        )
    )


def provider_record_counts(records: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compare provider record counts with the roster to find unknown providers and facilities with no records."""
    provider_counts = checkpoint(records_per_provider(records))
    count_columns = provider_counts.columns[1:]
    roster = hospitals.selectExpr("medicare_id AS provnum", "true AS rostered").filter(
        F.isnotnull("provnum")
    )
    providers = (
        union_by_name([provider_counts, roster])
        .groupBy("provnum")
        .agg(
            *[or_default(F.max(name), 0).alias(name) for name in count_columns],
            (F.count("rostered") > 0).alias("rostered"),
        )
    )
    return providers.select(
        "provnum",
        *count_columns,
        percent(
            "record_count", provider_counts.agg(F.sum("record_count")).scalar()
        ).alias("percent_of_records"),
        "rostered",
        provider_counts.agg(F.count("*")).scalar().alias("providers"),
    )


def slot_count_reconciliation(records: DataFrame) -> DataFrame:
    """Count populated and empty values per diagnosis and procedure slot, and the resulting long-format rows.

    Slots are exploded only up to each record's last populated one. Every record is counted in slot 0, so
    empty slot counts are derived by subtraction.
    """
    families = {
        family.label: {"codes": family.codes, "details": family.details}
        for family in CODED_FAMILIES
    }
    exploded = records.select(stack("family", families)).selectExpr(
        "family", "posexplode_outer(arrays_zip(codes, details)) AS (seq, slot)"
    )
    has_code = F.isnotnull("slot.codes")
    has_detail = F.isnotnull("slot.details")
    conditions = {
        "code_and_detail": has_code & has_detail,
        "code_only": has_code & ~has_detail,
        "detail_only": ~has_code & has_detail,
    }
    counts = exploded.groupBy("family", or_default("seq", 0).alias("seq")).agg(
        F.count("*").alias("reached"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    all_slots = union_labelled(
        {
            family.label: records.sparkSession.range(
                family.size, numPartitions=1
            ).selectExpr("int(id) AS seq")
            for family in CODED_FAMILIES
        },
        "family",
    )
    slot_window = Window.partitionBy("family").orderBy("seq")
    record_count = F.first("reached").over(slot_window)
    long_rows = F.expr("code_and_detail + code_only")
    return (
        lookup_join(all_slots, counts)
        .fillna(0)
        .select(
            "family",
            "seq",
            record_count.alias("record_count"),
            *conditions,
            (record_count - long_rows - F.col("detail_only")).alias("neither"),
            long_rows.alias("long_rows"),
            (long_rows <= F.lag(long_rows).over(slot_window)).alias("falling"),
        )
    )


def procedure_date_exceptions(extracts: DataFrame) -> DataFrame:
    """Return procedures of current encounters whose date is missing, malformed or outside the stay."""
    dates = [
        parse_date("admdate").alias("admitted"),
        parse_date("disdate").alias("discharged"),
    ]
    encounters = current_encounters(
        extracts, *dates, PROCEDURES.codes, PROCEDURES.details
    )
    slots = unpivot_slots(
        encounters, PROCEDURES, [*ENCOUNTER_KEY, "admitted", "discharged"]
    )
    days_early = F.datediff("admitted", "performed")
    days_late = F.datediff("performed", "discharged")
    problem = (
        F.when(F.isnull("detail"), "missing")
        .when(F.isnull("performed"), "malformed")
        .when(days_early > 0, "before_admission")
        .when(days_late > 0, "after_discharge")
    )
    classified = slots.withColumn("performed", parse_date("detail")).select(
        *ENCOUNTER_KEY,
        "seq",
        F.col("code").alias("px"),
        F.col("detail").alias("date_text"),
        problem.alias("problem"),
        F.when(days_early > 0, days_early)
        .when(days_late > 0, days_late)
        .alias("days_outside"),
        F.when(F.isnull("detail"), F.col("admitted")).alias("imputed_date"),
    )
    return classified.filter(F.isnotnull("problem"))


def charge_reconciliation(extracts: DataFrame) -> DataFrame:
    """Reconcile the sum of each itemized encounter's detail charges with its total charge."""
    encounters = current_encounters(
        extracts,
        parse_number("totalclm").alias("totalclm"),
        CHARGES.codes,
        CHARGES.details,
    )
    amounts = F.transform(CHARGES.details, parse_number)
    itemized = encounters.filter(
        F.exists(CHARGES.details, lambda amount: parse_number(amount).isNotNull())
    )
    billed_codes = F.zip_with(
        CHARGES.codes, "amounts", lambda code, amount: F.when(amount.isNotNull(), code)
    )
    totals = itemized.withColumn("amounts", amounts).select(
        *ENCOUNTER_KEY,
        F.size(F.array_compact("amounts")).alias("charge_lines"),
        F.size(F.array_distinct(F.array_compact(billed_codes))).alias("revenue_codes"),
        array_sum("amounts").alias("line_total"),
        "totalclm",
    )
    outcome = F.when(F.isnull("totalclm"), "no_total").when(
        F.col("difference") == 0, "balanced"
    )
    return (
        totals.withColumn("line_total", snap_to_zero("line_total", MONEY_TOLERANCE))
        .withColumn(
            "difference", snap_to_zero(F.expr("totalclm - line_total"), MONEY_TOLERANCE)
        )
        .withColumn("outcome", outcome.otherwise("unbalanced"))
    )
