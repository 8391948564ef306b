"""Patient attributes and the manually maintained code lists that describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import percent
from wardline.functions.recodes import map_values
from wardline.functions.stays import standard_poa
from wardline.functions.values import or_default
from wardline.layout import DIAGNOSES
from wardline.operators.joins import broadcast_if_small, lookup_join
from wardline.operators.profiling import value_counts

# Report display name for each attribute column. Every attribute except sex has a code list.
ATTRIBUTE_NAMES = {
    "admsrc": "Admit Source",
    "admtype": "Admit Type",
    "paycode1": "Payer",
    "status": "Discharge Status",
    "race": "Race",
    "sex": "Sex",
}
SEX_LABELS = {"M": "Male", "F": "Female", "U": "Unknown"}

ATTRIBUTES = tuple(ATTRIBUTE_NAMES)
LISTED_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name != "sex")
DESCRIPTION_COLUMNS = tuple(f"{name}_description" for name in ATTRIBUTES)

_FIELD_KEY = ("field_name", "field_value")


def _attribute_lookup(lookups: DataFrame) -> DataFrame:
    attribute_codes = lookups.filter(F.col("list_name").isin(*LISTED_ATTRIBUTES))
    return attribute_codes.selectExpr(
        "list_name AS field_name", "code AS field_value", "description"
    )


def describe_records(
    records: DataFrame, lookups: DataFrame, organization: str
) -> DataFrame:
    """Standardize exempt POA values and enrich records with the organization name and attribute descriptions."""
    enriched_df = records.withColumns(
        {
            DIAGNOSES.details: F.transform(DIAGNOSES.details, standard_poa),
            "facility_name": F.lit(organization),
            "sex_description": map_values("sex", SEX_LABELS),
        }
    )
    lookups = broadcast_if_small(lookups)
    for name in LISTED_ATTRIBUTES:
        code_list = lookups.filter(F.col("list_name") == name)
        code_list = code_list.selectExpr(
            f"code AS {name}", f"description AS {name}_description"
        )
        enriched_df = lookup_join(enriched_df, code_list, [name])
    return enriched_df


def attribute_summary(
    records: DataFrame, lookups: DataFrame, organization: str
) -> DataFrame:
    """Compute case counts and percentages for each attribute code that has a description.

    Records are aggregated first, so the lookup join processes a few hundred rows rather than every record.
    """
    code_counts = value_counts(records, ATTRIBUTES).filter(F.isnotnull("field_value"))
    sex_label = F.when(
        F.col("field_name") == "sex", map_values("field_value", SEX_LABELS)
    )
    enriched_df = (
        lookup_join(code_counts, _attribute_lookup(lookups).distinct(), _FIELD_KEY)
        .withColumn("code_description", F.coalesce("description", sex_label))
        .filter(F.isnotnull("code_description"))
    )
    attribute_cases = F.sum("record_count").over(Window.partitionBy("field_name"))
    return enriched_df.select(
        F.lit(organization).alias("facility"),
        F.col("field_value").alias("code"),
        "code_description",
        F.col("record_count").alias("cases"),
        percent("record_count", attribute_cases).alias("percent_of_cases"),
        map_values("field_name", ATTRIBUTE_NAMES).alias("attribute_name"),
    )


def lookup_match_audit(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count matched and unmatched records per provider and code list, with the most frequent unmatched code."""
    code_counts = value_counts(records, LISTED_ATTRIBUTES, by=["provnum"])
    code_counts = lookup_join(
        code_counts,
        _attribute_lookup(lookups).select(*_FIELD_KEY).distinct(),
        _FIELD_KEY,
        marker="listed",
    )
    is_matched = F.col("listed")
    count = F.col("record_count")
    is_unmatched_code = ~is_matched & F.isnotnull("field_value")
    top_unmatched_code = F.min(
        F.when(is_unmatched_code, F.struct(-count, "field_value"))
    )["field_value"]
    return code_counts.groupBy("provnum", "field_name").agg(
        or_default(F.sum(F.when(is_matched, count)), 0).alias("matched"),
        or_default(F.sum(F.when(~is_matched, count)), 0).alias("unmatched"),
        F.count_if(is_unmatched_code).alias("unmatched_codes"),
        top_unmatched_code.alias("top_unmatched_code"),
        F.bool_and(is_matched).alias("passed"),
    )


def code_list_audit(
    extracts: DataFrame, metric_codes: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Find duplicate, incomplete or unused code list entries and count the submitted rows they affect.

    A code listed twice duplicates its records or trend rows, and one without a description drops
    them from reports. ``metric_codes`` holds the report code of each row in the metric sheets.
    """
    usage_counts = value_counts(extracts, LISTED_ATTRIBUTES).union(
        value_counts(metric_codes.toDF("metric"), ["metric"])
    )
    entries = (
        lookups.selectExpr(
            "list_name AS field_name", "code AS field_value", "description"
        )
        .groupBy(*_FIELD_KEY)
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("description").alias("descriptions"),
        )
    )
    problem = (
        F.when(F.col("listings") > 1, "listed_twice")
        .when(F.isnull("field_value"), "no_code")
        .when(F.col("descriptions") == 0, "no_description")
        .when(F.isnull("record_count"), "unused")
    )
    audit_df = lookup_join(entries, usage_counts).select(
        F.col("field_name").alias("list_name"),
        F.col("field_value").alias("code"),
        problem.alias("problem"),
        "listings",
        "descriptions",
        or_default("record_count", 0).alias("row_count"),
    )
    return audit_df.dropna(subset=["problem"])
