"""Assemble a submission split into a discharge file and long-format diagnosis and procedure files.

The three files are combined once into a table with one row per encounter. The assembled records,
rejected rows, coverage and duplicate counts are all derived from that table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wardline.functions.measures import percent
from wardline.functions.recodes import map_values
from wardline.functions.values import or_default, parse_integer
from wardline.layout import CODED_FAMILIES, ENCOUNTER_KEY, RECORD_COLUMNS, UNKNOWN_PAYER
from wardline.operators import joins
from wardline.operators.columns import stack, union_by_name, union_labelled
from wardline.operators.dedupe import count_copies, repartition_by_row_count
from wardline.operators.joins import lookup_join, salted_join
from wardline.operators.ordering import BlockedOrder
from wardline.operators.records import pivot_slots, with_empty_slots
from wardline.workspace import configured, run_concurrently, stage

# "Unknown" codes used as defaults for null header values.
HEADER_DEFAULTS = {"admsrc": "9", "admtype": "9", "paycode1": UNKNOWN_PAYER}

# The minimum percentage of discharges expected to have diagnoses and procedures.
EXPECTED_COVERAGE = {"dx": 99, "px": 60}
EXPECTED_POA_PERCENT = 90
FILLED_POA = ("Y", "1")

DISCHARGES = "discharges"

# Spark sorts with a cheap prefix comparison on the first key, and encounter numbers tie far less often than providers.
_SORTED_KEY = ENCOUNTER_KEY[::-1]
_SEQUENCE_KEY = (*_SORTED_KEY, "family", "sequence_text")

# By default, collect_list falls back to sort-based aggregation beyond 128 groups per task.
# Each encounter's list is small, so many more fit in memory.
_GATHERED_IN_MEMORY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    2**15,
)


def union_children(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Union diagnoses and procedures under a common schema, labelled by ``family``."""
    columns = (*ENCOUNTER_KEY, "sequence_text", "code", "detail")
    families = {
        "dx": diagnoses.select(*ENCOUNTER_KEY, "dxsqn", "dx", "dxpoa").toDF(*columns),
        "px": procedures.select(*ENCOUNTER_KEY, "prcsqn", "prccode", "prcdate").toDF(
            *columns
        ),
    }
    return union_labelled(families, "family")


@dataclass(frozen=True)
class SplitSubmission:
    """The distinct rows of a submission, each with its number of ``copies``.

    ``is_header`` marks one row in each group of discharges that are identical once defaults are applied.
    """

    discharges: DataFrame
    children: DataFrame

    @classmethod
    def of(
        cls,
        discharges: DataFrame,
        diagnoses: DataFrame,
        procedures: DataFrame,
        discharge_rows: int | None = None,
        child_rows: int | None = None,
    ) -> SplitSubmission:
        """Build a submission from its three files. Row counts size the partitions and are computed if omitted."""
        partition_cols = [
            name for name in discharges.columns if name not in HEADER_DEFAULTS
        ]
        header_cols = [
            *partition_cols,
            *[or_default(name, default) for name, default in HEADER_DEFAULTS.items()],
        ]
        is_header = (
            F.row_number().over(
                Window.partitionBy(*header_cols).orderBy(*HEADER_DEFAULTS)
            )
            == 1
        )
        children = count_copies(
            repartition_by_row_count(
                union_children(diagnoses, procedures), _SEQUENCE_KEY, child_rows
            )
        )
        distinct_discharges = count_copies(
            repartition_by_row_count(discharges, partition_cols, discharge_rows)
        )
        return cls(distinct_discharges.withColumn("is_header", is_header), children)

    def staged(self) -> SplitSubmission:
        """Return a materialized copy of the submission so that downstream tables do not rescan the source files."""
        steps = [
            partial(stage, df, "submission") for df in (self.discharges, self.children)
        ]
        return SplitSubmission(*run_concurrently(self.children.sparkSession, *steps))

    @property
    def headers(self) -> DataFrame:
        """The header of each assembled record, with defaults applied."""
        return (
            self.discharges.filter("is_header")
            .drop("copies", "is_header")
            .fillna(HEADER_DEFAULTS)
        )


def _slot_limit() -> Column:
    return map_values(
        "family", {family.label: family.size for family in CODED_FAMILIES}
    )


def _with_sequence_number(children: DataFrame) -> DataFrame:
    return children.withColumn("number", parse_integer("sequence_text"))


def _filter_valid_sequences(children: DataFrame) -> DataFrame:
    return _with_sequence_number(children).filter(
        F.col("number").between(1, _slot_limit())
    )


def _slot(claim: Column) -> Column:
    return F.struct(claim.family.alias("family"), claim.seq.alias("seq"))


def build_encounter_table(submission: SplitSubmission) -> DataFrame:
    """Build a table with one row per encounter key found in any of the three files.

    Each row has the slot arrays of non-conflicting children, the conflicting slots (``disputed``), the number
    of assembled ``records``, and ``dx`` and ``px`` flags for children with a valid sequence number.
    ``<file>_copies`` and ``<file>_variants`` are each file's total and distinct row counts.
    ``<family>_sequences`` counts distinct ``sequence_text`` values and ``<family>_conflicts`` counts those with
    conflicting rows. Children are pre-aggregated to one row per sequence before ``collect_list``, so even a hot
    key's list is not much longer than the number of slots in the layout.
    """
    sequences = submission.children.groupBy(*_SEQUENCE_KEY).agg(
        F.min("code").alias("code"),
        F.min("detail").alias("detail"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
    )
    seq_number = parse_integer("sequence_text")
    has_conflict = F.col("variants") > 1
    slot_entry = F.struct(
        "family",
        (seq_number - 1).alias("seq"),
        "code",
        "detail",
        has_conflict.alias("contested"),
    )
    sequences = sequences.withColumn(
        "claim", F.when(seq_number.between(1, _slot_limit()), slot_entry)
    )
    discharges = submission.discharges.selectExpr(
        *ENCOUNTER_KEY,
        f"'{DISCHARGES}' AS family",
        "copies",
        "1L AS variants",
        "is_header",
    )

    def sum_for_family(family: str, value: Column) -> Column:
        return F.sum(F.when(F.col("family") == family, value.cast("long")).otherwise(0))

    agg_exprs = {
        "records": F.count_if("is_header"),
        "claims": F.sort_array(F.array_distinct(F.collect_list("claim"))),
    }
    for family in (DISCHARGES, *EXPECTED_COVERAGE):
        agg_exprs |= {
            f"{family}_{name}": sum_for_family(family, F.col(name))
            for name in ("copies", "variants")
        }
    for label in EXPECTED_COVERAGE:
        agg_exprs |= {
            f"{label}_sequences": sum_for_family(label, F.lit(1)),
            f"{label}_conflicts": sum_for_family(label, has_conflict),
        }
        agg_exprs[label] = sum_for_family(label, F.isnotnull("claim")) > 0
    encounters = union_by_name([sequences, discharges]).groupBy(*_SORTED_KEY)
    encounters = encounters.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])

    def is_conflicting(entry: Column, index: Column) -> Column:
        return entry.contested | (_slot(entry) == _slot(F.get("claims", index + 1)))

    non_conflicting = F.filter(
        "claims", lambda entry: ~F.array_contains("disputed", _slot(entry))
    )
    return (
        encounters.withColumn(
            "disputed", F.transform(F.filter("claims", is_conflicting), _slot)
        )
        .withColumn(
            "claims",
            F.when(F.size("disputed") > 0, non_conflicting).otherwise(F.col("claims")),
        )
        .withColumns(pivot_slots("claims", CODED_FAMILIES))
        .drop("claims")
    )


def _is_orphaned_or_conflicting() -> Column:
    return (F.col("records") == 0) | (F.size("disputed") > 0)


@dataclass(frozen=True)
class Assembly:
    """A submission, its materialized encounter table and the two size metrics used to choose join strategies."""

    submission: SplitSubmission
    encounters: DataFrame
    most_records: int
    troubled_bytes: int

    @classmethod
    def of(cls, submission: SplitSubmission) -> Assembly:
        """Materialize the encounter table, collecting size metrics during the write. Prefer a ``staged`` submission."""
        observation = Observation()
        row_bytes = F.octet_length(
            F.to_json(F.struct(*ENCOUNTER_KEY, "records", "disputed"))
        )
        encounters = build_encounter_table(submission).observe(
            observation,
            or_default(F.max("records"), 0).alias("most_records"),
            or_default(
                F.sum(F.when(_is_orphaned_or_conflicting(), row_bytes)), 0
            ).alias("troubled_bytes"),
        )
        with configured(encounters.sparkSession, *_GATHERED_IN_MEMORY):
            return cls(submission, stage(encounters, "encounters"), **observation.get)

    def records(self) -> DataFrame:
        """Return one record per distinct header, with sequence n in slot n - 1. Conflicting slots are left empty."""
        hot_keys = {} if self.most_records < joins.HOT_KEY_ROWS else None
        assembled = salted_join(
            self.submission.headers, self.encounters, ENCOUNTER_KEY, hot=hot_keys
        )
        return with_empty_slots(assembled).select(*RECORD_COLUMNS)

    def rejected_rows(self) -> DataFrame:
        """Return the distinct child rows rejected during assembly, each with its reason and number of copies."""
        children = _with_sequence_number(self.submission.children)
        seq_number = F.col("number")
        flagged_keys = self.encounters.filter(_is_orphaned_or_conflicting()).select(
            *ENCOUNTER_KEY, "records", "disputed"
        )
        if self.troubled_bytes <= joins.MAX_BROADCAST_BYTES:
            joined = lookup_join(children, F.broadcast(flagged_keys), ENCOUNTER_KEY)
        else:
            joined = salted_join(children, flagged_keys, ENCOUNTER_KEY)
        reason = (
            F.when(seq_number.isNull(), "bad_sequence")
            .when(seq_number < 1, "below_one")
            .when(seq_number > _slot_limit(), "over_limit")
            .when(
                F.array_contains(
                    "disputed", F.struct("family", (seq_number - 1).alias("seq"))
                ),
                "conflict",
            )
            .when(F.col("records") == 0, "orphan")
        )
        rejected = joined.select(
            *self.submission.children.columns[:-1], reason.alias("reason"), "copies"
        )
        return rejected.filter("reason IS NOT NULL")

    def coverage(self) -> DataFrame:
        """Compute the submission's ``child_coverage`` from the encounter table."""
        return _provider_coverage(
            self.encounters.withColumnRenamed(f"{DISCHARGES}_variants", "rows")
        )

    def records_per_key(self) -> DataFrame:
        """Return the number of assembled ``records`` for each key that has at least one."""
        return self.encounters.filter("records > 0").select(*ENCOUNTER_KEY, "records")


def child_coverage(discharges: DataFrame, children: DataFrame) -> DataFrame:
    """Compute child coverage of the distinct ``discharges`` per provider and family, with match and orphan counts."""
    discharges = discharges.select(*ENCOUNTER_KEY)
    children = _filter_valid_sequences(children).select(*ENCOUNTER_KEY, "family")
    encounters = (
        union_by_name([discharges, children])
        .groupBy(*ENCOUNTER_KEY)
        .agg(
            F.count_if(F.col("family").isNull()).alias("rows"),
            *[
                F.bool_or(F.col("family").eqNullSafe(label)).alias(label)
                for label in EXPECTED_COVERAGE
            ],
        )
    )
    return _provider_coverage(encounters)


def _provider_coverage(encounters: DataFrame) -> DataFrame:
    families = stack(
        "family", {label: {"has_child": label} for label in EXPECTED_COVERAGE}
    )
    has_child = F.col("has_child")
    row_count = F.col("rows")
    provider_stats = (
        encounters.select("provnum", "rows", families)
        .groupBy("provnum", "family")
        .agg(
            F.sum(row_count).alias("discharges"),
            F.count_if(has_child).alias("child_encounters"),
            percent(F.count_if(has_child), F.sum(row_count)).alias("coverage_percent"),
            F.sum(F.when(has_child, row_count).otherwise(0)).alias("matched"),
            F.sum(F.when(has_child, 0).otherwise(row_count)).alias("unmatched"),
            F.count_if(has_child & (row_count == 0)).alias("orphan_encounters"),
        )
    )
    passed = F.col("child_encounters") * 100 >= F.col("discharges") * map_values(
        "family", EXPECTED_COVERAGE
    )
    return provider_stats.filter("discharges > 0").withColumn("passed", passed)


def count_child_rows(submission: SplitSubmission) -> DataFrame:
    """Count distinct child ``rows`` per provider, family, sequence number ``seq`` and, for diagnoses, ``poa``."""
    poa = F.when(F.col("family") == "dx", F.col("detail")).alias("poa")
    grouped = submission.children.groupBy(
        "provnum", "family", parse_integer("sequence_text").alias("seq"), poa
    )
    return grouped.agg(F.count("*").alias("rows"))


def sequence_profile(child_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_child_rows`` output by family and sequence number.

    Counts that increase with the sequence number suggest a faulty export.
    """
    counts = child_counts.groupBy("family", "seq").agg(F.sum("rows").alias("row_count"))
    family_stats = counts.groupBy("family").agg(
        F.sum("row_count").alias("rows"), F.max("seq").alias("max_seq")
    )
    seq = F.col("seq")
    # A faulty export can put a row number in this column, so its cardinality may be as high as the row count.
    order = BlockedOrder(
        ["family"], ["seq"], block=or_default(F.shiftright(seq, 15), -(2**31))
    )
    lagged_counts = order.with_previous(
        counts, F.when(seq > 0, F.col("row_count")), "previous_count"
    )
    return lookup_join(lagged_counts, family_stats, ["family"]).select(
        "family",
        "seq",
        "row_count",
        (F.col("row_count") / F.col("rows")).alias("fraction"),
        "max_seq",
        or_default(seq > _slot_limit(), False).alias("over_limit"),
        (F.col("row_count") <= F.col("previous_count")).alias("falling"),
    )


def poa_fill_rate(diagnoses: DataFrame) -> DataFrame:
    """Compute each provider's fraction of distinct diagnosis rows submitted with POA ``Y`` or ``1``."""
    poa, row_count = F.col("dxpoa"), F.count("*")
    filled_count = F.count_if(poa.isin(*FILLED_POA))
    return (
        diagnoses.distinct()
        .groupBy("provnum")
        .agg(
            row_count.alias("diagnoses"),
            filled_count.alias("poa_filled"),
            F.count_if(poa == "E").alias("poa_e"),
            F.count_if(poa.isNull()).alias("poa_missing"),
            (filled_count / row_count).alias("fill_rate"),
            (filled_count * 100 >= row_count * EXPECTED_POA_PERCENT).alias("passed"),
        )
    )
