"""Detect deliveries that are anomalous relative to their provider's baseline.

Each score is the signed square root of a deviance, so it is approximately standard normal for a
typical delivery, even with few rows. An overdispersion adjustment for normal drift keeps very large
providers from being flagged for differences that are statistically significant but negligible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.values import is_malformed, or_default, parse_date, parse_number
from wardline.layout import HEADER_COLUMNS, HEADER_DATES, SLOT_ARRAYS
from wardline.operators.joins import lookup_join, never_broadcast, null_safe_join
from wardline.plans.review.attributes import ATTRIBUTES
from wardline.workspace import checkpoint

VOLUME_DRIFT = 0.1
SHARE_DRIFT = 0.05

# A month is covered if it reaches this fraction of the extract's peak monthly row count; the rest are late arrivals.
COVERED_SHARE = 1 / 3

_UNDATED = "undated"
_FILLED_SLOT = "filled slot"
_DELIVERY_KEY = ("provnum", "batch_no")
_FEATURE_KEY = ("aspect", "trait")


def _row_features() -> Column:
    """Unpivot a row into features: discharge month, missing or malformed header fields, and code values."""
    parsers = {**dict.fromkeys(HEADER_DATES, parse_date), "totalclm": parse_number}
    codes = {
        **{name: F.col(name) for name in ATTRIBUTES},
        "prdiag category": F.substring("prdiag", 1, 3),
    }
    features = [
        (
            "volume",
            or_default(
                F.trunc(parse_date("disdate"), "month").cast("string"), _UNDATED
            ),
        ),
        *[
            ("fill", F.when(F.isnull(name), f"{name} missing"))
            for name in HEADER_COLUMNS
        ],
        *[
            ("fill", F.when(is_malformed(name, parse), f"{name} malformed"))
            for name, parse in parsers.items()
        ],
        *[("mix", F.concat(F.lit(f"{name} "), code)) for name, code in codes.items()],
    ]
    return F.stack(
        F.lit(len(features)),
        *[expr for aspect, feature in features for expr in (F.lit(aspect), feature)],
    )


def _count_filled_slots(extracts: DataFrame) -> DataFrame:
    """Count non-null values per delivery and slot column. Slots are sparse, so this is cheaper than counting nulls."""
    slots = extracts.select(
        *_DELIVERY_KEY, F.posexplode(F.array(*SLOT_ARRAYS)).alias("array_no", "slots")
    )
    slots = slots.select(
        *_DELIVERY_KEY, "array_no", F.posexplode("slots").alias("place", "slot")
    )
    counts = (
        slots.filter(F.isnotnull("slot"))
        .groupBy(*_DELIVERY_KEY, "array_no", "place")
        .agg(F.count("*").alias("rows"))
    )
    slot_name = F.lit([list(columns) for columns in SLOT_ARRAYS.values()])[
        F.col("array_no")
    ][F.col("place")]
    return counts.select(
        *_DELIVERY_KEY,
        F.lit(_FILLED_SLOT).alias("aspect"),
        slot_name.alias("trait"),
        "rows",
    )


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    log_term = or_default(observed * F.log(F.try_divide(observed, expected)), 0.0)
    return F.greatest(2 * (log_term - observed + expected), F.lit(0.0))


def _months_per_extract(monthly_counts: DataFrame) -> DataFrame:
    """Return each extract's sequence number (``turn``) and number of ``months`` covered, independent of its size.

    An extract that covers fewer months than the median is assumed to be missing data.
    """
    dated_rows = F.sum(F.when(F.col("trait") != _UNDATED, F.col("rows"))).alias("rows")
    max_monthly_rows = F.max("rows").over(Window.partitionBy("batch_no"))
    coverage = (
        monthly_counts.groupBy("batch_no", "trait")
        .agg(dated_rows)
        .withColumn("covered", F.col("rows") >= COVERED_SHARE * max_monthly_rows)
        .groupBy("batch_no")
        .agg(F.count_if("covered").alias("months"))
    )
    return coverage.select(
        "batch_no",
        F.row_number().over(Window.orderBy("batch_no")).alias("turn"),
        F.greatest(
            "months", F.floor(F.median("months").over(Window.partitionBy())), F.lit(1)
        ).alias("months"),
    )


def _volume_scores(
    delivery_sizes: DataFrame, coverage: DataFrame, overlap: float
) -> DataFrame:
    """Score each delivery's row count against the provider's median rows per month, including missing deliveries."""
    provider_window = Window.partitionBy("provnum")
    received = delivery_sizes.join(coverage, "batch_no").select(
        "provnum",
        F.col("row_count").alias("rows_sent"),
        F.col("turn").alias("sent"),
        F.median(F.col("row_count") / F.col("months"))
        .over(provider_window)
        .alias("monthly_rows"),
        F.sum("months").over(provider_window).alias("all_months"),
        F.lead("turn", default=coverage.count() + 1)
        .over(provider_window.orderBy("turn"))
        .alias("next"),
    )
    deliveries = received.withColumn(
        "turn", F.explode(F.sequence("sent", F.col("next") - 1))
    ).join(coverage, "turn")
    observed = F.col("row_count")
    expected = F.greatest("expected_rows", F.lit(0.5))
    # The expected count for a long extract is itself uncertain when estimated from a few short ones.
    baseline_uncertainty = (
        overlap
        * F.col("months")
        / F.greatest(F.col("all_months") - F.col("months"), F.lit(1))
    )
    score = F.signum(observed - expected) * F.sqrt(
        _poisson_deviance(observed, expected)
        / (1 + baseline_uncertainty + VOLUME_DRIFT**2 * expected)
    )
    deliveries = deliveries.selectExpr(
        "*",
        "IF(turn = sent, rows_sent, 0) AS row_count",
        "monthly_rows * months AS expected_rows",
    )
    return deliveries.select(
        *_DELIVERY_KEY, "row_count", "expected_rows", score.alias("volume_score")
    )


def _feature_shares(feature_counts: DataFrame, delivery_sizes: DataFrame) -> DataFrame:
    """Return row counts per feature and delivery, with the provider's total count and median share.

    A feature's absence is unusual only if it occurs in at least half of the provider's deliveries. Only
    those features are zero-filled, which avoids joining rare invalid codes to every delivery.
    """
    provider_window = Window.partitionBy("provnum")
    comparable = delivery_sizes.withColumn(
        "other_rows", F.sum("row_count").over(provider_window) - F.col("row_count")
    )
    comparable = comparable.filter("other_rows > 0")
    feature_totals = feature_counts.groupBy("provnum", *_FEATURE_KEY).agg(
        F.sum("rows").alias("trait_rows"), F.count("*").alias("seen")
    )
    feature_totals = lookup_join(
        feature_totals, delivery_sizes.groupBy("provnum").count()
    ).withColumn("regular", F.expr("2 * seen >= count"))
    feature_totals = never_broadcast(feature_totals)
    feature_counts = never_broadcast(feature_counts)

    frequent = lookup_join(
        null_safe_join(comparable, feature_totals.filter("regular"), ["provnum"]),
        feature_counts,
    ).fillna({"rows": 0})
    median = F.median(F.expr("rows / row_count")).over(
        Window.partitionBy("provnum", *_FEATURE_KEY)
    )
    rare = null_safe_join(
        feature_counts, feature_totals.filter("NOT regular"), ["provnum", *_FEATURE_KEY]
    )
    rare = null_safe_join(rare, comparable, _DELIVERY_KEY).withColumn(
        "median_share", F.lit(0.0)
    )
    return frequent.withColumn("median_share", median).unionByName(rare)


def _distribution_scores(features: DataFrame, overlap: float) -> DataFrame:
    """Return each delivery's most anomalous fill-rate and code-mix features versus the provider's other deliveries."""
    share = F.expr("rows / row_count")
    other_share = F.expr("(trait_rows - rows) / other_rows")
    # One bad delivery skews the pooled share of the other deliveries, and the median is noisy for small
    # deliveries, so treat any share between the two as normal.
    features = features.withColumn(
        "usual_share", F.sort_array(F.array(share, other_share, "median_share"))[1]
    )
    delivery_size = F.col("row_count")
    baseline_size = F.col("other_rows") / overlap
    baseline_share = F.col("usual_share")
    pooled = (delivery_size * share + baseline_size * baseline_share) / (
        delivery_size + baseline_size
    )
    deviance = sum(
        size
        * (
            _poisson_deviance(proportion, pooled)
            + _poisson_deviance(1 - proportion, 1 - pooled)
        )
        for size, proportion in (
            (delivery_size, share),
            (baseline_size, baseline_share),
        )
    )
    dispersion = 1 + SHARE_DRIFT**2 / (1 / delivery_size + 1 / baseline_size)
    features = features.withColumn(
        "score", F.signum(share - baseline_share) * F.sqrt(deviance / dispersion)
    )
    score = F.col("score")
    is_slot = F.col("aspect") == _FILLED_SLOT
    # A slot's missing-value score is the negation of its filled-value score.
    slot_overrides = {
        "aspect": F.lit("fill"),
        "trait": F.concat("trait", F.lit(" missing")),
        "score": 0 - score,
    }
    features = features.withColumns(
        {
            name: F.when(is_slot, value).otherwise(F.col(name))
            for name, value in slot_overrides.items()
        }
    )

    def select_top_anomaly(aspect: str) -> Column:
        candidate = F.struct(
            F.abs(score),
            F.col("trait").alias(f"{aspect}_trait"),
            score.alias(f"{aspect}_score"),
        )
        return F.max(F.when(F.col("aspect") == aspect, candidate)).alias(aspect)

    return (
        features.groupBy(*_DELIVERY_KEY)
        .agg(select_top_anomaly("fill"), select_top_anomaly("mix"))
        .select(
            *_DELIVERY_KEY,
            "fill.fill_trait",
            "fill.fill_score",
            "mix.mix_trait",
            "mix.mix_score",
        )
    )


def score_deliveries(
    extracts: DataFrame, threshold: float = 4.0, overlap: float = 2
) -> DataFrame:
    """Return signed volume, fill-rate and code-mix scores per provider and extract, from its first delivery onward.

    Fill rates cover every layout column. ``reasons`` lists the aspects whose absolute score exceeds ``threshold``.
    ``overlap`` is the number of deliveries a stay typically appears in; these repeats are not independent observations.
    """
    features = extracts.select(
        *_DELIVERY_KEY, _row_features().alias(*_FEATURE_KEY)
    ).filter(F.isnotnull("trait"))
    feature_counts = features.groupBy(*_DELIVERY_KEY, *_FEATURE_KEY).agg(
        F.count("*").alias("rows")
    )
    feature_counts = checkpoint(
        feature_counts.unionByName(_count_filled_slots(extracts))
    )
    monthly_counts = feature_counts.filter("aspect = 'volume'")
    delivery_sizes = monthly_counts.groupBy(*_DELIVERY_KEY).agg(
        F.sum("rows").alias("row_count")
    )
    volume_scores = _volume_scores(
        delivery_sizes, checkpoint(_months_per_extract(monthly_counts)), overlap
    )
    scored = lookup_join(
        volume_scores,
        _distribution_scores(
            _feature_shares(
                feature_counts.filter("aspect != 'volume'"), delivery_sizes
            ),
            overlap,
        ),
    )
    flagged_aspects = [
        F.when(F.abs(f"{aspect}_score") > threshold, aspect)
        for aspect in ("volume", "fill", "mix")
    ]
    reasons = F.nullif(F.concat_ws(", ", *flagged_aspects), F.lit(""))
    return scored.withColumns({"reasons": reasons, "anomalous": reasons.isNotNull()})
