"""Test generic operators against standard windows, joins and brute-force results. All data is synthetic."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import create_df, rows
from wardline.errors import CheckFailed, InputError
from wardline.layout import CODED_FAMILIES, DIAGNOSES, FLAT_COLUMNS, RECORD_COLUMNS
from wardline.operators import (
    checks,
    columns,
    dedupe,
    joins,
    ordering,
    profiling,
    quantiles,
    records,
)
from wardline.operators.components import connected_components
from wardline.sources.encounters import load_extracts
from wardline.sources.tables import load_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 skewed rows: about half share one hot key and a sixth have a null key."""
    rng = random.Random(0)
    num_rows = 3_000
    return create_df(
        spark,
        key=[
            rng.choice(["hot", "hot", "hot", None, *[f"k{rng.randrange(400)}"] * 2])
            for _ in range(num_rows)
        ],
        place=rng.sample(range(-num_rows, num_rows), num_rows),
        value=[rng.choice([1, 1, 1, 2, None]) for _ in range(num_rows)],
    )


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_conforms_to_schema_and_reports_drift(spark):
    df = create_df(spark, extra=[1], b=["x"])
    assert rows(columns.conform_to_schema(df, ["a", "b"])) == [(None, "x")]
    assert columns.detect_schema_drift(df, ["a", "b"]) == {
        "absent": ["a"],
        "extra": ["extra"],
    }
    with pytest.raises(InputError, match="the sheet lacks the required columns a"):
        columns.require_columns(df, ["a", "b"], "the sheet")


def test_to_flat_restores_original_columns(spark, odd_dir):
    flat_df = load_table(spark, odd_dir, "encounter_extracts").select(
        "line_id", *FLAT_COLUMNS
    )
    assert rows(records.to_flat(load_extracts(spark, odd_dir), ["line_id"])) == rows(
        flat_df
    )


def test_trailing_null_markers_do_not_affect_record_equality(make_extracts):
    extracts = make_extracts(
        {"prdiag": "A"}, {"prdiag": "A", "secdx9": "NULL", "charge50": ""}
    )
    assert extracts.select(*RECORD_COLUMNS).distinct().count() == 1


def test_record_digest_distinguishes_shifted_and_concatenated_values(make_extracts):
    shifted = [
        {name: "x"}
        for name in ("pcn", "mrn", "paycode1", "prdiag", "secdx1", "prdiagpoa")
    ]
    concatenated = [
        {"pcn": f"x{separator}y"} for separator in ("", "|", "\x00", "ÿ", "\ufffd")
    ]
    extracts = make_extracts({"pcn": "x", "mrn": "y"}, *shifted, *concatenated)
    assert (
        extracts.select(records.record_digest()).distinct().count() == extracts.count()
    )


def test_unpivot_and_pivot_round_trip(spark, odd_dir):
    extracts = load_extracts(spark, odd_dir)
    long_df = records.unpivot_slots(
        extracts, DIAGNOSES, ["line_id", F.lit("dx").alias("family")]
    )
    slots = F.sort_array(
        F.collect_list(F.struct("family", "seq", "code", "detail"))
    ).alias("slots")
    wide_df = (
        long_df.groupBy("line_id")
        .agg(slots)
        .withColumns(records.pivot_slots("slots", CODED_FAMILIES))
    )
    assert rows(wide_df, "line_id", "dx_codes") == rows(
        extracts.filter("size(dx_codes) > 0"), "line_id", "dx_codes"
    )
    assert rows(records.unpivot_slots(wide_df, DIAGNOSES, ["line_id"])) == rows(
        long_df.drop("family")
    )


def test_keep_last_returns_entire_latest_row_and_groups_null_keys(spark):
    df = create_df(
        spark,
        key=["a", "a", None, None],
        batch=[2, 1, 1, 1],
        line=[1, 9, 3, 4],
        value=[None, "old", "x", "y"],
    )
    latest_df = dedupe.keep_last(df, ["key"], ["batch", "line"], sent=F.count("*"))
    assert rows(latest_df) == [(None, 1, 4, "y", 2), ("a", 2, 1, None, 2)]


def test_duplicates_are_counted_by_row_and_by_key(spark):
    df = create_df(spark, key=["k", "k", "k"], value=["a", "a", "b"])
    assert rows(dedupe.duplicate_counts(dedupe.count_copies(df), ["key"])) == [
        (3, 2, 1, 2, 1, False)
    ]
    assert rows(dedupe.drop_full_duplicates(df, F.concat(*df.columns), ["key"])) == [
        ("k",),
        ("k",),
    ]


def test_lookup_join_matches_nulls_fans_out_duplicates_and_supports_audit(spark):
    df = create_df(spark, code=["a", "b", None])
    lookup_df = create_df(spark, code=["a", "a", None], label=["one", "two", None])
    joined_df = joins.lookup_join(df, lookup_df, marker="found")
    assert rows(joined_df) == [
        (None, None, True),
        ("a", "one", True),
        ("a", "two", True),
        ("b", None, False),
    ]
    assert checks.join_audit(joined_df, ["found"]) == {
        "found": {"matched": 3, "unmatched": 1}
    }
    assert rows(joins.matched_rows(df, lookup_df, ["code"])) == [(None,), ("a",)]
    assert rows(joins.unmatched_rows(df, lookup_df, ["code"])) == [("b",)]
    with pytest.raises(ValueError):
        joins.lookup_join(df, lookup_df.select("label"))


def test_salted_join_matches_unsalted_join_and_reduces_skew(
    skewed, small_hot_keys, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    key_counts = (
        skewed.filter("place > 0").groupBy("key").agg(F.count("*").alias("size"))
    )
    unsalted_df = joins.lookup_join(skewed, key_counts)
    salted_df = joins.salted_join(skewed, key_counts, ["key"])
    assert rows(salted_df) == rows(unsalted_df)
    assert largest_partition_share(unsalted_df) > 0.45
    assert largest_partition_share(salted_df) < 0.25


def test_salted_join_distributes_identical_rows_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    duplicates = spark.range(64_000, numPartitions=64).selectExpr(
        "IF(id >= 0, 'hot', NULL) AS key"
    )
    assert (
        largest_partition_share(
            joins.salted_join(
                duplicates, create_df(spark, key=["hot"], value=[1]), ["key"]
            )
        )
        < 0.3
    )


def test_salt_count_scales_with_hot_key_size(spark):
    df = spark.range(320_000).selectExpr(
        "IF(id < 105000, -1, IF(id < 120000, -2, id % 50)) AS key"
    )
    assert joins.find_hot_keys(df, ["key"]) == {'{"key":-1}': 11, '{"key":-2}': 2}


def test_measured_join_uses_either_broadcast_or_salting(
    skewed, small_hot_keys, monkeypatch, capsys
):
    key_counts = skewed.groupBy("key").count()
    for max_bytes, should_broadcast in ((10**6, True), (10, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = joins.measured_join(skewed, key_counts, ["key"])
        joined_df.explain()
        plan = capsys.readouterr().out
        assert ("Broadcast" in plan, "explode" in plan) == (
            should_broadcast,
            not should_broadcast,
        )
        assert rows(joined_df) == rows(joins.lookup_join(skewed, key_counts))


def test_lookup_is_broadcast_only_within_size_limit(
    skewed, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for max_bytes, strategy in ((10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin")):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        joins.lookup_join(
            skewed, joins.broadcast_if_small(skewed.select("place"))
        ).explain()
        assert strategy in capsys.readouterr().out


@pytest.mark.parametrize("hot_key_rows", [2, 1_000])
def test_only_unmatched_scaffold_rows_are_filled(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    facts = create_df(spark, key=["a", "a", "stray"], value=[None, 5, 7])
    filled_df = joins.fill_gaps(
        create_df(spark, key=["a", "gap"]), facts, ["key"], {"value": 0}, "found"
    )
    assert rows(filled_df) == [("a", None, True), ("a", 5, True), ("gap", 0, False)]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(skewed, configure, keys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    order_by = [F.desc_nulls_last("value"), "place"]
    window = Window.partitionBy(*keys)
    numbered_df = skewed.withColumn("n", F.row_number().over(window.orderBy(*order_by)))
    assert rows(ordering.number_rows(skewed, keys, order_by, "n")) == rows(numbered_df)
    totals = skewed.select(
        "*", F.sum("place").over(window.orderBy(*order_by)), F.sum("place").over(window)
    )
    assert rows(ordering.running_total(skewed, keys, order_by, "place")) == rows(totals)


@pytest.mark.parametrize("width", [1, 7, 300, 10_000])
def test_blocked_order_matches_window_functions_at_any_block_width(skewed, width):
    order = ordering.BlockedOrder(["key"], ["place"], F.floor(F.col("place") / width))
    window = Window.partitionBy("key").orderBy("place")
    previous = F.lag("value").over(window)
    assert rows(order.with_previous(skewed, "value", "previous")) == rows(
        skewed.select("*", previous)
    )
    flagged_df = skewed.withColumn(
        "opens",
        (F.row_number().over(window) == 1) | ~previous.eqNullSafe(F.col("value")),
    )
    expected_runs = flagged_df.select(*skewed.columns, F.count_if("opens").over(window))
    assert rows(order.number_runs(skewed, "value", "run")) == rows(expected_runs)


def test_equal_frequency_blocks_are_ordered_and_balanced_on_skewed_values(spark):
    ids = spark.range(20_000).selectExpr(
        "IF(id < 15000, id, id * 400000000000000) AS number"
    )
    blocks = rows(
        ids.groupBy(ordering.equal_frequency_blocks(ids, "number")).agg(
            F.min("number"), F.max("number"), F.count("*")
        )
    )
    assert all(
        block[2] < next_block[1] for block, next_block in zip(blocks, blocks[1:])
    )
    assert max(size for *_, size in blocks) < 20_000 / 12


def test_fill_calendar_fills_gaps_within_per_key_date_range(spark):
    counts = create_df(
        spark,
        key=["a", "a", "b"],
        day=[date(2022, 12, 1), date(2023, 2, 1), date(2020, 1, 1)],
        n=[1, 2, 3],
    )
    assert rows(ordering.fill_calendar(counts, ["key"], "day", "month")) == [
        ("a", date(2022, 12, 1), 1),
        ("a", date(2023, 1, 1), 0),
        ("a", date(2023, 2, 1), 2),
        ("b", date(2020, 1, 1), 3),
    ]


def test_quantiles_from_value_counts_match_numpy(spark):
    values = [1, 2, 4, 8, 100]
    counts = [3, 1, 1, 4, 1]
    probabilities = [0, 0.25, 0.4, 0.5, 0.95, 1]
    cumulative_df = quantiles.with_cumulative_counts(
        create_df(spark, value=values, copies=counts), [], "value", "copies"
    )
    actual = cumulative_df.agg(
        *[quantiles.quantile("value", "copies", p) for p in probabilities]
    ).first()
    assert list(actual) == pytest.approx(
        np.quantile(np.repeat(values, counts), probabilities)
    )


def test_date_quartiles_are_interpolated(spark):
    dates = create_df(spark, day=[date(1970, 1, 1), date(1970, 1, 2), None])
    expected = (3, 2, date(1970, 1, 1), date(1970, 1, 2), 0.5, 0.25, 0.5, 0.75)
    assert rows(profiling.describe_dates(dates, F.col("day"))) == [expected]


def test_reconcile_counts_reports_mismatches():
    checks.reconcile_counts({"rows": 3, "other": 1}, {"rows": 3})
    with pytest.raises(CheckFailed, match="rows: 2 instead of 3"):
        checks.reconcile_counts({"rows": 2}, {"rows": 3})


def test_connected_components_on_chain_star_and_random_graphs(spark, small_hot_keys):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(60)]
    star_edges = [(300, node) for node in range(200, 400)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (900, 900)]
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    df = create_df(
        spark, one=[src for src, _ in edges], other=[dst for _, dst in edges]
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert rows(connected_components(df, "one", "other")) == expected
