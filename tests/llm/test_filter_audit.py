import random
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    collect_sorted_rows,
    fetch_sql_rows,
    with_conflicting_columns,
)
from wardline.llm import queries, sql
from wardline.llm.filter_audit import (
    ExactDuplicateFilter,
    LossCategories,
    audit_filters,
)
from wardline.llm.shapley import shapley_coefficients


def brute_force_audit(docs, filter_names):
    """Compute the expected audit of ``(part, failed_filters, is_good)`` rows by applying every filter permutation."""
    steps = []
    for part in {part for part, *_ in docs}:
        part_docs = [
            (failed, is_good) for doc_part, failed, is_good in docs if doc_part == part
        ]
        for order in permutations(filter_names):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                dropped, remaining = (
                    [doc for doc in remaining if (name in doc[0]) is fails]
                    for fails in (True, False)
                )
                failing = [failed for failed, _ in part_docs if name in failed]
                counts = (
                    len(remaining),
                    len(dropped),
                    len(failing) - len(dropped),
                    failing.count(name),
                    sum(g for _, g in dropped),
                )
                steps.append((part, "".join(order), step, *counts, name))
    shapley_totals = Counter()
    for part, _, _, _, num_dropped, *_, name in steps:
        shapley_totals[part, name] += num_dropped
    return sort_rows(
        (*step[:-1], shapley_totals[step[0], step[-1]], step[-1]) for step in steps
    )


@pytest.mark.parametrize("players", [1, 2, 3, 5, 6])
def test_least_squares_shapley_values_match_mean_marginal_contributions(players):
    rng = random.Random(players)
    payoffs = [0, *(rng.randrange(10**18) for _ in range(2**players - 1))]
    marginals = [0] * players
    for order in permutations(range(players)):
        for position, player in enumerate(order):
            coalition = sum(1 << predecessor for predecessor in order[:position])
            marginals[player] += payoffs[coalition | 1 << player] - payoffs[coalition]
    shapley_values = [
        sum(map(Fraction.__mul__, coeffs, payoffs))
        for coeffs in shapley_coefficients(players)
    ]
    assert shapley_values == [
        Fraction(total, factorial(players)) for total in marginals
    ]


def test_audit_matches_brute_force(spark):
    rng = random.Random(0)
    docs = [
        (
            rng.choice(["web", "web", "books", None]),
            "".join(rng.sample("WXYZ", rng.randrange(5))),
            n % 3 == 0,
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(
        [(n, *doc) for n, doc in enumerate(docs)], ["doc_id", "source", "text", "good"]
    )
    filters = {name: F.col("text").contains(name) for name in "WXYZ"}
    audit = audit_filters(
        df, filters, F.col("source"), LossCategories(df, {"good_lost": F.col("good")})
    )
    assert collect_sorted_rows(audit) == brute_force_audit(docs, "WXYZ")


def test_handles_edge_case_rows(spark):
    long_text = random_text(100_000, 1)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, long_text), (6, long_text), (7, f"{long_text}.")]
    docs = with_conflicting_columns(
        documents(spark, rows), "part", "failures", "digest", "kinds"
    )
    labels = spark.createDataFrame(
        [(2, 0), (2, 1), (2, 1), (4, None), (None, 1), (99, 1)], "doc_id long, good int"
    )
    filters = {"short": F.length("text") < 2, "copy": ExactDuplicateFilter()}
    audit = audit_filters(
        docs,
        filters,
        F.col("part"),
        LossCategories(labels, {"good_lost": F.col("good") == 1}),
    )
    assert collect_sorted_rows(audit.drop("part")) == [
        ("copy>short", 1, 7, 4, 0, 1, 1, 5, "copy"),
        ("copy>short", 2, 3, 4, 3, 4, 0, 11, "short"),
        ("short>copy", 1, 4, 7, 0, 4, 1, 11, "short"),
        ("short>copy", 2, 3, 1, 3, 1, 0, 5, "copy"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            documents(spark, []), queries.quality_filters(), F.lit("all")
        ).collect()
        == []
    )


def test_audit_requires_at_least_one_filter(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(documents(spark, []), {}, F.lit("all"))


def test_query_matches_sql_at_filter_boundaries(spark, tmp_path):
    texts = [
        random_text(49, 1),
        random_text(50, 2),
        random_text(50, 3).replace(" ", "\x0b"),
        random_text(50, 4).replace(" ", "\xa0"),
    ]
    texts += [
        " ".join(f"w{min(i, num_distinct)}" for i in range(1, 101))
        for num_distinct in (64, 65)
    ]
    texts += ["A" + "😀" * 19, "A" + "😀" * 18, "É" * 20, "a|b", None, "", ""]
    rows = [
        (doc_id, text, [None, "", "web"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    spark.createDataFrame(rows, ["doc_id", "text", "source"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(0, 1, 0), (4, 1, 1), (9, None, 1)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    expected = fetch_sql_rows(
        sql.FILTER_INTERACTIONS, str(tmp_path), "documents", "labels"
    )
    assert (
        collect_sorted_rows(queries.filter_interactions(spark, str(tmp_path)))
        == expected
    )
    assert len(expected) == 2 * 600


def test_query_matches_sql(spark, sample_dir):
    expected = fetch_sql_rows(
        sql.FILTER_INTERACTIONS, sample_dir, "documents", "labels"
    )
    assert (
        collect_sorted_rows(queries.filter_interactions(spark, sample_dir)) == expected
    )
