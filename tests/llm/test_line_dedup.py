import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    preserves_conflicting_columns,
    brute_force_components,
    track_tile_pair_counts,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import line_dedup, prefix_filter
from wardline.llm.line_dedup import remove_similar_lines
from wardline.llm.line_similarity import LineSimilarity


@pytest.fixture
def similarity():
    return LineSimilarity()


def brute_force(rows):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    shingles = {
        key: {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        for key, raw_line in lines.items()
        if (line := raw_line.strip(" \t\r"))
    }
    roots = brute_force_components(
        list(shingles),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    retained_keys = {key for key in lines if roots.get(key, key) == key}
    return sort_rows(
        (
            doc_id,
            "\n".join(
                line
                for key, line in lines.items()
                if key[0] == doc_id and key in retained_keys
            ),
        )
        for doc_id, _ in rows
    )


def test_matches_brute_force_on_near_threshold_and_transitive_duplicates(
    spark, monkeypatch, similarity
):
    for name, value in {
        "SAMPLED_EVERY": 2,
        "HOT_SAMPLE_LINES": 20,
        "LINES_PER_BLOCK": 16,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    base = random_text(60, "base")
    chain = [random_text(50, "chain", "äöüßéñ漢字😀abc")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 1, step))
    lines = (
        [replace_random_words(base, i % 6, i) for i in range(120)]
        + chain
        + [random_text(9, n) for n in range(150)]
    )
    lines += ["Home", " Home\r", "home", "", "  "] * 10
    random.Random(0).shuffle(lines)
    rows = [(100 - i, "\n".join(lines[i::60])) for i in range(60)]
    assert collect_sorted_rows(
        remove_similar_lines(documents(spark, rows), similarity), "doc_id", "text"
    ) == brute_force(rows)


def generate_log_lines(num_lines):
    """Generate synthetic log lines that share 69% of their shingles."""
    return [
        f"{random_text(30, 'template')[:97]}{random.Random(seed).getrandbits(80):020x}"
        for seed in range(num_lines)
    ]


def test_matches_brute_force_when_templated_lines_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "CROWDED_QUERIES", 4)
    lines = generate_log_lines(300)
    lines += [line[: -i % 9 - 9] + "Z" * (i % 7) for i, line in enumerate(lines[:80])]
    rows = [(i, "\n".join(lines[i::40])) for i in range(40)]
    expected = brute_force(rows)
    assert (
        collect_sorted_rows(
            remove_similar_lines(documents(spark, rows)), "doc_id", "text"
        )
        == expected
        != sort_rows(rows)
    )


def test_long_log_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = track_tile_pair_counts(line_dedup, monkeypatch)
    result = remove_similar_lines(
        documents(spark, [(1, "\n".join(generate_log_lines(4_000)))])
    )
    assert collect_sorted_rows(result, "removed_lines") == [([],)]
    assert sum(pair_counts) < 30 * 4_000


def test_lsh_has_high_recall_at_threshold_across_line_lengths(spark, similarity):
    lines = []
    for pair_id in range(3_000):
        offset = (3, 12, 60)[pair_id % 3]
        text = random_text(200, pair_id)[: 10 * offset + 7]
        lines += [(2 * pair_id, text[offset:]), (2 * pair_id + 1, text[:-offset])]
    buckets = similarity.buckets(spark.createDataFrame(lines, "node long, line string"))
    bucket_pairs = buckets.groupBy("bucket").agg(
        F.min("node").alias("one"), F.max("node").alias("other")
    )
    candidate_pairs = set(
        collect_sorted_rows(bucket_pairs.filter("one < other"), "one", "other")
    )
    assert len(candidate_pairs) >= 0.99 * 3_000 and all(
        left // 2 == right // 2 for left, right in candidate_pairs
    )


def test_buckets_are_independent_of_repeated_prefix_length(spark, similarity):
    lines = []
    for pair_id in range(120):
        pattern = ("-", ". ", "again ", "😀")[pair_id % 4]
        suffix = random_text(60, pair_id)[: (3, 30, 200)[pair_id % 3]]
        lines += [
            (2 * pair_id, pattern * 10 + suffix),
            (2 * pair_id + 1, pattern * 1_000 + suffix),
        ]
    buckets = collect_sorted_rows(
        similarity.buckets(spark.createDataFrame(lines, "node long, line string")),
        "node",
        "bucket",
    )
    short_buckets, long_buckets = (
        {(node // 2, bucket) for node, bucket in buckets if node % 2 == side}
        for side in (0, 1)
    )
    assert (
        len(short_buckets) == 120 * similarity.bands and short_buckets == long_buckets
    )


def test_removes_near_duplicate_lines_with_long_repeated_prefix(spark):
    texts = [random_text(60, seed) for seed in range(100)]
    originals = ["-" * 10 + text for text in texts]
    duplicates = [
        "-" * 1_000 + replace_random_words(text, 1, seed)
        for seed, text in enumerate(texts)
    ]
    result = remove_similar_lines(
        documents(spark, [(1, "\n".join(originals)), (2, "\n".join(duplicates))])
    )
    assert collect_sorted_rows(result.select("doc_id", F.size("removed_lines"))) == [
        (1, 0),
        (2, 100),
    ]


@pytest.mark.parametrize("first", ["a", "漢", "😀"])
def test_verification_counts_characters_and_is_exact_at_threshold(
    spark, similarity, first
):
    text = "".join(chr(ord(first) + offset) for offset in range(12))
    rows = [
        ("4 of 5", text, text[:11]),
        ("3 of 4", text[:11], text[:10]),
        ("4 of 5, wide", text[:11], text[:11] + "🚀"),
    ]
    pairs = spark.createDataFrame(rows, "shared string, line string, other_line string")
    assert {row.shared for row in similarity.verified(pairs).collect()} == {
        "4 of 5",
        "4 of 5, wide",
    }


def test_verification_matches_exact_jaccard_for_edited_plain_and_repetitive_lines(
    spark, similarity
):
    rng, rows = random.Random(0), []
    for i in range(3_000):
        line = random_text(60, i, rng.choice(["ab", "abcdefgh", "aé漢😀"]))[
            : rng.randrange(1, 250)
        ]
        line = edited = rng.choice(["", "-" * 200]) + line
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(edited), rng.randrange(len(edited))])
            edited = (
                edited[:pos]
                + "xy"[: rng.randrange(3)] * rng.randrange(9)
                + edited[pos + i % 9 :]
                or "x"
            )
        rows.append((i, line, edited))
    shingles = [
        [
            {text[start : start + 8] for start in range(max(len(text) - 7, 1))}
            for text in row[1:]
        ]
        for row in rows
    ]
    expected = [
        (i,)
        for i, (left, right) in enumerate(shingles)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    pairs = spark.createDataFrame(
        rows, "number int, line string, other_line string"
    ).coalesce(2)
    assert (
        collect_sorted_rows(similarity.verified(pairs), "number") == sort_rows(expected)
        and 300 < len(expected) < 2_700
    )


def test_handles_edge_case_rows(spark, similarity):
    line = random_text(12, 1)
    other_line = random_text(12, 2)
    long_line = random_text(40_000, 3)
    rows = [
        (None, line),
        (None, other_line),
        (5, f"{line}\n\n{line}"),
        (5, f"{line}\n\n{line}"),
        (6, None),
        (7, ""),
    ]
    rows += [(8, long_line), (9, f"kept\n{long_line} tail"), (10, "again\n" * 20_000)]
    result = remove_similar_lines(
        with_conflicting_columns(documents(spark, rows), "removed_lines"), similarity
    )
    expected = [
        (None, "", [0]),
        (None, other_line, []),
        *[(5, f"{line}\n", [2])] * 2,
        (6, None, []),
        (7, "", []),
    ]
    expected += [
        (8, long_line, []),
        (9, "kept", [1]),
        (10, "again\n", list(range(1, 20_000))),
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "removed_lines") == sort_rows(
        expected
    )
    assert preserves_conflicting_columns(result)


def test_default_similarity_uses_no_python_udfs(spark, capsys):
    lines = spark.range(1).selectExpr("id AS node", "'a' AS line", "'b' AS other_line")
    similarity = LineSimilarity()
    for transform in (similarity.buckets, similarity.verified, similarity.bitmaps):
        transform(lines).explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []
