import duckdb
import numpy as np
import pytest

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
    words,
)
from wardline.llm import group_links, minhash, queries, sql
from wardline.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_components,
)


def shingle_set(text):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    hasher, errors = MinHash(bits=bits), []
    for seed in range(60):
        texts = [
            random_text(300, seed),
            replace_random_words(random_text(300, seed), seed * 2, seed),
        ]
        left, right = map(shingle_set, texts)
        signatures = hasher.pack(
            np.array([hasher.minima(hasher.shingles(text.encode())) for text in texts])
        )
        errors.append(
            hasher.estimate(signatures[0], signatures[1:])[0]
            - len(left & right) / len(left | right)
        )
    assert signatures[0].nbytes * 8 == hasher.size * bits
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_matches_brute_force_when_cluster_spans_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SIGNATURES_PER_BLOCK", 16)
    monkeypatch.setattr(minhash, "SHINGLES_PER_BLOCK", 16 * minhash.MIN_SHINGLE_WEIGHT)
    base = random_text(200, "base")
    chain = [random_text(100, "chain")]
    boundary_words = words(24, "edge")
    for step in range(15):
        chain.append(replace_random_words(chain[-1], 1, step))
    texts = [replace_random_words(base, i % 7, i) for i in range(150)]
    texts += (
        [replace_random_words(text, 1, "again") for text in texts[:40]]
        + chain
        + [random_text(30, n) for n in range(50)]
    )
    # Boundary cases: one pair shares 17 of 20 shingles (exactly the threshold) and another falls just below it.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
        "Two WORDS",
        "two\twords\n",
        "É",
        "é",
        "a\xa0b",
    ]
    rows = list(zip(range(len(texts), 0, -1), texts))
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    roots = brute_force_components(
        list(shingles),
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= 85 * len(shingles[a] | shingles[b]),
    )
    components = near_duplicate_components(documents(spark, rows), MinHash(0.85)).drop(
        "version"
    )
    assert collect_sorted_rows(components) == sort_rows(
        (n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles
    )


def test_templated_documents_are_compared_only_when_sharing_rare_shingles(
    spark, monkeypatch
):
    pair_counts = track_tile_pair_counts(group_links, monkeypatch)
    texts = [
        f"{random_text(100, 'template')} {random_text(15, i)}" for i in range(1_500)
    ]
    texts += [
        f"{text} {random_text(16 + i % 8, -i)}" for i, text in enumerate(texts[:40])
    ]
    components = near_duplicate_components(
        documents(spark, enumerate(texts)), MinHash(0.85)
    )
    # Each original has 111 shingles, so a copy can add at most 19 and still meet the 0.85 similarity threshold.
    expected_duplicates = [(1_500 + i, i) for i in range(40) if 16 + i % 8 <= 19]
    assert (
        collect_sorted_rows(components.filter("NOT kept"), "doc_id", "component_id")
        == expected_duplicates
    )
    assert 0 < sum(pair_counts) < len(texts) ** 2 / 20


def test_handles_edge_case_rows(spark):
    text = random_text(80, 1)
    other_text = random_text(80, 2)
    long_text = random_text(100_000, 3)
    expected = [
        (2, text),
        (2, other_text),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, ""),
        (7, long_text),
        (None, "no id"),
    ]
    expected += [(9, long_text[:200_000] + random_text(60_000, 4))]
    duplicates = [(None, text), (2, text), (8, f"{long_text} tail"), (None, "no id")]
    result = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, expected + duplicates), "kept", "survivor"
        )
    )
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(expected)
    assert preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = sort_rows(connection.sql(sql.NEAR_DUPLICATE_DOCUMENTS).fetchall())
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_dir))
        == expected
    )
    assert not all(is_kept for *_, is_kept in expected)
