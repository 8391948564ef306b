import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    preserves_conflicting_columns,
    random_text,
    collect_sorted_rows,
    fetch_sql_rows,
    with_conflicting_columns,
)
from wardline.llm import phrase_dedup, queries, recurring_passages, sql
from wardline.llm.phrase_dedup import remove_repeated_phrases
from wardline.llm.scratch import ScratchDir


def brute_force(rows, width):
    seen_ngrams, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = text.encode().split(), set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + width))
            seen_ngrams.add(ngram)
        results.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
                sorted(removed_positions),
            )
        )
    return sort_rows(results)


def outcome(result_df):
    return sort_rows(
        (
            row.doc_id,
            row.text.encode().split(),
            [position for span in row.removed_words for position in range(*span)],
        )
        for row in result_df.collect()
    )


@pytest.fixture
def tiny_shards(monkeypatch, configure):
    for name, value in {
        "SHARD_SPAN": 2_048,
        "BUCKET_SPAN": 4_096,
        "CHUNK_WINDOWS": 16,
        "MATCHED_BYTES": 500,
    }.items():
        monkeypatch.setattr(recurring_passages, name, value)
    monkeypatch.setattr(phrase_dedup, "AUTOMATON_BYTES", 400)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)


@pytest.mark.parametrize(("width", "sweeps"), [(1, 1), (6, 3), (20, 2)])
def test_matches_brute_force_across_shards_chunks_and_automata(
    spark, tiny_shards, width, sweeps
):
    rng = random.Random(width)
    base_text = random_text(150, "base", "abcé漢")
    texts = [replace_random_words(base_text, n % 5, n) for n in range(30)]
    texts += [
        " ".join(rng.choices(["a", "ab", "b"], [8, 1, 1], k=rng.randrange(90)))
        for _ in range(60)
    ]
    texts += [
        f"{random_text(9, n)}\n{base_text[n * 7 : n * 23]}\t{random_text(30, n % 4)} {random_text(30, n % 3)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    rows = [(1_000 - 7 * n, text) for n, text in enumerate(texts)]
    assert outcome(
        remove_repeated_phrases(documents(spark, rows), width, sweeps)
    ) == brute_force(rows, width)


def test_heavily_duplicated_text_yields_one_phrase_per_shard(spark):
    text = random_text(200, "copied")
    with ScratchDir(spark, "passages") as scratch:
        sharded_df = recurring_passages.assign_addresses_and_shards(
            documents(spark, [(doc_id, text) for doc_id in range(300)]), scratch
        )
        phrases_df = recurring_passages.find_recurring_passages(
            sharded_df, 20, 1, scratch
        )
        assert set(collect_sorted_rows(phrases_df, "first", "words", "phrase")) == {
            (0, 200, text.encode())
        }
        assert phrases_df.count() == sharded_df.select("shard").distinct().count()


def test_removes_nothing_without_automaton_matches(spark, monkeypatch):
    monkeypatch.setattr(
        phrase_dedup, "occurrences", lambda *_: np.empty((2, 0), dtype=np.int64)
    )
    rows = [(doc_id, random_text(50, "copied")) for doc_id in range(3)]
    assert (
        collect_sorted_rows(
            remove_repeated_phrases(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(100_000, 1)
    long_word = "x" * 1_000_000
    rows = [
        (None, "a b c"),
        (2, " a b\nc  d"),
        (2, " a b\nc  d"),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, "A b c\xa0"),
    ]
    rows += [(7, long_text), (8, f"new\n{long_text} end\n"), (9, "z " * 50_000)]
    rows += [
        (10, f"{long_word} y y"),
        (11, f"{long_word} y y"),
        (12, f"{long_word}x y y"),
    ]
    result_df = remove_repeated_phrases(
        with_conflicting_columns(
            documents(spark, rows), "removed_words", "shard", "spans"
        ),
        3,
    )
    expected_changes = {
        None: ("", [(0, 3)]),
        8: ("new\nend\n", [(1, 100_001)]),
        9: ("z ", [(1, 50_000)]),
        11: ("", [(0, 3)]),
    }
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_words)))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected_changes.get(doc_id, (text, []))) for doc_id, text in rows
    )
    assert preserves_conflicting_columns(result_df)


def test_shared_phrase_is_kept_once_for_duplicate_doc_ids(spark):
    result_df = remove_repeated_phrases(
        documents(spark, [(1, "a b c d"), (1, "a b c e")]), 3
    )
    assert sorted(len(row.text) for row in result_df.collect()) == [1, 7]


def test_empty_table(spark):
    assert remove_repeated_phrases(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sql.REPEATED_PHRASE_DEDUP, sample_dir, "documents")
    assert (
        collect_sorted_rows(queries.repeated_phrase_dedup(spark, sample_dir))
        == expected
    )
    assert any(removed for _, _, removed, _ in expected)
