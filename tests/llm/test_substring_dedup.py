import hashlib
import re
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    preserves_conflicting_columns,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import queries, substring_dedup
from wardline.llm.rows import identity_columns
from wardline.llm.run_length_index import RunLengthIndex
from wardline.llm.scratch import ScratchDir
from wardline.llm.substring_dedup import remove_repeated_substrings

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=8,
)


def brute_force(rows, min_bytes=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + min_bytes]] < doc_id:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            )
        )
    return sort_rows(results)


def outcome(result_df):
    rows = result_df.collect()
    return sort_rows(
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in rows
    )


@given(STRINGS)
@settings(deadline=None)
def test_matching_statistics_equal_lcp_of_adjacent_sorted_suffixes(strings):
    suffixes = [data[start:] for data in strings for start in range(len(data) + 1)]
    sorted_suffixes = sorted(suffixes)
    stats = [
        entry
        for batch in RunLengthIndex(strings).matching_statistics()
        for entry in zip(*batch)
    ]
    assert len({rank for _, rank, _ in stats}) == sum(map(len, strings))
    for position, rank, match_length in stats:
        assert suffixes[position] == sorted_suffixes[rank]
        assert match_length == len(commonprefix(sorted_suffixes[rank - 1 : rank + 1]))


def test_duplicates_add_no_runs_to_index():
    data = random_text(200, 0).encode()
    single_index = RunLengthIndex([data])
    duplicated_index = RunLengthIndex([data] * 50)
    assert len(duplicated_index.run_starts) == len(single_index.run_starts)
    assert set(
        duplicated_index.first_owners(np.arange(50), 20)[duplicated_index.ends - 20]
    ) == {0}


def test_matches_brute_force_with_skewed_anchors_and_many_shards(spark, monkeypatch):
    for name, value in {
        "FRAGMENTS_PER_INDEX": 8,
        "TEXT_BYTES_PER_SHARD": 2_000,
        "HASHED_AT_ONCE": 150,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    passage = random_text(14, "passage")
    base_text = random_text(150, "essay", "abcé漢😀")
    rows = [
        (n, f"{random_text(6, n, 'ab')} {passage} {random_text(6, -n, 'ab')}")
        for n in range(80)
    ]
    rows += [(100 + n, replace_random_words(base_text, n, n)) for n in range(12)] + [
        (200, "ab" * 400),
        (201, "b" + "ab" * 30),
    ]
    shared_text = random_text(30, "edge")
    rows += [
        (-3, shared_text),
        (300, f"<{shared_text[:49]}>"),
        (301, f"[{shared_text[60:110]}]"),
        (302, shared_text[:50] + shared_text[70:120]),
    ]
    assert outcome(remove_repeated_substrings(documents(spark, rows))) == brute_force(
        rows
    )


def test_matches_brute_force_when_anchors_are_sampled_and_texts_span_pages(
    spark, monkeypatch
):
    for name, value in {
        "FRAGMENTS_PER_INDEX": 24,
        "SAMPLES_PER_INDEX": 3,
        "PAGE_BITS": 13,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    passages = [random_text(20, f"passage {passage_id}") for passage_id in range(6)]
    rows = [
        (
            n,
            f"{random_text(30, n)} {passages[n.bit_length() % 6]} {random_text(5, -n, 'ab')}",
        )
        for n in range(150)
    ]
    assert outcome(remove_repeated_substrings(documents(spark, rows))) == brute_force(
        rows
    )


def test_duplicated_passage_is_indexed_in_few_long_fragments(spark):
    passage = random_text(600, "passage")
    rows = [
        (n, f"{random_text(20, n)} {passage} {random_text(20, -n)}")
        for n in range(1, 6)
    ]
    with ScratchDir(spark, "fragments") as scratch:
        docs_df = documents(spark, rows).select(*identity_columns(), "text")
        fragment_sizes = [
            len(row.bytes)
            for row in substring_dedup._candidate_fragments(
                docs_df, 50, scratch
            ).collect()
        ]
    assert (
        len(rows) * len(passage) <= sum(fragment_sizes) < 1.5 * len(rows) * len(passage)
    )
    assert outcome(remove_repeated_substrings(documents(spark, rows))) == brute_force(
        rows
    )


def test_matches_brute_force_with_variants_of_merged_and_skewed_fragments(
    spark, monkeypatch
):
    limits = {
        "FRAGMENTS_PER_INDEX": 16,
        "VARIED_BYTES": 30,
        "COPIES_PER_BATCH": 4,
        "TEXT_BYTES_PER_SHARD": 3_000,
    }
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    shared_text = random_text(25, "common")
    base_text = random_text(300, "essay")
    rows = [
        (n, f"{random_text(8, n, 'ab')} {shared_text} {random_text(8, -n, 'ab')}")
        for n in range(60)
    ]
    rows += [(100 + n, replace_random_words(base_text, 9, n)) for n in range(7)] + [
        (200, random_text(12, "loop") * 30),
        (201, "z" * 900),
    ]
    rows += [(202, random_text(12, "loop") * 12), (203, "z" * 700)]
    assert outcome(remove_repeated_substrings(documents(spark, rows))) == brute_force(
        rows
    )


def test_index_supports_input_larger_than_2_mib():
    rng = np.random.default_rng(0)
    strings = [rng.bytes(300) for _ in range(7_100)]
    index = RunLengthIndex([*strings, strings[5][100:200]])
    owners = index.first_owners(np.arange(len(strings) + 1), 50)
    assert owners[index.starts].tolist() == [*range(len(strings)), 5]


def test_removes_nothing_without_index_matches(spark, monkeypatch):
    class NoMatchIndex(RunLengthIndex):
        def matching_statistics(self):
            return (
                (positions, ranks, 0 * match_lengths)
                for positions, ranks, match_lengths in super().matching_statistics()
            )

    monkeypatch.setattr(substring_dedup, "RunLengthIndex", NoMatchIndex)
    result_df = remove_repeated_substrings(
        documents(spark, [(doc_id, random_text(50, "copied")) for doc_id in range(5)])
    )
    assert collect_sorted_rows(result_df, "removed_spans") == [([],)] * 5


def test_handles_edge_case_rows(spark):
    text = random_text(20, 1)
    long_text = random_text(40_000, 2)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (2, f"{text} more"),
        (3, None),
        (4, ""),
        (5, f"\0{text}\0"),
    ]
    rows += [
        (6, "short"),
        (7, long_text * 2),
        (8, long_text[-150_000:]),
        (9, text[:10]),
        (10, text[10:25]),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows), "kept_bytes"), min_bytes=21
    )
    assert outcome(result_df) == brute_force(rows, 21)
    assert preserves_conflicting_columns(result_df)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_counts_and_digests_match_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.load_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(kept_bytes) + removed_byte_count,
            removed_byte_count,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in brute_force(rows)
        for removed_byte_count in [sum(end - start for start, end in spans)]
    ]
    assert collect_sorted_rows(
        queries.repeated_substring_dedup(spark, sample_dir)
    ) == sort_rows(expected)
