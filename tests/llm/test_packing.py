import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import queries, tokens
from wardline.llm.packing import (
    PackingConfig,
    Piece,
    fill_windows,
    pack_documents,
    training_sequences,
)
from wardline.llm.tokens import Encoder

EDGE_CASE_FRAGMENTS = [*"aZ'1 \t\n\x1c\xa0́Σİ漢😀.~", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark, vocabulary):
    return Encoder(spark, vocabulary, by_word=True)


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def is_contiguous(pieces, offset_col):
    return [piece[offset_col] for piece in pieces] == [
        0,
        *accumulate(piece.length for piece in pieces[:-1]),
    ]


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text(),
        min_size=1,
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_tokenizer_under_cache_eviction(
    encoder, plain_ids, texts
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_WORDS", 20)
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == list(map(plain_ids, texts))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, vocabulary):
    with pytest.raises(ValueError, match="each word"):
        Encoder(spark, vocabulary.with_name("byte_bpe_50k.json"), by_word=True)


def test_gaps_are_filled_from_shorter_tiers():
    assert fill_windows([21, 3, 4, 6, 3], tiers=[4, 8]) == {
        8: [
            [Piece(8, 0, 0)],
            [Piece(8, 0, 8)],
            [Piece(6, 3, 0), Piece(2, 1, 0)],
            [Piece(5, 0, 16), Piece(3, 4, 0)],
        ],
        4: [[Piece(4, 2, 0)], [Piece(1, 1, 2)]],
    }


def test_short_document_is_split_at_most_once():
    windows = fill_windows([39, *[2_046] * 30], [512, 1_024, 2_048])
    piece_counts = Counter(
        piece.document
        for tier_windows in windows.values()
        for window in tier_windows
        for piece in window
    )
    assert piece_counts[0] == 2


@given(st.lists(st.integers(1, 100)))
def test_at_most_one_window_needs_padding(lengths):
    windows = fill_windows(lengths, [8, 16, 32])
    padding = [
        tier - sum(piece.length for piece in window)
        for tier in windows
        for window in windows[tier]
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    assert sum(tier * len(windows[tier]) for tier in windows) - sum(padding) == sum(
        lengths
    )


def test_packing_round_trips_edge_case_rows_across_pools(spark, encoder, plain_ids):
    texts = {n: random_text(n % 40, n) for n in range(300)} | {
        None: "no id",
        -1: None,
        -2: random_text(20_000, "long"),
    }
    config = PackingConfig(
        end_id=1, tiers=(32, 64, 128), step_tokens=512, pool_bytes=20_000
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts.items()), "length", "pool"
    )
    pieces_df = pack_documents(docs_df, encoder, config)
    sequences = {
        row.sequence_id: row for row in training_sequences(pieces_df).collect()
    }
    reconstructed_tokens = {
        doc_id: [
            token
            for piece in doc_pieces
            for token in np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
                piece.offset :
            ][: piece.length]
        ]
        for doc_id, doc_pieces in group_rows(
            pieces_df.collect(), "doc_id", "start"
        ).items()
    }
    assert reconstructed_tokens == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()
    }
    for step_rows in group_rows(sequences.values(), "step_id", "sequence_id").values():
        attention_costs = [
            sum(length**2 for length in row.lengths) for row in step_rows
        ]
        assert (
            len({row.tier for row in step_rows}) == 1
            and len(step_rows) * step_rows[0].tier <= 512
            and attention_costs == sorted(attention_costs)
        )
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(7), encoder, config)
    ) == collect_sorted_rows(pieces_df)


def test_packs_all_duplicate_rows_and_handles_empty_input(spark, encoder):
    pieces_df = pack_documents(
        documents(spark, [(1, "a few words")] * 500),
        encoder,
        PackingConfig(1, pool_bytes=500),
    )
    assert pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id, offset)"
    ).first() == (2_000, 500)
    assert (
        pack_documents(documents(spark, []), encoder, PackingConfig(1)).collect() == []
    )


def test_query_packs_sample_with_minimal_padding(spark, sample_dir, plain_ids):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for doc_id, text in collect_sorted_rows(
        queries.load_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids, doc_pieces = (
            np.array([*plain_ids(text), 1], "<u4"),
            pieces_by_doc[doc_id],
        )
        assert is_contiguous(doc_pieces, "start") and sum(
            piece.length for piece in doc_pieces
        ) == doc_pieces[0].doc_tokens == len(token_ids)
        assert all(
            piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    sequences = group_rows(pieces, "sequence_id", "offset").values()
    sizes = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert (
        all(is_contiguous(sequence, "offset") for sequence in sequences)
        and max(sizes) == 2_048
    )
    assert sum(size not in (512, 1_024, 2_048) for size in sizes) <= 1
