import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.folding import fold_and_tokenize
from wardline.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

# All insults and obfuscated spellings in this file are synthetic test data.
LEXICON = Lexicon(
    {"fool": 3.0, "rotten egg": 5.0, "grub*": 1.0},
    exceptions=["april fool", "grubstake"],
)
OBFUSCATED_SPELLINGS = ["Pesto", "p3570", "реѕtο", "ｐｅｓｔｏ", "pe$to", "!pesto!!"]
OBFUSCATED_SPELLINGS += [
    "pe\N{ZERO WIDTH SPACE}sto",
    "p\N{COMBINING LONG STROKE OVERLAY}esto",
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def naive_weight(text, lexicon):
    """Compute the total weight of matched terms by checking every lexicon term at every word position."""
    words = fold_and_tokenize(text)

    def find_match_end(term, start):
        pattern = re.sub("[il]", r"[\g<0>1]", term).replace("*", r"\S*")
        end = start + len(term.split())
        return end if re.fullmatch(pattern, " ".join(words[start:end])) else 0

    total_weight = exception_end = 0
    for start in range(len(words)):
        exception_end = max(
            exception_end,
            *(find_match_end(phrase, start) for phrase in lexicon.exceptions),
        )
        total_weight += max(
            weight * (find_match_end(term, start) > exception_end)
            for term, weight in lexicon.weights.items()
        )
    return total_weight


def test_density_matches_naive_implementation(spark):
    lexicon = Lexicon(
        {**LEXICON.weights, "villain": 2.0, "vill*": 2.0, "rotten": 0.5},
        LEXICON.exceptions,
    )
    vocabulary = "fool f001 fooi april apr11 rotten egg grub grubstake grubs v111a1n villaln viilain calm".split()
    rng = random.Random(0)
    texts = [
        "v111a1n",
        *(
            " ".join(rng.choices(vocabulary, k=length))
            for length in range(60)
            for _ in range(3)
        ),
    ]
    scored_rows = (
        score_toxicity(documents(spark, enumerate(texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    expected_densities = [
        1_000 * naive_weight(text, lexicon) / (len(text.split()) + 20) for text in texts
    ]
    assert [row.density for row in scored_rows] == pytest.approx(expected_densities)
    assert scored_rows[0].toxic_terms == ["villain"]


@pytest.mark.parametrize("disguise", OBFUSCATED_SPELLINGS)
def test_normalizes_obfuscated_spellings(disguise):
    assert fold_and_tokenize(f"{disguise} and {disguise}$$$") == [
        "pesto",
        "and",
        "pesto",
    ]


def test_scoring_handles_terms_exceptions_length_and_edge_case_rows(spark):
    cases = {
        "You F001, you r0tten\nEGG": (["fool", "rotten egg"], 8 / 25),
        "an April fool and a grubstake": ([], 0),
        "april fool, fool": (["fool"], 3 / 23),
        "foolproof tomfool grubby": (["grub*"], 1 / 23),
        "calm " * 199_979 + "fool": (["fool"], 3 / 200_000),
        "": ([], 0),
        None: ([], 0),
    }
    docs_df = documents(
        spark, [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    )
    result_df = score_toxicity(with_conflicting_columns(docs_df, "score"), LEXICON)
    rows = result_df.collect()
    assert len(rows) == 3 * len(cases) and preserves_conflicting_columns(result_df)
    for row in rows:
        expected_terms, weight_per_word = cases[row.text]
        assert (row.toxic_terms, row.density) == (
            expected_terms,
            pytest.approx(1_000 * weight_per_word),
        )
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == (weight_per_word > 0.01)


def test_learns_stems_and_exceptions_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        f"{random_text(30, n)} snarf{random_text(1, -n)} {random_text(1, n + 0.5)} blork {random_text(5, n + 0.25)}"
        for n in range(40)
    ]
    toxic_texts += [
        replace_random_words(random_text(300, "copied"), 1, n) + " blork"
        for n in range(30)
    ]
    clean_texts = [
        random_text(40, ("clean", n)) + (" sweet blork" if n < 4 else "")
        for n in range(300)
    ]
    docs_df = documents(
        spark, [*enumerate(toxic_texts + clean_texts), (900, None), (None, "snarf")]
    )
    label_rows = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ] + [(0, 0), (900, 1), (901, None), (None, 1)]
    lexicon = learn_lexicon(
        with_conflicting_columns(docs_df, "toxic"),
        with_conflicting_columns(labels(spark, label_rows), "text"),
    )
    assert {"snarf*", "blork"} <= set(lexicon.weights) and lexicon.exceptions == [
        "sweet blork"
    ]
    unseen_texts = [
        f"{random_text(20, 'new')} 5narfing snarfs",
        "a sweet blork",
        random_text(300, "copied"),
    ]
    scored_rows = (
        score_toxicity(documents(spark, enumerate(unseen_texts)), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == [True, False, False]


def test_empty_tables(spark):
    lexicon = learn_lexicon(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), lexicon).collect() == []
    assert score_toxicity(documents(spark, [(1, "fool")]), lexicon).first().score < 0.5


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.load_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scores_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.load_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    baseline_rows, flipped_rows = (
        sorted(collect_sorted_rows(queries.toxicity_scores(spark, data_dir)))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in baseline_rows
    )
    assert [row[2] for row in flipped_rows] == pytest.approx(
        [row[2] for row in baseline_rows]
    )
