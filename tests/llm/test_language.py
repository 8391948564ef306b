import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    preserves_conflicting_columns,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from wardline.llm import classifier, queries
from wardline.llm.classifier import TrainingConfig, count_ngrams
from wardline.llm.language import identify_language, train_language_identifier

ALPHABETS = {"latin": "abcdefg", "greek": "αβγδεζη", "mixed": "abcxyzé"}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def test_chunking_long_text_preserves_ngram_counts(monkeypatch):
    text = random_text(500, 0, "abcé😀")
    unchunked = count_ngrams(text, TrainingConfig())
    monkeypatch.setattr(classifier, "CHARACTERS_AT_ONCE", 97)
    assert np.array_equal(count_ngrams(text, TrainingConfig()), unchunked)
    assert unchunked[1].sum() == 3 * (len(text) + 1)


def test_sparse_model_trained_on_capped_sample_handles_edge_case_rows(spark):
    rows = [
        (random_text(20, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(random_text(20, -n, ALPHABETS["latin"]), "latin") for n in range(2_000)]
    rows += [(None, "xx"), ("", "xx"), ("a", None)]
    model = train_language_identifier(
        with_conflicting_columns(create_labelled_df(spark, rows), "label"),
        TrainingConfig(max_examples=90),
    )
    assert model.classes == sorted(ALPHABETS)
    assert 0 < len(model.features) < (model.idf < model.idf.max()).sum()
    cases = {
        random_text(8, "new", alphabet): lang for lang, alphabet in ALPHABETS.items()
    }
    cases |= {
        None: "und",
        "": "und",
        "12 ... ²": "und",
        f"abc {random_text(100_000, 1, ALPHABETS['greek'])}": "greek",
    }
    docs = documents(
        spark, [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    )
    result = identify_language(with_conflicting_columns(docs, "score"), model)
    rows = result.collect()
    assert len(rows) == 3 * len(cases) and preserves_conflicting_columns(result)
    for row in rows:
        assert row.lang_pred == cases[row.text]
        assert row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1


def test_predictions_match_reference_tf_idf_with_learned_weights(spark):
    rows = [
        (random_text(12, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(12)
    ]
    model = train_language_identifier(create_labelled_df(spark, rows))
    doc_freq = Counter(
        feature for text, _ in rows for feature in count_ngrams(text, model.training)[0]
    )
    weights = dict(zip(model.features, model.weights))
    texts = [random_text(3, seed, "abcxyαβ") for seed in range(20)]
    for row in identify_language(documents(spark, enumerate(texts)), model).collect():
        tf_idf = {
            feature: (1 + math.log(count))
            * (1 + math.log((1 + len(rows)) / (1 + doc_freq[feature])))
            for feature, count in zip(*count_ngrams(row.text, model.training))
        }
        logits = sum(
            value * weights.get(feature, 0) for feature, value in tf_idf.items()
        )
        exp_logits = np.exp(logits / math.hypot(*tf_idf.values()) / model.temperature)
        assert row.lang_pred == model.classes[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-3)


def test_language_ties_are_broken_alphabetically(spark):
    uniform_model = classifier.TextClassifier(
        ["aa", "bb"], TrainingConfig(), np.ones(2**18), np.arange(0), np.empty((0, 2))
    )
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "word")]), uniform_model),
        "lang_pred",
        "score",
    ) == [("aa", 0.5)]


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    langs = ["latin", "greek"]
    rows = [
        (random_text(20, n, ALPHABETS[langs[n % 2]]), langs[(n + (n % 5 == 0)) % 2])
        for n in range(4_000)
    ]
    model = train_language_identifier(create_labelled_df(spark, rows))
    held_out_docs = documents(
        spark, [(n, random_text(20, -n, ALPHABETS[langs[n % 2]])) for n in range(200)]
    )
    assert identify_language(held_out_docs, model).agg(F.avg("score")).first()[
        0
    ] == pytest.approx(0.8, abs=0.06)


def test_handles_empty_input_and_training_data(spark):
    model = train_language_identifier(create_labelled_df(spark, []))
    assert identify_language(documents(spark, []), model).collect() == []
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    predictions = predictions.join(
        queries.load_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    docs = queries.load_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    baseline, masked = (
        sorted(collect_sorted_rows(queries.document_languages(spark, path)))
        for path in (sample_dir, str(tmp_path))
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in baseline
    )
    assert [row[:3] for row in masked] == [row[:3] for row in baseline]
    assert [row[3] for row in masked] == pytest.approx([row[3] for row in baseline])
