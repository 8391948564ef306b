"""Language identification with the calibrated n-gram classifier."""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import softmax
from wardline.llm.classifier import TextClassifier, TrainingConfig, train_classifier
from wardline.llm.rows import text, with_struct_fields

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def train_language_identifier(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> TextClassifier:
    """Train a classifier to predict ``lang`` from ``text``; see ``train_classifier``."""
    return train_classifier(labelled, "lang", training)


def identify_language(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its calibrated probability.

    Each row, including duplicates, is classified by its text alone. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no classes. Ties go to the first language by name.
    Empty input returns no rows.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts)
        for row, probabilities in enumerate(
            softmax(model.logits(texts)) if model.classes else ()
        ):
            if LETTER.search(texts[row].as_py() or ""):
                predictions[row] = {
                    "lang_pred": model.classes[probabilities.argmax()],
                    "score": probabilities.max(),
                }
        return pa.array(predictions)

    return with_struct_fields(docs, predict_language(text()))
