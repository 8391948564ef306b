"""Sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with FTRL-Proximal and elastic-net regularisation (McMahan et al., 2013). In each
epoch, shards of the examples train in parallel from the shared state, and Spark averages their updates.
Probabilities are calibrated by temperature scaling on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.llm.arrays import run_bounds, softmax, to_lists, to_matrix
from wardline.llm.rows import text
from wardline.llm.scratch import ScratchDir

CHARACTERS_AT_ONCE = 2**18
MAX_CLASSES = 1_000
CALIBRATION_EVERY = 8
TEMPERATURES = np.geomspace(0.05, 20, 241)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses at most ``max_examples`` distinct labelled texts, balanced across classes."""

    max_examples: int = 16_000
    longest_gram: int = 3
    feature_bits: int = 18
    shards: int = 6
    epochs: int = 2
    learning_rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


def count_ngrams(
    content: str | None, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram indices and their counts for the full lower-cased text."""
    padded = f" {content.lower()} " if content else ""
    chunk_counts = []
    for start in range(0, max(len(padded), 1), CHARACTERS_AT_ONCE):
        chunk = padded[start : start + CHARACTERS_AT_ONCE + training.longest_gram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), dtype=np.uint32)
        hashes, ngrams = np.ones_like(code_points), []
        for offset in range(training.longest_gram):
            next_chars = code_points[offset:]
            hashes = (
                (hashes ^ (hashes >> 15))[: len(next_chars)] + next_chars
            ) * GOLDEN_RATIO_32
            ngrams.append(hashes[:CHARACTERS_AT_ONCE] >> (32 - training.feature_bits))
        features = np.sort(np.concatenate(ngrams))
        bounds = run_bounds(features)
        chunk_counts.append(
            (features[bounds[:-1]].astype(np.intp), bounds[1:] - bounds[:-1])
        )
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = np.bincount(*map(np.concatenate, zip(*chunk_counts)))
    return np.flatnonzero(totals), totals[totals > 0]


def _tf_idf(
    content: str | None, idf: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = count_ngrams(content, training)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / (np.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class TextClassifier:
    """A trained model. ``weights`` has one row for each of the ``features`` retained by L1 regularisation."""

    classes: list[str]
    training: TrainingConfig
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        feature_to_row = np.full(len(self.idf), len(self.features))
        feature_to_row[self.features] = np.arange(len(self.features))
        weights = np.pad(self.weights, ((0, 1), (0, 0)))
        logits = np.empty((len(texts), len(self.classes)))
        for row, content in enumerate(texts):
            features, values = _tf_idf(content.as_py(), self.idf, self.training)
            logits[row] = values @ weights.take(feature_to_row[features], axis=0)
        return logits / self.temperature

    def posteriors(self, texts: Column) -> Column:
        """Return class probabilities in the order of ``classes``. Null or empty text gets a uniform distribution."""

        @F.arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            probabilities = (
                softmax(self.logits(texts)).ravel() if self.classes else np.empty(0)
            )
            return to_lists(probabilities, np.full(len(texts), len(self.classes)))

        return classify(texts)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(2**training.feature_bits, dtype=np.int64)
    for batch in batches:
        for content in batch["text"]:
            doc_freqs[count_ngrams(content.as_py(), training)[0]] += 1
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _compute_idf(texts: DataFrame, total: int, training: TrainingConfig) -> np.ndarray:
    counts = texts.mapInArrow(
        partial(_count_document_frequencies, training=training),
        "feature long, documents long",
    )
    counts = (
        counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_freqs = np.zeros(2**training.feature_bits)
    doc_freqs[counts["feature"].to_numpy()] = counts["documents"].to_numpy()
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _compute_ftrl_weights(
    linear_terms: np.ndarray, squared_grads: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
    thresholded = linear_terms - np.clip(linear_terms, -training.l1, training.l1)
    return -thresholded / (
        (training.damping + np.sqrt(squared_grads)) / training.learning_rate
        + training.l2
    )


def _run_epoch(
    examples: DataFrame, idf: np.ndarray, state: np.ndarray, training: TrainingConfig
) -> None:
    """Update ``state`` in place: the FTRL linear term (z) and sum of squared gradients (n) per feature and class."""
    shape = state.shape
    seen_features = np.flatnonzero(state[1].any(axis=1))
    shared_state = state[:, seen_features]

    def train_shard(shard: pa.Table) -> pa.Table:
        linear_terms, squared_grads = local_state = np.zeros(shape, dtype=np.float32)
        local_state[:, seen_features] = shared_state
        shard = shard.sort_by("order")
        for content, label in zip(shard["text"], shard["label"].to_pylist()):
            features, values = _tf_idf(content.as_py(), idf, training)
            z = linear_terms.take(features, axis=0)
            n_old = squared_grads.take(features, axis=0)
            weights = _compute_ftrl_weights(z, n_old, training)
            errors = softmax(values[None] @ weights)
            errors[0, label] -= 1
            gradient = values[:, None] * errors
            squared_grads[features] = n_new = n_old + gradient**2
            linear_terms[features] = (
                z
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / training.learning_rate * weights
            )
        local_state[:, seen_features] -= shared_state
        cells = np.flatnonzero(squared_grads)
        return pa.table(
            {
                "cell": cells,
                "pull": linear_terms.ravel()[cells],
                "square": squared_grads.ravel()[cells],
            }
        )

    updates = examples.repartitionById(training.shards, "shard").groupBy("shard")
    updates = (
        updates.applyInArrow(train_shard, "cell long, pull float, square float")
        .groupBy("cell")
        .avg("pull", "square")
    )
    cells, *mean_updates = (column.to_numpy() for column in updates.toArrow().columns)
    state.reshape(2, -1)[:, cells] += mean_updates


def _fit_temperature(model: TextClassifier, examples: DataFrame) -> float:
    """Find the temperature that minimises log loss. Targets are smoothed as in Platt scaling to avoid overconfidence."""
    scored = examples.select(
        "label", model.posteriors(F.col("text")).alias("odds")
    ).toArrow()
    if not scored.num_rows:
        return 1.0
    logits = np.log(to_matrix(scored["odds"]) + 1e-300)
    smoothing = 1 / (scored.num_rows + 2)
    num_classes = len(model.classes)
    targets = (
        np.eye(num_classes)[scored["label"].to_numpy()] * (1 - smoothing)
        + smoothing / num_classes
    )
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _sample_examples(
    labelled: DataFrame, class_sizes: dict[str, int], training: TrainingConfig
) -> DataFrame:
    """Return a class-balanced sample: the distinct examples with the lowest hashes after scaling by class size."""
    class_index = (F.array_position(F.lit(list(class_sizes)), F.col("label")) - 1).cast(
        "int"
    )
    hashed = labelled.select(
        "text", class_index.alias("label"), F.xxhash64("text", "label").alias("hash")
    )
    hashed = hashed.withColumn(
        "draw",
        (F.col("hash") / 2.0**64 + 0.5)
        * F.lit(list(class_sizes.values()))[F.col("label")],
    )
    cutoff = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(training.max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    return (
        hashed.filter(F.col("draw") <= cutoff)
        .distinct()
        .select(
            "text",
            "label",
            F.xxhash64("hash").alias("order"),
            F.pmod(F.hash("hash"), F.lit(training.shards)).alias("shard"),
            (F.pmod("hash", F.lit(CALIBRATION_EVERY)) == 0).alias("calibrates"),
        )
    )


def train_classifier(
    labelled: DataFrame, label: str, training: TrainingConfig = TrainingConfig()
) -> TextClassifier:
    """Train a classifier to predict the ``label`` column from ``text``. Document frequencies use all labelled rows.

    Rows with a null label or null or empty text are ignored. If no rows remain, the model has no classes.
    """
    labelled = (
        labelled.select(text(), F.col(label).cast("string").alias("label"))
        .dropna()
        .filter("text != ''")
    )
    class_sizes = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise InputError(f"{label} has more than {MAX_CLASSES} values")
    idf = _compute_idf(labelled.select("text"), sum(class_sizes.values()), training)
    if not class_sizes:
        return TextClassifier(
            [], training, idf, np.empty(0, dtype=np.intp), np.empty((0, 0))
        )

    with ScratchDir(labelled.sparkSession, "classifier") as scratch:
        examples = scratch.table(_sample_examples(labelled, class_sizes, training))
        # Skip the holdout for classes with few distinct examples, which need them all for training.
        large_classes = [
            row.label
            for row in examples.groupBy("label").count().collect()
            if row["count"] >= CALIBRATION_EVERY
        ]
        is_holdout = F.col("calibrates") & F.col("label").isin(large_classes)
        state = np.zeros((2, len(idf), len(class_sizes)), dtype=np.float32)
        for _ in range(training.epochs):
            _run_epoch(examples.filter(~is_holdout), idf, state, training)
        weights = _compute_ftrl_weights(*state, training)
        features = np.flatnonzero(weights.any(axis=1))
        model = TextClassifier(
            list(class_sizes), training, idf, features, weights[features]
        )
        return replace(
            model, temperature=_fit_temperature(model, examples.filter(is_holdout))
        )
