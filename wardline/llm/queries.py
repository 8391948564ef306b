"""Run the corpus operators with production settings on a directory with one ``<table>.parquet`` per input."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.classifier import TextClassifier, TrainingConfig, train_classifier
from wardline.llm.embedding_dedup import GraphSearchConfig, similar_vector_components
from wardline.llm.filter_audit import (
    ExactDuplicateFilter,
    LossCategories,
    audit_filters,
)
from wardline.llm.language import identify_language, train_language_identifier
from wardline.llm.line_dedup import remove_similar_lines
from wardline.llm.minhash import MinHash, near_duplicate_components
from wardline.llm.mixing import MIX_COLUMNS, MixingTargets, mixing_rates
from wardline.llm.nearest_neighbours import SearchConfig, nearest_neighbours
from wardline.llm.packing import PackingConfig, pack_documents
from wardline.llm.phrase_dedup import remove_repeated_phrases
from wardline.llm.rows import labelled_sample
from wardline.llm.scratch import ScratchDir
from wardline.llm.secret_scan import BASE_RULES, scan_secrets
from wardline.llm.substring_dedup import remove_repeated_substrings
from wardline.llm.tokens import Encoder
from wardline.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from wardline.llm.vector_codes import Quantizer, compress_vectors
from wardline.operators.joins import measured_join

TOXICITY_THRESHOLD = 0.5
LOW_QUALITY = "low_quality"
DOMAIN_CEILINGS = {LOW_QUALITY: 0.05}
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=1, tiers=(512, 1_024, 2_048))


def load_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids evaluate to false."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _words() -> Column:
    return F.regexp_extract_all(_text_or_empty(), F.lit(r"\S+"), 0)


def quality_filters() -> dict[str, Column | ExactDuplicateFilter]:
    """Return filters for short text, repetitive text, excessive uppercase, markup symbols and exact duplicates."""
    text, words = _text_or_empty(), _words()
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)).cast("long")
        < 65 * F.size(words).cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": ExactDuplicateFilter(),
    }


def train_toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Train the toxicity lexicon on 80% of the labels, holding out the rest for evaluation."""
    return learn_lexicon(docs, labels.filter(~_in_fold(0, 5)))


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    training: TrainingConfig = TrainingConfig(max_examples=8_000),
) -> TextClassifier:
    """Train a domain classifier (one class per language, plus low-quality) on up to ``max_labels`` labelled documents.

    N-gram frequencies use the whole sample; weights are fitted on up to ``training.max_examples`` documents.
    Null labels, null ids and good documents with no language are ignored. Conflicting labels resolve to low-quality.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = labelled_sample(
        docs.select("doc_id", "text", "lang"), quality, max_labels
    )
    domain = (
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .otherwise(F.col("lang"))
        .alias("domain")
    )
    with ScratchDir(docs.sparkSession, "domain-examples") as scratch:
        return train_classifier(
            scratch.table(labelled.select("text", domain)), "domain", training
        )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the word-level vocabulary and add a checksum of each piece's token ids."""
    encoder = Encoder(
        docs.sparkSession,
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )
    pieces = pack_documents(docs, encoder, PACKING).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    metadata_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*metadata_columns, "tier", "step_id", "ids")


def domain_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates that cap low-quality text at 5% of words and rebalance languages."""
    docs = load_table(spark, sf_dir, "documents")
    model = train_domain_classifier(docs, load_table(spark, sf_dir, "labels"))
    rates = mixing_rates(
        docs.select("doc_id", "text", "source"),
        model,
        MixingTargets(ceilings=DOMAIN_CEILINGS),
    )
    domain_probs = F.map_entries("posterior").cast(
        "array<struct<domain: string, probability: double>>"
    )
    return rates.select("doc_id", "source", *MIX_COLUMNS).withColumn(
        "posterior", domain_probs
    )


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduplicated = remove_similar_lines(docs)
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def repeated_substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in substrings of 50+ bytes seen in an earlier document, and hash the remainder."""
    deduplicated = remove_repeated_substrings(
        load_table(spark, sf_dir, "documents").select("doc_id", "text"), min_bytes=50
    )
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = load_table(spark, sf_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_lexicon(docs, load_table(spark, sf_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    vectors = load_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), SearchConfig(k=10)
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.85 on five-word shingles."""
    return near_duplicate_components(
        load_table(spark, sf_dir, "documents"), MinHash(threshold=0.85)
    ).drop("version")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = load_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, 3)
    predictions = identify_language(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for the base rules."""

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, at cosine similarity >= 0.93."""
    return similar_vector_components(
        load_table(spark, sf_dir, "embeddings"),
        GraphSearchConfig(threshold=0.93),
        "label",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 512, 1,024 or 2,048 tokens."""
    return packed_pieces(load_table(spark, sf_dir, "documents")).drop("ids")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each of the five quality filters removes per source, for every filter order and on average."""
    loss_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    losses = LossCategories(load_table(spark, sf_dir, "labels"), loss_conditions)
    source = F.coalesce("source", F.lit(""))
    return audit_filters(
        load_table(spark, sf_dir, "documents"), quality_filters(), source, losses
    ).drop("filter_name")


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize each vector to 16 bytes and report its error, its label's total error and a codebook digest."""
    vectors = load_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed = compress_vectors(
        vectors, Quantizer(scale=256, parts=16, entries=64, rounds=2)
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    label_errors = compressed.rows.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    return measured_join(compressed.rows, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def repeated_phrase_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in repeated 20-word sequences, and hash the remaining words."""
    deduplicated = remove_repeated_phrases(
        load_table(spark, sf_dir, "documents").select("doc_id", "text"), window_words=20
    )
    num_removed = F.aggregate(
        "removed_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id", num_removed.alias("n_removed"), _words().alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )
