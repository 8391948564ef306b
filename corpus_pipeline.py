"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory. All stages
except the last return only the columns of ``documents``. Empty input produces empty output. See each
stage's operator for how it handles nulls, long texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import queries
from wardline.llm.line_dedup import remove_similar_lines
from wardline.llm.minhash import MinHash, drop_near_duplicates
from wardline.llm.mixing import MixingTargets, mixing_rates, resample
from wardline.llm.scratch import keep
from wardline.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A document that retains less than this fraction of its characters after line deduplication is mostly duplicate text.
MIN_KEPT_SHARE = 0.5

# Sample 80% of the good-quality tokens. Upsampling is disabled because it would reintroduce duplicates.
MIX = MixingTargets(ceilings=queries.DOMAIN_CEILINGS, size=0.8, max_rate=1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled corpus. Null and empty texts are kept."""
    lexicon = queries.train_toxicity_lexicon(*_load_labelled_corpus(spark, sf_dir))
    scored = score_toxicity(docs.select(DOCUMENT_COLUMNS), lexicon)
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, update ``n_chars`` and drop documents that become blank or lose most of their text."""
    cleaned = remove_similar_lines(
        docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("chars_before"))
    )
    is_modified = F.size("removed_lines") > 0
    char_count = F.length("text")
    is_stub = (char_count < MIN_KEPT_SHARE * F.col("chars_before")) | ~F.col(
        "text"
    ).rlike(r"[^ \t\r\n]")
    cleaned = cleaned.withColumn(
        "n_chars", F.when(is_modified, char_count).otherwise(F.col("n_chars"))
    )
    return cleaned.filter(~(is_modified & is_stub)).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), MinHash(threshold=0.8, shingle_words=5)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample over-represented languages, and low-quality text if it exceeds its ceiling."""
    model = queries.train_domain_classifier(*_load_labelled_corpus(spark, sf_dir))
    return resample(mixing_rates(docs.select(DOCUMENT_COLUMNS), model, MIX))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk, with its sequence position and training step."""
    return queries.packed_pieces(docs)


def _load_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw documents and their labels, which apply to the text before any stage modifies it."""
    return queries.load_table(spark, sf_dir, "documents"), queries.load_table(
        spark, sf_dir, "labels"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = queries.load_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = keep(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
