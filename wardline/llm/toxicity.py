"""Score toxicity with a weighted lexicon, either supplied or learned from labelled texts.

Texts and terms are normalized identically, and one Aho-Corasick pass finds all terms and exception phrases.
The score is a logistic function of the log term density: the weight of matches outside exceptions, per word of text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import iter_utf8_bytes
from wardline.llm.folding import fold_and_tokenize, is_confusable_match, to_skeleton
from wardline.llm.minhash import MinHash
from wardline.llm.rows import labelled_sample, text, with_struct_fields
from wardline.llm.scratch import ScratchDir

STEM_LENGTHS = range(3, 9)
MIN_TOXIC_SHARE = 0.5
MIN_OWN_USES = 2
MIN_EXCEPTION_TEXTS = 3
PRIOR_WORDS = 20
WORDS_PER_EXAMPLE = 400


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing ``*`` matches any suffix. Matches inside an exception are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -4.0
    slope: float = 2.0


class TermMatch(NamedTuple):
    """A matched term. ``start`` is the offset of the preceding space in the normalized text."""

    start: int
    end: int
    weight: float
    term: str


class _Matcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := fold_and_tokenize(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                key = to_skeleton(pattern)
                self._automaton.add_word(
                    key, [*self._automaton.get(key, []), (pattern, weight, term)]
                )
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[TermMatch]:
        """Return the highest-weighted match at each word of a normalized text, excluding matches inside exceptions."""
        matches = (
            self._automaton.iter(to_skeleton(normalized))
            if len(self._automaton)
            else ()
        )
        candidates = [
            TermMatch(start, last + 1, weight, term)
            for last, entries in matches
            for pattern, weight, term in entries
            if is_confusable_match(
                pattern, normalized[(start := last + 1 - len(pattern)) : last + 1]
            )
        ]
        hits, exception_end = {}, 0
        for hit in sorted(
            candidates,
            key=lambda hit: (
                hit.start,
                hit.weight is not None,
                hit.weight or 0,
                hit.term,
            ),
        ):
            if hit.weight is None:
                exception_end = max(exception_end, hit.end)
            elif hit.end > exception_end:
                hits[hit.start] = hit
        return list(hits.values())


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1), the matched ``toxic_terms``, and ``density`` (their total weight per 1,000 words).

    Each row is scored independently on its full text, including duplicates. Null or empty text scores the same
    as text with no matches. The word count is smoothed so that very short texts do not get extreme densities.
    Weight ties at the same word go to the term that sorts last. Empty input produces empty output.
    """

    @F.arrow_udf("score double, density double, toxic_terms array<string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(lexicon)
        for texts in batches:
            density, terms = np.empty(len(texts)), []
            for row, content in enumerate(texts):
                words = fold_and_tokenize(content.as_py())
                hits = matcher.hits(_join_and_pad(words))
                density[row] = (
                    1_000
                    * max(sum(hit.weight for hit in hits), 0)
                    / (len(words) + PRIOR_WORDS)
                )
                terms.append(sorted({hit.term for hit in hits}))
            scores = _sigmoid(lexicon.intercept + lexicon.slope * np.log1p(density))
            columns = [scores, density, pa.array(terms, pa.list_(pa.string()))]
            yield pa.StructArray.from_arrays(
                columns, ["score", "density", "toxic_terms"]
            )

    return with_struct_fields(docs, score(text()))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, or every word of a duplicated toxic text would look toxic."""

    @F.arrow_udf("binary")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles[:1].tobytes()
                for shingles in map(MinHash().shingles, iter_utf8_bytes(texts))
            ]
        )

    return (
        examples.withColumn("family", min_shingle_hash("text"))
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
    )


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Count each word and stem in ``toxic`` and ``clean`` texts; ``recurs`` flags those in multiple toxic texts.

    Each word counts once per text, and long texts are down-weighted so that they cannot dominate the counts.
    """

    @F.arrow_udf("array<string>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_sets = (set(fold_and_tokenize(content.as_py())) for content in texts)
        return pa.concat_arrays(
            [
                pa.array([list(word_set)], pa.list_(pa.string()))
                for word_set in word_sets
            ]
        )

    words = examples.select(
        "toxic",
        F.xxhash64("text").alias("example"),
        extract_distinct_words("text").alias("words"),
    )
    words = words.withColumn(
        "use", WORDS_PER_EXAMPLE / F.greatest(F.size("words"), F.lit(WORDS_PER_EXAMPLE))
    )
    toxic_example = F.when(F.col("toxic"), F.col("example"))
    words = (
        words.select("toxic", "example", "use", F.explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(
            F.expr("sum(if(toxic, use, 0)) AS toxic"),
            F.expr("sum(if(toxic, 0, use)) AS clean"),
            F.min(toxic_example).alias("first"),
            F.max(toxic_example).alias("last"),
        )
    )
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= size, F.concat(word.substr(1, size), F.lit("*")))
        for size in STEM_LENGTHS
    ]
    terms = (
        words.withColumn("term", F.explode(F.array(word, *stems)))
        .dropna(subset="term")
        .groupBy("term")
    )
    recurs = F.min("first") < F.max("last")
    return terms.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        recurs.alias("recurs"),
    )


def _learn_weights(examples: DataFrame, scratch: ScratchDir) -> dict[str, float]:
    """Return the log odds ratio of each term significantly associated with toxicity, corrected for multiple testing."""
    counts = scratch.table(_count_term_occurrences(examples))
    total_toxic, total_clean, num_tests = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count_if("recurs")
    ).first()
    if not (num_tests and total_clean):
        return {}
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    frequency = toxic + clean
    log_likelihood_ratio = toxic * F.log(toxic / frequency / base_rate) + F.coalesce(
        clean * F.log(clean / frequency / (1 - base_rate)), F.lit(0)
    )
    min_share = max(MIN_TOXIC_SHARE, base_rate)
    is_significant = (
        F.col("recurs")
        & (toxic >= min_share * frequency)
        & (log_likelihood_ratio >= math.log(10 * num_tests))
    )

    # Score each stem only on occurrences not covered by longer terms, so that redundant stems are dropped.
    weights = {}
    covered = defaultdict(lambda: np.zeros(2))
    candidates = (
        counts.filter(is_significant).select("term", "toxic", "clean").collect()
    )
    for term, *term_counts in sorted(
        candidates, key=lambda row: (row.term.endswith("*"), -len(row.term), row.term)
    ):
        residual = term_counts - covered[term]
        if residual[0] >= max(MIN_OWN_USES, min_share * residual.sum()):
            weights[term] = math.log(
                (residual[0] + base_rate)
                / (residual[1] + 1 - base_rate)
                * total_clean
                / total_toxic
            )
            for stem in {term.rstrip("*")[:size] for size in STEM_LENGTHS}:
                covered[f"{stem}*"] += residual
    return weights


def _learn_exceptions(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return matched words, alone or with an adjacent word, that occur in several clean texts and no toxic ones."""

    @F.arrow_udf("array<string>")
    def extract_contexts(texts: pa.Array) -> pa.Array:
        matcher, phrases = _Matcher(lexicon), []
        for content in texts:
            normalized = _join_and_pad(fold_and_tokenize(content.as_py()))
            contexts = set()
            for hit in matcher.hits(normalized):
                end = normalized.index(" ", hit.end - 1)
                prev_start = max(normalized.rfind(" ", 0, hit.start), 0)
                next_end = max(normalized.find(" ", end + 1), end)
                contexts |= {
                    normalized[prev_start:end].strip(),
                    normalized[hit.start : end].strip(),
                    normalized[hit.start : next_end].strip(),
                }
            phrases.append(list(contexts))
        return pa.array(phrases, pa.list_(pa.string()))

    phrases = examples.select(
        "toxic", F.explode(extract_contexts("text")).alias("phrase")
    ).groupBy("phrase")
    phrase_flags = phrases.agg(
        (~F.bool_or("toxic") & (F.count("*") >= MIN_EXCEPTION_TEXTS)).alias("harmless")
    )
    return sorted(row.phrase for row in phrase_flags.filter("harmless").collect())


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the intercept and slope by logistic regression, with a ridge penalty towards their current values."""
    scored = (
        score_toxicity(examples, lexicon)
        .select("density", "toxic")
        .toArrow()
        .sort_by("density")
    )
    features = np.column_stack(
        [np.ones(scored.num_rows), np.log1p(scored["density"].to_numpy())]
    )
    labels = scored["toxic"].to_numpy().astype(float)
    prior = np.array([lexicon.intercept, lexicon.slope])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (np.logaddexp(0, logits) - labels * logits).sum() + (
            (coefs - prior) ** 2
        ).sum() / 2

    coefs = prior
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + coefs - prior)
        coefs = min((coefs - step / 4**exponent for exponent in range(5)), key=loss)
    return replace(lexicon, intercept=float(coefs[0]), slope=float(coefs[1]))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon({}),
    max_examples: int = 20_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with terms, exceptions and coefficients learned from at most ``max_examples`` documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, a document
    with conflicting labels is treated as toxic, and near-duplicates count once. Without labels nothing is added.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    examples = labelled_sample(docs.select("doc_id", text()), doc_labels, max_examples)
    with ScratchDir(docs.sparkSession, "lexicon") as scratch:
        examples = scratch.table(_drop_near_duplicates(examples))
        lexicon = replace(
            base_lexicon,
            weights={**_learn_weights(examples, scratch), **base_lexicon.weights},
        )
        lexicon = replace(
            lexicon,
            exceptions=[
                *base_lexicon.exceptions,
                *_learn_exceptions(examples, lexicon),
            ],
        )
        return _calibrate(examples, lexicon)
