"""Detect credentials with regular expressions, using a trigram index to prefilter the texts for each rule."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.trigrams import candidates, build_trigram_index, trigram_query

SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class Rule:
    """Find leftmost non-overlapping matches, skipping those whose ``group`` is shorter than ``min_length``."""

    kind: str
    pattern: re.Pattern[str]
    min_length: int = 1
    group: int = 0

    def spans(self, content: str) -> Iterator[tuple[int, int]]:
        matches = self.pattern.finditer(content)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        min_length=6,
        group=2,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), min_length=20),
    Rule("hex", re.compile(r"[0-9a-f]{24,}")),
)
# Formats from public standards: PEM private keys, JSON web tokens, bearer headers and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    ),
    Rule("jwt", re.compile(r"(?a)(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}")),
    Rule("bearer", re.compile(r"(?ai)\bbearer [\w.~+/-]{20,}=*")),
    Rule("url_password", re.compile(r"://[^\s/:@]+:[^\s/@]+@")),
)
RULES = BASE_RULES + FORMAT_RULES


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Like ``scan_secrets``, but use an existing index from ``build_trigram_index``."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def verify_candidates(texts: pa.Array, candidate_flags: pa.Array) -> pa.Array:
        results = []
        for text, rule_flags in zip(texts, candidate_flags.to_pylist()):
            content, candidate_rules = text.as_py() or "", compress(rules, rule_flags)
            spans = [
                (rule.kind, start, end)
                for rule in candidate_rules
                for start, end in rule.spans(content)
            ]
            results.append(sorted(spans, key=lambda span: span[1]))
        return pa.array(results, pa.list_(SPAN))

    masks = (
        F.array(*[candidates(trigram_query(rule.pattern)) for rule in rules])
        .cast("array<long>")
        .alias("masks")
    )
    docs = index.select(masks, "documents").select(
        "masks", F.posexplode("documents").alias("place", "document")
    )
    candidate_flags = F.transform("masks", lambda mask: F.getbit(mask, "place"))
    return docs.select(
        "document.*",
        verify_candidates("document.text", candidate_flags).alias("secrets"),
    )


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``secrets``: the ``kind``, ``start`` and ``end`` of each full match.

    Offsets are in code points, and ends are exclusive. Matches are sorted by start offset, then by
    rule order; matches from different rules may overlap. A rule with no required trigram, such as
    ``hex``, runs on every text. Each row is scanned independently and in full, including duplicates.
    Null or empty texts have no secrets. Empty input gives empty output, and other columns are dropped.
    """
    return search_index(build_trigram_index(docs), rules)
