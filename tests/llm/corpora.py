"""Synthetic test corpora and reference implementations for computing expected operator results."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tiles import TILE_KEYS, tiled

# Column names that the operators use internally in their query plans.
INTERNAL_COLUMN_NAMES = (
    "version",
    "node",
    "facts",
    "Fields",
    "group",
    "count",
    "line",
    "start",
    "vector",
    "weight",
    "copy",
)


def words(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(num_words, seed, alphabet))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    tokens = text.split(" ")
    for i, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words(num_edits, ("edit", seed)),
    ):
        tokens[i] = word
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns], F.lit("mine"))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def track_tile_pair_counts(
    module: ModuleType, monkeypatch: pytest.MonkeyPatch
) -> list[int]:
    """Patch ``module.tiled`` and return a list that records the number of candidate pairs from each call."""
    pair_counts = []

    def tiled_spy(*args: object) -> DataFrame:
        tiles = tiled(*args)
        pairs_per_tile = tiles.groupBy(*TILE_KEYS).agg(
            F.expr("count_if(is_query) * count_if(NOT is_query) AS pairs")
        )
        pair_counts.append(pairs_per_tile.agg(F.sum("pairs")).first()[0] or 0)
        return tiles

    monkeypatch.setattr(module, "tiled", tiled_spy)
    return pair_counts


def fetch_sql_rows(sql: str, data_dir: str, *tables: str) -> list[tuple]:
    """Run a DuckDB query on the named tables in ``data_dir`` and return the sorted rows."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return sort_rows(connection.sql(sql).fetchall())


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return collect_sorted_rows(df.select(*INTERNAL_COLUMN_NAMES).distinct()) == [
        ("mine",) * len(INTERNAL_COLUMN_NAMES)
    ]
