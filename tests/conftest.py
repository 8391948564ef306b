"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from wardline.operators import joins
from wardline.session import build_session
from wardline.sources.encounters import load_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).tables()
    )


@pytest.fixture
def make_tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes lists of rows, keyed by table name, to a temporary data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def make_extracts(
    spark: SparkSession, make_tables: Callable[..., str]
) -> Callable[..., DataFrame]:
    """Return a factory that builds extracts from flat rows, defaulting to sequential line IDs in batch 1."""

    def build_extracts(*rows: dict) -> DataFrame:
        records = [
            {"line_id": line_id, "batch_no": 1, **row}
            for line_id, row in enumerate(rows, start=1)
        ]
        return load_extracts(spark, make_tables(encounter_extracts=records))

    return build_extracts


@pytest.fixture
def small_hot_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot key threshold so that small tables exercise the salted join paths."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)
