"""Materialize intermediate tables in shared storage and clean them up when they are no longer needed."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.workspace import configured, scratch_folder, stage

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return configured(spark, SHUFFLE_CLEANUP_CONF, True)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table that an operator's result depends on."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return stage(df, purpose)


class ScratchDir:
    """A temporary directory for one operator call's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, purpose)
        self._tables = 0

    def table(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet so that it survives executor loss and Spark can split skewed joins on it."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path, compression=compression)
        return self._spark.read.schema(df.schema).parquet(path)

    def counted(self, df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
        """Materialize ``df`` with ``table`` and count the rows matching ``condition`` without an extra job."""
        observation = Observation()
        return (
            self.table(
                df.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
            ),
            observation.get["rows"],
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
