"""Helpers for collecting execution metrics from the Spark event log."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def event_log(spark, log_dir: Path) -> Iterator[None]:
    """Enable Spark event logging for this block only, since session-wide logging would slow down every test."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "load", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def _sum_log_metric(log_dir: Path, pattern: str) -> int:
    return sum(map(int, re.findall(pattern, (log_dir / "load").read_text())))


def count_rows_shuffled_or_written(log_dir: Path) -> int:
    return _sum_log_metric(log_dir, r'Records Written":(\d+)')


def count_rows_read(log_dir: Path) -> int:
    return _sum_log_metric(log_dir, r'"Records Read":(\d+)')


def count_spark_jobs(log_dir: Path) -> int:
    return (log_dir / "load").read_text().count('"Event":"SparkListenerJobStart"')
