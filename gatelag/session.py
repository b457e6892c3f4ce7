"""SparkSession builder with defaults tuned for this library. Any other session works as well."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from gatelag.sources.tables import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen beyond this limit would run ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    MAX_OPEN_FILES_SETTING: str(MAX_OPEN_FILES),
    # With ICU, the first case conversion in a JVM builds a table of all code points, blocking every other task.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("gatelag").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
