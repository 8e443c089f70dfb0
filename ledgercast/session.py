"""SparkSession helpers. The library works with any session; the CLI builds one with the settings below."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every Column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Hundreds of models share the same generated code, and their full query plans are not needed.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Training creates three small broadcasts per tree level, and each allocates a full block.
    "spark.broadcast.blockSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Artifact isolation is unnecessary with a single session and slows every compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgercast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus SQL setting overrides, leaving ``spark`` unchanged."""
    derived = spark.newSession()
    # A builder can apply settings to a running session that ``conf.set`` rejects, so copy them with the same JVM call.
    for key, value in spark.conf.getAll.items() - derived.conf.getAll.items():
        derived._jsparkSession.sessionState().conf().setConfString(key, value)
    for key, value in settings.items():
        derived.conf.set(key, value)
    return derived
