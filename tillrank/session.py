"""SparkSession setup and default configuration for tillrank jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tillrank.operators.ranking import MAX_HEAP_ROWS

# Static settings that Spark only reads at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Iterative jobs and streaming micro-batches repeat their plans, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance tuning for large or skewed inputs. These settings never affect results.
SQL_SETTINGS = {
    # Split skewed join partitions even if the next aggregate then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sort instead of allocating a heap when a SQL report is given a very large limit.
    "spark.sql.execution.topKSortFallbackThreshold": str(MAX_HEAP_ROWS + 1),
    # Keep one sketch per store or day in a hash map instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, preserving SQL settings configured by the cluster or the caller."""
    conf = (
        SparkConf()
        .setAppName("tillrank")
        .setAll((STARTUP_SETTINGS | (settings or {})).items())
    )
    if master:
        conf.setMaster(master)
    return apply_default_settings(SparkSession.builder.config(conf=conf).getOrCreate())


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply defaults for any unset SQL settings. Also works on externally created sessions."""
    for name, value in SQL_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
