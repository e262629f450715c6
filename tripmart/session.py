"""SparkSession configuration for the CLI. The library's results do not depend on these settings."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Adaptive query execution handles skewed joins and sizes the output files of the stored tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile generated methods above this size, so Spark should split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A build runs several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONFIG``. Master, memory and partition settings are left to the cluster."""
    return SparkSession.builder.appName("tripmart").config(map=SPARK_CONFIG)
