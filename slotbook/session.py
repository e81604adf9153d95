"""Recommended SparkSession configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    # Each schedule fans out to dozens of days after a shuffle, so even small partitions are costly.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs generate more classes than the default limit of 100, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "slotbook") -> SparkSession.Builder:
    """Return a builder with the recommended config, leaving master and resources to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)
