"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB to keep streaming state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resource sizing.

    Results do not depend on these settings, so the library also works in an existing session.
    """
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SPARK_CONF)
