"""SparkSession factories for command-line jobs and local mode."""

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single load runs more distinct small plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Without native libraries, Hadoop forks a chmod for every local file, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC",
}


def create_submit_session() -> SparkSession:
    """Create a session for ``spark-submit``, which supplies the master and resource settings."""
    return (
        SparkSession.builder.appName("tickmart")
        .config(map=_COMMON_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    merged_settings = (
        _COMMON_SETTINGS | _LOCAL_SETTINGS | resource_settings | (settings or {})
    )
    builder = SparkSession.builder.appName("tickmart").master(f"local[{cores}]")
    return builder.config(map=merged_settings).getOrCreate()
