"""SparkSession setup for running the library on its own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch can exceed the default cache size of 100 classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation, each stream has its own class loader and shares no generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Local mode runs in a single JVM, so tune GC for throughput and use transparent huge pages.
LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=256m"
)

_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    # Landed messages compress tenfold, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # On a local disk, the default manager starts several processes for each file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the configured master, or locally with ``local_cores`` cores.

    Any other session works as well: no result depends on these settings or on the session's
    time zone.
    """
    builder = SparkSession.builder.appName("tickloom").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
