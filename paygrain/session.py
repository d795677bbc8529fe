"""SparkSession builders for the CLI and local development. The library itself works with any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.app.name": "paygrain",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full build generates several hundred classes; a larger cache avoids compiling many of them twice.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_session() -> SparkSession:
    """Get or create a session on the cluster configured by spark-submit."""
    return SparkSession.builder.config(map=_SETTINGS).getOrCreate()


def local_session(cores: int, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a local session with scan and shuffle parallelism sized to `cores`."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return SparkSession.builder.config(
        map=_SETTINGS | local_settings | (settings or {})
    ).getOrCreate()
