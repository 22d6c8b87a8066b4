"""SparkSession setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse generated code, which would be evicted at the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Cluster and caller configuration takes precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Shuffled hash joins avoid sorting both sides. AQE picks them only when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(
    name: str = "tastemesh", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
