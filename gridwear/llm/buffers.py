"""Session defaults that limit executor off-heap memory usage when scanning text."""

from pyspark.sql import SparkSession

DEFAULTS = {
    # Each Arrow batch sent to a Python worker is buffered several times.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Each vectored read thread retains a direct buffer the size of a full column chunk. Text tables
    # are dominated by one column, so reading columns in parallel has little benefit.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def apply_buffer_defaults(spark: SparkSession) -> None:
    """Apply `DEFAULTS` to the session without overriding settings that are already configured."""
    for name, value in DEFAULTS.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)
