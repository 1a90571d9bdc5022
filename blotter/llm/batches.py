"""How much text Spark hands to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python workers a few megabytes at a time, unless the session has a limit of its own.

    Otherwise a batch has a fixed number of rows, and both the executor and its
    workers need memory for as many texts, however long they are.
    """
    if spark.conf.get(_LIMIT, None) is None:
        spark.conf.set(_LIMIT, str(BATCH_BYTES))
