"""The size of the batches in which texts go to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = "8m"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands rows to Python 8 MB at a time.

    Texts vary too much in length for a limit on rows, and each running task holds several copies of a
    batch beside the executor's heap.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs
