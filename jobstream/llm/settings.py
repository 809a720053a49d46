"""Session settings of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from jobstream.session import prepare

_BATCH_BYTES = 4 << 20


def prepare_corpus(spark: SparkSession) -> SparkSession:
    """The library's settings, and small batches for Python tasks, since texts can be long."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    return spark
