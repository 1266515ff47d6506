"""Arrow batch size configuration for text sent to Python workers."""

from pyspark.sql import DataFrame

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "4m"


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless already configured, and return ``docs``.

    A worker holds several copies of each batch, so Spark's 64 MB default uses hundreds of MB.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    return docs
