"""Arrow batch size limits for text sent to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cyclespark.session import limit_arrow_batch_size


def limit_text_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, as text batches are tens of megabytes by default."""
    limit_arrow_batch_size(spark)
