"""Streaming file source that reads a feed from a landing folder."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_seconds
from pyspark.sql.types import StructType

from cyclespark.sources.folders import Folder

# Caps the micro-batch size, which also limits how much data a skewed key can send to one task.
MAX_BYTES_PER_BATCH = 8 * 1024**3


class ParquetStreamSource:
    """Read Parquet files with an explicit schema from a folder and its subfolders."""

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = schema

    def stream(self, bytes_per_batch: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Return a streaming DataFrame that reads each delivered file once."""
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
        ).parquet(self.folder.path)

    def replay(
        self, df: DataFrame, arrival_col: str, num_parts: int, staging: Folder
    ) -> Iterator[Folder]:
        """Replay a recorded feed in ``arrival_col`` order, delivering one part per iteration.

        Parts are roughly equal in size. There may be fewer than ``num_parts`` if the feed has few
        distinct arrival times. An empty feed yields one empty part.
        """
        arrival_seconds = unix_seconds(arrival_col)
        quantiles = [part / num_parts for part in range(1, num_parts)]
        boundaries = (
            df.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
            if quantiles
            else []
        )
        part = sum(
            ((arrival_seconds > boundary).cast("int") for boundary in boundaries or []),
            lit(0),
        )
        df.withColumn("part", part).write.partitionBy("part").parquet(staging.path)
        if not staging.glob("part=*"):
            (staging / "part=0").create()
        for index in range(num_parts):
            staged_dir = staging / f"part={index}"
            target_dir = self.folder / f"{staging.name}-{index}"
            if staged_dir.exists():
                staged_dir.move_to(target_dir)
                yield target_dir
