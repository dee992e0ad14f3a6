"""Run skew-tolerant pairwise comparisons within groups of any size.

A group whose total weight exceeds the capacity is hash-partitioned by id into blocks, and each
pair of blocks forms a tile. Every pair of members is compared in exactly one tile, tiles are
bounded in size and distributed across tasks, and pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cyclespark.sources.folders import materialize


def assign_tiles(
    members_df: DataFrame, weight: Column, capacity: int, settled: Column | None = None
) -> DataFrame:
    """Replicate each row, which must have ``group`` and ``id``, for every ``tile`` it belongs to.

    ``side`` is 0 in a single-block tile. In a two-block tile it is 1 or 2, and only pairs from
    opposite sides should be compared. ``settled`` members need no comparison with each other, so
    the cost of a mostly settled group is linear in its size.
    """
    members_df = members_df.withColumn(
        "settled", lit(False) if settled is None else settled
    )
    settled = col("settled")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / capacity)

    block_counts_df = members_df.groupBy("group").agg(
        count_blocks(~settled).alias("open"), count_blocks(settled).alias("shut")
    )
    split_groups_df = materialize(
        block_counts_df.filter("open != 1 OR shut != 0"), "split-groups"
    )

    unsettled_blocks = coalesce("open", lit(1))
    total_blocks = unsettled_blocks + coalesce("shut", lit(0))
    row_hash = xxhash64("group", "id")
    block_id = when(settled, unsettled_blocks + pmod(row_hash, "shut")).otherwise(
        pmod(row_hash, unsettled_blocks)
    )
    partners = sequence(
        lit(0), when(settled, unsettled_blocks).otherwise(total_blocks) - 1
    )
    block, partner = col("block"), col("partner")
    tile_key = xxhash64("group", least(block, partner), greatest(block, partner))
    return (
        members_df.join(split_groups_df, "group", "left")
        .filter(unsettled_blocks > 0)
        .withColumn("block", block_id)
        .withColumn("partner", explode(partners))
        .withColumn("tile", when(total_blocks == 1, col("group")).otherwise(tile_key))
        .withColumn(
            "side", when(block == partner, 0).when(block < partner, 1).otherwise(2)
        )
        .drop("group", "settled", "open", "shut", "block", "partner")
    )


def map_tiles(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete tiles, with each tile sorted by ``sort_cols``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            last_tile_start = tile_bounds(batch)[-2]
            pending = batch[last_tile_start:]
            if last_tile_start:
                yield from kernel(batch[:last_tile_start])
        if pending is not None:
            yield from kernel(pending)

    sorted_df = df.repartition("tile").sortWithinPartitions("tile", *sort_cols)
    return sorted_df.mapInArrow(process_partition, schema)


def tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile in a batch, followed by the end offset of the last."""
    tiles = batch["tile"].to_numpy()
    return np.concatenate(
        [[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]]
    )
