"""Co-locate the rows of each cell in tiles of bounded size for pairwise comparison.

Rows have ``cell`` and ``is_visitor`` columns. Each probe row (``is_visitor``) is to be compared
with the indexed (resident) rows of its cell.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardlens.llm.arrays import run_offsets, sum_by_list
from wardlens.llm.documents import stored
from wardlens.operators.lookup import lookup_join


def find_skewed_cells(df: DataFrame, tile_rows: int) -> DataFrame:
    """Return cells with over ``tile_rows`` rows on either side, and each side's salt count."""
    is_probe = col("is_visitor")
    salt_counts = df.groupBy("cell").agg(
        ceil(count_if(~is_probe) / tile_rows).alias("resident_parts"),
        ceil(count_if(is_probe) / tile_rows).alias("visitor_parts"),
    )
    return stored(salt_counts.filter("resident_parts > 1 OR visitor_parts > 1"))


def repartition_by_tile(
    df: DataFrame, skewed_cells: DataFrame, id_col: str
) -> DataFrame:
    """Repartition and sort rows by ``tile``, with indexed rows before probe rows.

    A cell without skew is one tile. Both sides of a skewed cell are salted by the hash of
    ``id_col``, with one tile per pair of salts, so each probe/indexed pair occurs exactly once.
    """
    is_probe = col("is_visitor")
    indexed_salts = coalesce("resident_parts", lit(1))
    probe_salts = coalesce("visitor_parts", lit(1))
    salt = pmod(xxhash64(id_col), when(is_probe, probe_salts).otherwise(indexed_salts))
    num_replicas = when(is_probe, indexed_salts).otherwise(probe_salts)
    replica_ids = when(num_replicas > 0, sequence(lit(0), num_replicas - 1))
    tile = when(is_probe, xxhash64("cell", "opposite", salt)).otherwise(
        xxhash64("cell", salt, "opposite")
    )
    return (
        lookup_join(df, skewed_cells, ["cell"])
        .withColumn("opposite", explode(replica_ids))
        .select(tile.alias("tile"), *df.drop("cell").columns)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_visitor")
    )


def tile_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, probe start and end offsets of each tile that has rows on both sides."""
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    starts, ends = tile_offsets[:-1], tile_offsets[1:]
    probe_starts = ends - sum_by_list(
        batch["is_visitor"].to_numpy(zero_copy_only=False), tile_offsets
    )
    has_both_sides = (starts < probe_starts) & (probe_starts < ends)
    return starts[has_both_sides], probe_starts[has_both_sides], ends[has_both_sides]
