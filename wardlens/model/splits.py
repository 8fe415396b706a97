"""Exact, reproducible stratified splits and folds of the complete rows.

Within a tier, rows are ordered by a seeded hash of their key and divided into splits of exact
sizes. Only the boundary rows are looked up. Each row is then assigned to a split by comparing
its sort key with the boundaries, so the full dataset is neither sorted nor shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    exists,
    expr,
    get,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from wardlens.model.features import LABEL, is_complete
from wardlens.operators.bounded import collect_bounded, map_lookup
from wardlens.options import MAX_TIERS

TRAIN, TEST = "train", "test"
SEED = 42
TEST_FRACTION = Fraction(1, 4)

# Rows are bucketed by this many leading hash bits. Only buckets containing a boundary are sorted.
_BUCKET_BITS = 12

# Maps each tier's row count to the sizes of its splits.
SplitAllocator = Callable[[Mapping[str, int]], Mapping[str, Sequence[int]]]


def tier_sizes(rows: DataFrame, size: Column | None = None) -> dict[str, int]:
    """Return each tier's complete row count, or a custom ``size`` aggregate, in code point order."""
    sizes_df = (
        rows.filter(is_complete())
        .groupBy(LABEL)
        .agg(count("*") if size is None else size)
    )
    return dict(sorted(collect_bounded(sizes_df, MAX_TIERS, "risk tiers")))


def allocate_train_counts(
    sizes: Mapping[str, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Return training row counts per tier, holding out ``test_fraction`` of all rows (rounded up).

    Uses the largest remainder method: each tier gets its proportional count, rounded down, and
    the tiers with the largest remainders get one extra row.
    """
    total = sum(sizes.values())
    train_total = total - math.ceil(total * test_fraction)
    train_counts = {tier: train_total * size // total for tier, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda tier: (-(train_total * sizes[tier] % total), tier)
    )
    for tier in by_remainder[: train_total - sum(train_counts.values())]:
        train_counts[tier] += 1
    return train_counts


def _find_split_boundaries(
    hashed_df: DataFrame, allocator: SplitAllocator
) -> dict[str, list[dict]]:
    """Return, for each tier, the lowest sort key of every split except the first.

    A single pass counts rows per bucket, which gives each boundary's bucket and its rank within it.
    """
    hashed_df = hashed_df.withColumn(
        "bucket", shiftright("draw.hash", 64 - _BUCKET_BITS)
    )
    bucket_counts = hashed_df.groupBy(LABEL, "bucket").count().groupBy(LABEL)
    histogram_df = bucket_counts.agg(
        sort_array(collect_list(struct("bucket", "count"))).alias("all")
    )
    histograms = collect_bounded(
        histogram_df.select(LABEL, "all.bucket", "all.count"), MAX_TIERS, "tiers"
    )
    split_sizes = allocator(
        {tier: sum(counts) for tier, _, counts in sorted(histograms)}
    )

    positions = {tier: [] for tier in split_sizes}
    for tier, buckets, counts in histograms:
        offsets = [0, *accumulate(counts)]
        for split_end in accumulate(split_sizes[tier]):
            if split_end < offsets[-1]:
                bucket_index = bisect_left(offsets, split_end + 1) - 1
                positions[tier].append(
                    [buckets[bucket_index], split_end + 1 - offsets[bucket_index]]
                )
    target_positions = map_lookup(col(LABEL), positions, "array<array<bigint>>")
    rank_in_bucket = row_number().over(
        Window.partitionBy(LABEL, "bucket").orderBy("draw")
    )
    # Each target position matches exactly one row, which bounds the collect.
    boundaries_df = (
        hashed_df.filter(exists(target_positions, lambda pos: pos[0] == col("bucket")))
        .withColumn("place", array("bucket", rank_in_bucket))
        .filter(array_contains(target_positions, col("place")))
    )
    by_position = {
        (row[LABEL], *row.place): row.draw.asDict() for row in boundaries_df.collect()
    }
    return {
        tier: [by_position[tier, *pos] for pos in targets]
        for tier, targets in positions.items()
    }


def _split_index(
    dataset: DataFrame, allocator: SplitAllocator, key: str, seed: int
) -> Column:
    """Return each row's zero-based split index within its tier, or null for incomplete rows."""
    sort_key = expr(f"struct(xxhash64({seed}, {key}) AS hash, string({key}) AS key)")
    boundaries = _find_split_boundaries(
        dataset.filter(is_complete()).select(LABEL, sort_key.alias("draw")), allocator
    )
    tier_boundaries = map_lookup(
        col(LABEL), boundaries, "array<struct<hash: bigint, key: string>>"
    )
    return when(
        is_complete(),
        F.size(F.filter(tier_boundaries, lambda boundary: boundary <= sort_key)),
    )


def with_split(
    dataset: DataFrame,
    key: str = "line_no",
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: train, test, or null for incomplete rows. ``key`` must be unique."""

    def allocate_splits(sizes: Mapping[str, int]) -> dict[str, tuple[int, int]]:
        train_counts = allocate_train_counts(sizes, test_fraction)
        return {
            tier: (train_counts[tier], size - train_counts[tier])
            for tier, size in sizes.items()
        }

    split_name = get(
        lit([TRAIN, TEST]), _split_index(dataset, allocate_splits, key, seed)
    )
    return dataset.withColumn("split", split_name)


def with_fold(
    dataset: DataFrame, num_folds: int, key: str = "line_no", seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold`` column, which is null for incomplete rows.

    Round-robin allocation continues across tiers, so folds are balanced per tier and overall.
    """

    def allocate_folds(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        offsets = accumulate(sizes.values(), initial=0)
        return {
            tier: [
                len(range((fold - offset) % num_folds, size, num_folds))
                for fold in range(num_folds)
            ]
            for (tier, size), offset in zip(sizes.items(), offsets)
        }

    return dataset.withColumn(
        "fold", _split_index(dataset, allocate_folds, key, seed) + 1
    )
