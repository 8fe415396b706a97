"""Library-specific Spark configuration options and their defaults."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Option:
    """An integer or boolean option read from the session configuration."""

    name: str
    default: int | bool

    def of(self, spark: SparkSession) -> int | bool:
        raw_value = spark.conf.get(self.name, str(self.default))
        return (
            raw_value.lower() == "true"
            if isinstance(self.default, bool)
            else int(raw_value)
        )


# Maximum estimated size, in bytes, of a table that a lookup join may broadcast.
BROADCAST_BYTES = Option("spark.wardlens.broadcastBytes", 64 * 2**20)

# Maximum bytes of input files that a stream reads per micro-batch.
BATCH_BYTES = Option("spark.wardlens.batchBytes", 16 * 2**30)

# Number of buckets for a stream's state, applied when the state is first written.
STATE_BUCKETS = Option("spark.wardlens.stateBuckets", 16)

# Whether to fit the classifier on rotated indicator features. It converges to the same optimum in
# fewer iterations, but the vectors are dense, so disable this for thousands of categories.
ROTATE_INDICATORS = Option("spark.wardlens.rotateIndicators", True)

# Limits on what a job may hold in memory. Exceeding one fails the job; data is never truncated.
MAX_COLUMNS = Option("spark.wardlens.maxColumns", 10_000)
MAX_CATEGORIES = Option("spark.wardlens.maxCategories", 100_000)
MAX_TIERS = Option("spark.wardlens.maxTiers", 1_000)
MAX_COEFFICIENTS = Option("spark.wardlens.maxCoefficients", 1_000_000)
