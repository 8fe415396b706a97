"""Training pipeline: split the dataset, fit on the training set and evaluate on the test set."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.model.classifier import TierModel
from wardlens.model.fitting import balanced_weights, fit, aggregate_examples
from wardlens.model.metrics import classification_report, round_report
from wardlens.model.splits import (
    TEST,
    TRAIN,
    tier_sizes,
    allocate_train_counts,
    with_split,
)
from wardlens.operators.bounded import create_small_df
from wardlens.session import run_concurrently
from wardlens.sources.published import publish

MODEL_FOLDER = "model"
REPORT_FOLDER = "model_report"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its source dataset.

    ``rows`` holds all rows and ``tallies`` the aggregated examples. Both have a ``split`` column.
    """

    model: TierModel
    rows: DataFrame
    tallies: DataFrame

    def report(self) -> DataFrame:
        """Return the classification report for the test set, rounded for display."""
        test_df = self.tallies.filter(col("split") == TEST)
        return round_report(classification_report(self.model.score(test_df)))


def train(dataset: DataFrame, key: str = "line_no") -> TrainingResult:
    """Hold out a stratified 25% of the complete rows and fit on the rest."""
    split_df = with_split(dataset, key)
    examples_df = aggregate_examples(split_df, "split")
    return TrainingResult(
        fit(examples_df.filter(col("split") == TRAIN)), split_df, examples_df
    )


def train_and_publish(
    dataset: DataFrame, output_dir: str, key: str = "line_no"
) -> TrainingResult:
    """Train a model and publish it with its test set report to ``output_dir``."""
    spark = dataset.sparkSession
    result = train(dataset, key)
    run_concurrently(
        spark,
        partial(result.model.save, spark, f"{output_dir}/{MODEL_FOLDER}"),
        lambda: publish(result.report(), f"{output_dir}/{REPORT_FOLDER}"),
    )
    return result


def train_final(dataset: DataFrame) -> TierModel:
    """Fit on all complete rows, with no holdout set."""
    return fit(aggregate_examples(dataset))


def balanced_class_weights(dataset: DataFrame) -> DataFrame:
    """Return the training row count and balanced class weight for each tier."""
    train_counts = allocate_train_counts(tier_sizes(dataset))
    rows = [
        {"risk_tier": tier, "training_rows": train_counts[tier], "weight": weight}
        for tier, weight in balanced_weights(train_counts).items()
    ]
    schema = "risk_tier string, training_rows bigint, weight double"
    return create_small_df(dataset.sparkSession, rows, schema)
