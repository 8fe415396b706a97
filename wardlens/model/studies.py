"""Classifier experiments: a baseline, cross-validation, ablations and a what-if analysis."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardlens.functions.tiers import HIGH, LOW, MEDIUM
from wardlens.model.classifier import TierModel, tier_probability
from wardlens.model.features import ALL_FEATURES, LABEL, RATING, Features, is_complete
from wardlens.model.fitting import fit, aggregate_examples
from wardlens.model.metrics import classification_report, overall_scores
from wardlens.model.splits import TEST, TRAIN, with_fold, with_split
from wardlens.operators.bounded import create_small_df
from wardlens.session import run_concurrently

MAX_RATING = 5

# Values of C, the inverse regularization strength.
PENALTY_GRID = (Decimal("0.01"), Decimal("0.10"), Decimal("1.00"))

ABLATIONS = {
    "all_features": ALL_FEATURES,
    "without_conditions_reported": ALL_FEATURES.without("conditions_reported"),
    "without_rating": ALL_FEATURES.without(RATING),
}


def rating_baseline_report(dataset: DataFrame) -> DataFrame:
    """Return the classification report for a fixed rule: up to 2 stars High, 3 Medium, else Low."""
    rating = col(RATING)
    prediction = when(rating <= 2, HIGH).when(rating == 3, MEDIUM).otherwise(LOW)
    outcomes = dataset.filter(is_complete()).groupBy(
        LABEL, prediction.alias("predicted_tier")
    )
    return classification_report(outcomes.agg(count("*").alias("rows")))


def _predict(model: TierModel, examples_df: DataFrame) -> DataFrame:
    return model.score(examples_df).select(LABEL, "predicted_tier", "rows")


def cross_validate(
    dataset: DataFrame, grid: Sequence[Decimal] = PENALTY_GRID, num_folds: int = 4
) -> DataFrame:
    """Return validation scores for each C and fold, using a model fitted on the other folds.

    A fold is empty only if there are fewer complete rows than folds. Its scores are then null.
    """
    examples_df = aggregate_examples(with_fold(dataset, num_folds), "fold")

    def run_trial(c: Decimal, fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = fit(examples_df.filter(~is_held_out), c=float(c))
        trial_columns = {"c": lit(c).cast("decimal(3,2)"), "fold": lit(fold)}
        return _predict(model, examples_df.filter(is_held_out)).withColumns(
            trial_columns
        )

    trial_params = list(product(grid, range(1, num_folds + 1)))
    trials = (partial(run_trial, *params) for params in trial_params)
    predictions_df = reduce(
        DataFrame.union, run_concurrently(dataset.sparkSession, *trials)
    )
    param_rows = [{"c": str(c), "fold": fold} for c, fold in trial_params]
    return (
        create_small_df(dataset.sparkSession, param_rows, "c decimal(3,2), fold int")
        .join(overall_scores(predictions_df, "c", "fold"), ["c", "fold"], "left")
        .fillna(0, ["test_rows"])
    )


def leakage_ablation(dataset: DataFrame) -> DataFrame:
    """Return test scores for the full feature set and each ablation, all on the same split."""
    examples_df = aggregate_examples(with_split(dataset), "split")
    train_df, test_df = (
        examples_df.filter(col("split") == split) for split in (TRAIN, TEST)
    )
    train_count = train_df.agg(F.sum("rows")).first()[0]

    def run_trial(variant: str, features: Features) -> DataFrame:
        trial_columns = {
            "variant": lit(variant),
            "training_rows": lit(train_count).cast("bigint"),
        }
        return _predict(fit(train_df, features), test_df).withColumns(trial_columns)

    trials = (partial(run_trial, *ablation) for ablation in ABLATIONS.items())
    predictions_df = reduce(
        DataFrame.union, run_concurrently(dataset.sparkSession, *trials)
    )
    return overall_scores(predictions_df, "variant", "training_rows")


def what_if_rating(dataset: DataFrame) -> DataFrame:
    """Return the mean probability of High per ownership type, as rated and with one more star.

    This shows the association the model has learned, not the causal effect of a higher rating.
    """
    examples_df = aggregate_examples(dataset)
    model = fit(examples_df)
    row_count = col("rows")
    can_gain = col("can_gain")
    baseline_df = model.score(examples_df).withColumns(
        {
            "p_now": tier_probability(HIGH),
            "can_gain": (col(RATING) < MAX_RATING).cast("int"),
        }
    )
    scenario_df = model.score(baseline_df.withColumn(RATING, col(RATING) + can_gain))
    return scenario_df.groupBy("hospital_ownership").agg(
        F.sum(row_count).alias("hospitals"),
        F.sum(row_count * can_gain).alias("raised"),
        (F.sum(row_count * col("p_now")) / F.sum(row_count)).alias("p_high_now"),
        (F.sum(row_count * tier_probability(HIGH)) / F.sum(row_count)).alias(
            "p_high_raised"
        ),
    )
