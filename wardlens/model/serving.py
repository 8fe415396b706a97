"""Batch scoring with a saved classifier, and champion/challenger model promotion.

A model folder is the output folder of a training job. Its current model is the published table
``model``, so replacement is atomic: an interrupted job leaves either the old model or the new one.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log, zeroifnull

from wardlens.dashboard.export import quarantine_invalid_rows
from wardlens.functions.tiers import TIERS
from wardlens.model.classifier import TierModel, tier_probability
from wardlens.model.features import LABEL, is_complete
from wardlens.model.training import MODEL_FOLDER, train_final
from wardlens.operators.bounded import create_small_df
from wardlens.sources.published import current_version_path, is_published, publish

CHALLENGER_FOLDER = "challenger"

# Probabilities are clipped to this minimum to keep the log loss finite.
MIN_PROBABILITY = 1e-15


def has_model(spark: SparkSession, folder: str) -> bool:
    return is_published(spark, f"{folder}/{MODEL_FOLDER}")


def load_current_model(spark: SparkSession, folder: str) -> TierModel:
    if not has_model(spark, folder):
        raise FileNotFoundError(
            f"There is no model in {folder}. Run train_risk_classifier with it as the output."
        )
    return TierModel.load(spark, f"{folder}/{MODEL_FOLDER}")


def score_export(model_folder: str, parsed: DataFrame, output: str) -> DataFrame:
    """Publish the current model's scores for a parsed export, and quarantine its invalid rows."""
    model = load_current_model(parsed.sparkSession, model_folder)
    probability_cols = (
        tier_probability(tier).alias(f"p_{tier.lower()}") for tier in TIERS
    )
    scored = model.score(quarantine_invalid_rows(parsed, output))
    scores = scored.select(
        "line_no", "facility_id", "predicted_tier", *probability_cols
    )
    return publish(scores, f"{output}/scores")


def compute_log_losses(models: dict[str, TierModel], dataset: DataFrame) -> dict:
    """Return each model's class-balanced log loss on complete rows, and their count as ``rows``."""

    def with_loss(df: DataFrame, name: str) -> DataFrame:
        label_probability = greatest(tier_probability(col(LABEL)), lit(MIN_PROBABILITY))
        return models[name].score(df).withColumn(name, -log(label_probability))

    means = [avg(name).alias(name) for name in models]
    by_tier = reduce(with_loss, models, dataset.filter(is_complete())).groupBy(LABEL)
    tier_losses = by_tier.agg(count("*").alias("rows"), *means)
    return (
        tier_losses.agg(zeroifnull(F.sum("rows")).alias("rows"), *means)
        .first()
        .asDict()
    )


def run_champion_challenger(
    model_folder: str, export: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Fit a challenger on ``export`` and promote it if its log loss on ``hospitals`` is lower.

    The challenger is always saved. Returns one row each for the incumbent and the challenger.
    """
    spark = export.sparkSession
    model_path = f"{model_folder}/{MODEL_FOLDER}"
    models = {
        "incumbent": load_current_model(spark, model_folder),
        "challenger": train_final(export),
    }
    old_version = current_version_path(spark, model_path)
    models["challenger"].save(spark, f"{model_folder}/{CHALLENGER_FOLDER}")
    losses = compute_log_losses(models, hospitals)
    if losses["rows"] and losses["challenger"] < losses["incumbent"]:
        models["challenger"].save(spark, model_path)
    winner = (
        "incumbent"
        if current_version_path(spark, model_path) == old_version
        else "challenger"
    )
    rows = [
        {
            "model": name,
            "training_rows": model.training_rows,
            "evaluation_rows": losses["rows"],
            "log_loss": losses[name],
            "is_current": name == winner,
        }
        for name, model in models.items()
    ]
    schema = """model string, training_rows bigint, evaluation_rows bigint, log_loss double,
                is_current boolean"""
    return create_small_df(spark, rows, schema)
