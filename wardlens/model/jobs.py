"""Jobs that train, apply and evaluate the classifier on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.dashboard.export import (
    load_parsed_export,
    get_valid_rows,
    modeling_dataset,
)
from wardlens.functions.tiers import HIGH
from wardlens.model import features, serving, studies, training
from wardlens.model.classifier import TierModel, tier_probability, rank_tiers
from wardlens.model.splits import with_split
from wardlens.schema import DATASET, DETAIL, HOSPITALS
from wardlens.sources.folders import create_scratch_folder
from wardlens.sources.inputs import read_table, read_tables
from wardlens.sources.published import read_published


def train_risk_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the classifier, and report its metrics on held-out hospitals."""
    folder = output or create_scratch_folder(spark)
    training.train_and_publish(read_table(spark, data_dir, DATASET), folder)
    return read_published(spark, f"{folder}/{training.REPORT_FOLDER}")


def predict_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the training split and predict a tier for every row."""
    trained = training.train(read_table(spark, data_dir, DATASET))
    return trained.model.score(trained.rows).select(
        "line_no", "facility_id", "risk_tier", "split", "predicted_tier", "probability"
    )


def fit_classifier_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the final classifier on all complete rows and publish its coefficients."""
    model = training.train_final(read_table(spark, data_dir, DATASET))
    return model.save(
        spark, f"{output or create_scratch_folder(spark)}/{training.MODEL_FOLDER}"
    )


def tier_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's tier probabilities from the final classifier, ranked highest first."""
    dataset = read_table(spark, data_dir, DATASET)
    return rank_tiers(training.train_final(dataset).score(dataset)).select(
        "line_no", "candidate_tier", "facility_id", "probability", "position"
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the export, save and reload the model, and score the warehouse's hospitals."""
    path = f"{output or create_scratch_folder(spark)}/{training.MODEL_FOLDER}"
    dataset, hospitals, detail = read_tables(
        spark, data_dir, DATASET, HOSPITALS, DETAIL
    )
    training.train_final(dataset).save(spark, path)
    scored = TierModel.load(spark, path).score(modeling_dataset(hospitals, detail))
    return scored.select(
        "facility_id",
        col("risk_tier").alias("actual_tier"),
        "predicted_tier",
        tier_probability(HIGH).alias("p_high"),
    )


def score_new_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score the CSV export with a saved model, without refitting it.

    ``model`` is the output folder of a training job. If omitted, the training job is run first.
    """
    parsed = load_parsed_export(spark, data_dir)
    if model is None:
        model = create_scratch_folder(spark)
        train_risk_classifier(spark, data_dir, model)
    return serving.score_export(model, parsed, output or create_scratch_folder(spark))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a new classifier and promote it if it outperforms the current one on warehouse data.

    ``output`` is the model folder. If it has no model yet, one is fitted on the CSV export first.
    """
    folder = output or create_scratch_folder(spark)
    dataset, hospitals, detail = read_tables(
        spark, data_dir, DATASET, HOSPITALS, DETAIL
    )
    if not serving.has_model(spark, folder):
        initial_model = training.train_final(
            get_valid_rows(load_parsed_export(spark, data_dir))
        )
        initial_model.save(spark, f"{folder}/{training.MODEL_FOLDER}")
    return serving.run_champion_challenger(
        folder, dataset, modeling_dataset(hospitals, detail)
    )


def complete_case_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows excluded from training for missing values, by hospital type and column."""
    return features.complete_case_losses(read_table(spark, data_dir, DATASET))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 75/25 split of the complete rows, stratified by tier."""
    dataset = with_split(read_table(spark, data_dir, DATASET))
    return dataset.filter(features.is_complete()).select(
        "line_no", "risk_tier", "split"
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's feature vector: one-hot indicators, then unscaled numeric features."""
    return features.encode_features(read_table(spark, data_dir, DATASET))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance the risk tiers in training."""
    return training.balanced_class_weights(read_table(spark, data_dir, DATASET))


def rating_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for a rule-based baseline that uses the star rating."""
    return studies.rating_baseline_report(read_table(spark, data_dir, DATASET))


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation of the classifier at three regularization strengths."""
    return studies.cross_validate(read_table(spark, data_dir, DATASET))


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the classifier relies on ``conditions_reported`` and on the star rating."""
    return studies.leakage_ablation(read_table(spark, data_dir, DATASET))


def what_if_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the High-risk share per ownership type at current ratings and one star higher."""
    return studies.what_if_rating(read_table(spark, data_dir, DATASET))
