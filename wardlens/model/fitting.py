"""Fit the classifier with MLlib: a multinomial logistic regression with balanced class weights."""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from wardlens.model.classifier import INTERCEPT, TierModel
from wardlens.model.features import (
    ALL_FEATURES,
    LABEL,
    Features,
    indicator,
    is_complete,
    learn_indicators,
)
from wardlens.model.splits import tier_sizes
from wardlens.operators.bounded import map_lookup
from wardlens.options import ROTATE_INDICATORS
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize

MAX_ITERATIONS = 1_000

# Keeps predicted probabilities within about 1e-6 of those at the exact optimum.
TOLERANCE = 1e-7

_ROUNDING_EPSILON = 1e-12


def aggregate_examples(dataset: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize complete rows as distinct feature/label combinations with a ``rows`` count.

    Fitting and evaluating on these gives the same results as on the raw rows. Each solver iteration
    then scans a narrow table whose size depends only on the number of distinct combinations.
    """
    grouped = dataset.filter(is_complete()).groupBy(
        *ALL_FEATURES.columns, LABEL, *extra_cols
    )
    return materialize(grouped.agg(F.count("*").alias("rows")))


def balanced_weights(tier_counts: Mapping[str, int]) -> dict[str, float]:
    """Return class weights that balance the non-empty tiers while preserving the total weight."""
    counts = {tier: count for tier, count in tier_counts.items() if count}
    return {
        tier: sum(counts.values()) / (count * len(counts))
        for tier, count in counts.items()
    }


def _encode_categories(
    examples: DataFrame, indicators: list[str]
) -> tuple[DataFrame, np.ndarray | None]:
    """One-hot encode ``categories`` as ``encoded``, also returning the PCA components if rotated.

    A feature's indicators sum to 1, and this collinearity slows the solver's convergence.
    Rotating them onto their principal components changes neither the loss nor the penalty, so the
    solver reaches the same optimum in about a third of the passes over the data.
    """
    encoder = CountVectorizerModel.from_vocabulary(
        indicators, "categories", "indicators"
    )
    one_hot = encoder.transform(examples)
    all_constant = len({name.partition("=")[0] for name in indicators}) == len(
        indicators
    )
    if all_constant or not ROTATE_INDICATORS.of(examples.sparkSession):
        return one_hot.withColumnRenamed("indicators", "encoded"), None
    pca = PCA(k=len(indicators), inputCol="indicators", outputCol="rotated").fit(
        one_hot
    )
    component_indices = np.flatnonzero(
        pca.explainedVariance.toArray() > _ROUNDING_EPSILON
    ).tolist()
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="encoded", indices=component_indices
    )
    return (
        slicer.transform(pca.transform(one_hot)),
        pca.pc.toArray()[:, component_indices],
    )


def fit(
    example_counts: DataFrame, features: Features = ALL_FEATURES, c: float = 1.0
) -> TierModel:
    """Minimize ``c`` times the class-weighted log loss plus half the sum of squared coefficients.

    Categories and class weights are learned only from ``example_counts``. Numeric features are not
    scaled, and intercepts are not regularized.
    """
    tier_counts, indicators = run_concurrently(
        example_counts.sparkSession,
        partial(tier_sizes, example_counts, F.sum("rows")),
        partial(learn_indicators, example_counts, features),
    )
    tiers = list(tier_counts)
    terms = [INTERCEPT, *features.numeric, *indicators]
    row_count = sum(tier_counts.values())
    if len(tiers) < 2:
        return TierModel(
            tiers, {term: [0.0] * len(tiers) for term in sorted(terms)}, row_count
        )

    tier = col(LABEL)
    examples = example_counts.select(
        array(*map(indicator, features.categorical)).alias("categories"),
        *features.numeric,
        map_lookup(tier, {name: i for i, name in enumerate(tiers)}, "double").alias(
            "label"
        ),
        (col("rows") * map_lookup(tier, balanced_weights(tier_counts), "double")).alias(
            "weight"
        ),
    )
    encoded, components = _encode_categories(examples, indicators)
    assembler = VectorAssembler(
        inputCols=[*features.numeric, "encoded"], outputCol="features"
    )
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        # MLlib averages the loss over the total weight, which equals the row count after balancing.
        regParam=1 / (c * row_count),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(assembler.transform(encoded))

    intercepts = model.interceptVector.toArray()
    numeric_coefs, encoded_coefs = np.split(
        model.coefficientMatrix.toArray().T, [len(features.numeric)]
    )
    indicator_coefs = (
        encoded_coefs if components is None else components @ encoded_coefs
    )
    coefs = np.vstack([intercepts - intercepts.mean(), numeric_coefs, indicator_coefs])
    return TierModel(
        tiers, dict(sorted(zip(terms, coefs.tolist(), strict=True))), row_count
    )
