"""Test that splits are exact and fitted models match a reference solved with Newton's method."""

import math
import random
from collections import Counter
from decimal import Decimal
from statistics import mean

import pytest

from tests.by_hand import NUMBERS, ReferenceClassifier, is_complete
from tests.support import (
    collect_dicts,
    get_file_mtimes,
    make_df,
    load_rows,
    run_sql,
    collect_tuples,
    write_table,
)
from wardlens.crosscheck import sql_for
from wardlens.dashboard.jobs import selection_predictions
from wardlens.model import jobs, serving
from wardlens.model.classifier import TierModel, tier_probability
from wardlens.model.metrics import classification_report, round_report
from wardlens.model.splits import allocate_train_counts, with_fold, with_split
from wardlens.model.studies import cross_validate
from wardlens.model.training import train_final
from wardlens.options import ROTATE_INDICATORS
from wardlens.schema import DATASET, EXPORT_LINES
from wardlens.session import settings
from wardlens.sources.published import read_published


def approx(expected):
    return pytest.approx(expected, abs=5e-6)


def compute_metrics(model, rows):
    """Return the model's accuracy and macro recall on the given rows."""
    correct_counts = Counter(
        row["risk_tier"] for row in rows if model.predict(row) == row["risk_tier"]
    )
    tier_counts = Counter(row["risk_tier"] for row in rows)
    return correct_counts.total() / len(rows), mean(
        correct_counts[tier] / count for tier, count in tier_counts.items()
    )


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    """Return the sample rows keyed by line number, each with its train/test assignment."""
    split_by_line = dict(
        collect_tuples(
            jobs.stratified_split(spark, sample_dir).select("line_no", "split")
        )
    )
    dataset = load_rows(sample_dir, DATASET)
    return {
        row["line_no"]: row | {"split": split_by_line.get(row["line_no"])}
        for row in dataset
    }


def rows_in_split(rows, split):
    return [row for row in rows.values() if row["split"] == split]


@pytest.fixture(scope="module")
def trained(rows):
    return ReferenceClassifier(rows_in_split(rows, "train"))


@pytest.fixture(scope="module")
def final(rows):
    return ReferenceClassifier(list(filter(is_complete, rows.values())))


def test_train_counts_use_largest_remainder_with_ties_broken_by_name():
    assert allocate_train_counts({"High": 5, "Medium": 7, "Low": 9}) == {
        "High": 4,
        "Medium": 5,
        "Low": 6,
    }
    assert allocate_train_counts({"b": 1, "a": 1, "C": 1}) == {"b": 0, "a": 1, "C": 1}


def test_stratified_split_covers_complete_rows_and_matches_allocated_counts(rows):
    assert all((row["split"] is not None) == is_complete(row) for row in rows.values())
    tier_counts = Counter(row["risk_tier"] for row in rows.values() if is_complete(row))
    assert Counter(
        row["risk_tier"] for row in rows_in_split(rows, "train")
    ) == allocate_train_counts(tier_counts)
    test_mask = [
        rows[line]["split"] == "test" for line in sorted(rows) if rows[line]["split"]
    ]
    assert 0.18 < mean(test_mask[: len(test_mask) // 2]) < 0.32


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    shuffled_df = make_df(
        spark, DATASET, random.Random(1).sample(list(rows.values()), len(rows))
    )

    def get_split_assignments(**options):
        split_df = with_split(shuffled_df.repartition(5), **options)
        return dict(collect_tuples(split_df.select("line_no", "split")))

    expected = {line: row["split"] for line, row in rows.items()}
    assert get_split_assignments() == expected
    assert get_split_assignments(seed=7) != expected


def test_tier_with_no_predictions_scores_zero(spark):
    confusion_df = spark.sql(
        """VALUES ('High', 'High', 2L), ('High', 'Low', 1L), ('Low', 'Low', 3L),
                  ('Low', 'High', 1L), ('Medium', 'Low', 2L), ('Medium', 'High', 1L)"""
    ).toDF("risk_tier", "predicted_tier", "rows")
    assert sorted(
        collect_tuples(round_report(classification_report(confusion_df)))
    ) == [
        ("High", 0.5, 0.67, 0.57, 3),
        ("Low", 0.5, 0.75, 0.6, 4),
        ("Medium", 0, 0, 0, 3),
        ("accuracy", 0.5, 0.5, 0.5, 0.5),
        ("macro avg", 0.33, 0.47, 0.39, 10),
        ("weighted avg", 0.35, 0.5, 0.41, 10),
    ]


def test_training_reports_test_metrics_and_saves_model(
    spark, sample_dir, tmp_path, rows, trained
):
    report_df = jobs.train_risk_classifier(spark, sample_dir, str(tmp_path))
    recall = dict(collect_tuples(report_df.select("report_row", "recall")))
    expected = compute_metrics(trained, rows_in_split(rows, "test"))
    assert (recall["accuracy"], recall["macro avg"]) == tuple(
        round(score, 2) for score in expected
    )
    assert recall["macro avg"] >= 0.42
    assert set(TierModel.load(spark, f"{tmp_path}/model").coefficients) == set(
        trained.terms
    )


def test_predictions_use_model_fitted_on_train_split_only(
    spark, sample_dir, rows, trained
):
    predictions = collect_dicts(jobs.predict_risk_tiers(spark, sample_dir))
    assert len(predictions) == len(rows)
    for prediction in predictions:
        row = rows[prediction["line_no"]]
        probabilities = trained.probabilities(row)
        assert (prediction["split"], prediction["predicted_tier"]) == (
            row["split"],
            trained.predict(row),
        )
        assert prediction["probability"] == (
            probabilities and approx(max(probabilities.values()))
        )


def test_selection_probabilities_match_drilldown_row(spark, sample_dir, rows, trained):
    selections = run_sql(sample_dir, sql_for("selection_drilldown")).to_pylist()
    expected = {
        (selection["selection_id"], tier): probability
        for selection in selections
        if selection["line_no"] is not None
        for tier, probability in (
            trained.probabilities(rows[selection["line_no"]]) or {}
        ).items()
    }
    predictions = collect_dicts(selection_predictions(spark, sample_dir))
    actual = {
        (row["selection_id"], row["candidate_tier"]): row["probability"]
        for row in predictions
    }
    assert actual == approx(expected)


def test_published_coefficients_match_reference(spark, sample_dir, final):
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(jobs.fit_classifier_coefficients(spark, sample_dir))
    }
    assert actual == {
        (tier, term): pytest.approx(value, abs=1e-4)
        for term, values in zip(final.terms, final.coefficients, strict=True)
        for tier, value in zip(final.tiers, values, strict=True)
    }


def test_probabilities_are_ranked_for_every_scorable_row(
    spark, sample_dir, rows, final
):
    probabilities_df = jobs.tier_probabilities(spark, sample_dir).orderBy(
        "line_no", "position"
    )
    assert collect_tuples(
        probabilities_df.select("line_no", "candidate_tier", "probability")
    ) == [
        (line, tier, approx(probability))
        for line in sorted(rows)
        for tier, probability in Counter(final.probabilities(rows[line])).most_common()
    ]


def test_reloaded_model_scores_warehouse_hospitals(spark, sample_dir, final):
    hospitals = run_sql(sample_dir, sql_for("build_modeling_dataset")).to_pylist()
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(jobs.saved_model_scoring(spark, sample_dir))
    }
    assert actual == {
        row["facility_id"]: (
            row["risk_tier"],
            final.predict(row),
            approx(final.p_high(row)),
        )
        for row in hospitals
    }


def test_what_if_increments_ratings_below_five(spark, sample_dir, rows, final):
    def increment_rating(row):
        rating = row["hospital_overall_rating"]
        return row | {"hospital_overall_rating": rating + (rating < 5)}

    complete_rows = list(filter(is_complete, rows.values()))
    actual = collect_tuples(jobs.what_if_rating(spark, sample_dir))
    assert sum(row[1] for row in actual) == len(complete_rows)
    for ownership, _, changed_count, p_high_before, p_high_after in actual:
        group_rows = [
            row for row in complete_rows if row["hospital_ownership"] == ownership
        ]
        assert changed_count == sum(row != increment_rating(row) for row in group_rows)
        assert p_high_before == approx(mean(map(final.p_high, group_rows)))
        assert p_high_after == approx(
            mean(final.p_high(increment_rating(row)) for row in group_rows)
        )


def test_cross_validation_excludes_held_out_fold_from_training(spark, sample_dir, rows):
    assigned_rows = collect_dicts(
        with_fold(make_df(spark, DATASET, rows.values()), 4).filter("fold IS NOT NULL")
    )
    for tier in {row["risk_tier"] for row in assigned_rows}:
        fold_sizes = Counter(
            row["fold"] for row in assigned_rows if row["risk_tier"] == tier
        )
        assert (
            max(fold_sizes.values()) - min(fold_sizes[fold] for fold in range(1, 5))
            <= 1
        )
    trials = collect_tuples(jobs.cross_validate_classifier(spark, sample_dir))
    assert len(trials) == 12
    for c, fold, *actual in trials:
        held_out = [row for row in assigned_rows if row["fold"] == fold]
        model = ReferenceClassifier(
            [row for row in assigned_rows if row["fold"] != fold], float(c)
        )
        assert actual == approx([len(held_out), *compute_metrics(model, held_out)])


def test_ablations_use_same_split(spark, sample_dir, rows):
    train_rows = rows_in_split(rows, "train")
    test_rows = rows_in_split(rows, "test")
    variants = {
        "all_features": NUMBERS,
        "without_conditions_reported": NUMBERS[:2],
        "without_rating": NUMBERS[1:],
    }
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(jobs.leakage_ablation(spark, sample_dir))
    }
    for variant, numeric_features in variants.items():
        expected = compute_metrics(
            ReferenceClassifier(train_rows, numbers=numeric_features), test_rows
        )
        assert actual[variant] == approx((len(train_rows), len(test_rows), *expected))


EDGE_CASE_TRAINING_SETS = {
    "two tiers": lambda row: {"risk_tier": row["risk_tier"].replace("High", "Low")},
    "one category each": lambda row: {
        "hospital_ownership": "",
        "hospital_type": "a=b",
        "emergency_services": True,
    },
    "twin categories": lambda row: {
        "hospital_type": row["hospital_ownership"] + " '\"\\"
    },
    "constant number": lambda row: {"conditions_reported": 6},
}


def assert_fits_optimum(spark, train_rows):
    eval_rows = [
        *train_rows,
        train_rows[0] | {"hospital_type": "unseen", "emergency_services": None},
    ]
    scored_df = train_final(make_df(spark, DATASET, train_rows)).score(
        make_df(spark, DATASET, eval_rows)
    )
    reference = ReferenceClassifier(train_rows)
    for row in scored_df.withColumn("p_high", tier_probability("High")).collect():
        assert row["probabilities"] == approx(reference.probabilities(row))
        assert row["p_high"] == approx(reference.p_high(row))


@pytest.mark.parametrize(
    "change", EDGE_CASE_TRAINING_SETS.values(), ids=EDGE_CASE_TRAINING_SETS
)
def test_fits_optimum_on_edge_case_training_sets(spark, rows, change):
    assert_fits_optimum(
        spark, [row | change(row) for row in rows_in_split(rows, "test")]
    )


def test_fits_optimum_without_indicator_rotation(spark, rows):
    with settings(spark, {ROTATE_INDICATORS.name: False}):
        assert_fits_optimum(spark, rows_in_split(rows, "test"))


def test_small_dataset_populates_every_fold(spark, rows):
    tiers = ["High", "Medium", "Low"] * 3
    small_dataset = [
        row | {"risk_tier": tier}
        for row, tier in zip(rows_in_split(rows, "test"), tiers)
    ]
    fold_counts_df = (
        with_fold(make_df(spark, DATASET, small_dataset), 4).groupBy("fold").count()
    )
    assert dict(collect_tuples(fold_counts_df)) == {1: 3, 2: 2, 3: 2, 4: 2}
    trials_df = cross_validate(
        make_df(spark, DATASET, small_dataset[:1]), [Decimal("0.10")]
    )
    assert sorted(collect_tuples(trials_df.select("fold", "test_rows"))) == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_scores_export_with_saved_model_without_retraining(spark, tmp_path):
    model_dir = f"{tmp_path}/trained"
    output_dir = f"{tmp_path}/scored"
    # The last synthetic line is intentionally malformed.
    lines = ["a,,,,Rural,,2,,,,Low", "b,,,,Unseen,,0,,,,", "c,,,,Rural,,,,,,", "d,e"]
    export_rows = ({"line_no": n, "csv_line": line} for n, line in enumerate(lines))
    write_table(tmp_path, EXPORT_LINES, export_rows)
    with pytest.raises(FileNotFoundError, match="There is no model"):
        jobs.score_new_export(spark, str(tmp_path), output_dir, model_dir)

    terms = {
        "intercept": 0.0,
        "hospital_overall_rating": math.log(3),
        "hospital_type=Rural": 0.0,
    }
    saved_model = TierModel(
        ["High", "Low"], {term: [0.0, value] for term, value in terms.items()}
    )
    saved_model.save(spark, f"{model_dir}/model")
    mtimes_before = get_file_mtimes(model_dir)
    assert sorted(
        collect_tuples(
            jobs.score_new_export(spark, str(tmp_path), output_dir, model_dir)
        )
    ) == [
        (0, "a", "Low", approx(0.1), 0.0, approx(0.9)),
        (1, "b", "High", 0.5, 0.0, 0.5),
        (2, "c", None, None, None, None),
    ]
    assert get_file_mtimes(model_dir) == mtimes_before
    assert (
        read_published(spark, f"{output_dir}/quarantine/modeling_export")
        .first()
        .csv_line
        == "d,e"
    )


def test_retraining_keeps_model_with_lower_log_loss(
    spark, sample_dir, tmp_path, rows, final
):
    def load_complete_rows(query_name):
        return list(
            filter(is_complete, run_sql(sample_dir, sql_for(query_name)).to_pylist())
        )

    incumbent_rows = load_complete_rows("read_modeling_csv")
    eval_rows = load_complete_rows("build_modeling_dataset")

    def compute_balanced_log_loss(model):
        predictions = [
            (row["risk_tier"], model.probabilities(row)) for row in eval_rows
        ]
        return mean(
            mean(-math.log(p[t]) for label, p in predictions if label == t)
            for t in model.tiers
        )

    old_loss = compute_balanced_log_loss(ReferenceClassifier(incumbent_rows))
    new_loss = compute_balanced_log_loss(final)
    train_size = sum(map(is_complete, rows.values()))
    assert collect_tuples(
        jobs.retrain_and_promote(spark, sample_dir, str(tmp_path))
    ) == [
        (
            "incumbent",
            len(incumbent_rows),
            len(eval_rows),
            approx(old_loss),
            old_loss <= new_loss,
        ),
        (
            "challenger",
            train_size,
            len(eval_rows),
            approx(new_loss),
            new_loss < old_loss,
        ),
    ]
    champion = serving.load_current_model(spark, str(tmp_path))
    assert champion.training_rows == (
        train_size if new_loss < old_loss else len(incumbent_rows)
    )

    single_row_df = make_df(spark, DATASET, incumbent_rows[:1])
    eval_df = make_df(spark, DATASET, eval_rows)
    result_df = serving.run_champion_challenger(
        str(tmp_path), single_row_df, eval_df
    ).filter("model = 'challenger'")
    assert collect_tuples(result_df.select("log_loss", "is_current")) == [
        (approx(10 * math.log(10)), False)
    ]
    assert serving.load_current_model(spark, str(tmp_path)) == champion


def test_single_tier_has_probability_one_and_ties_resolve_to_first_tier(spark, rows):
    dataset_df = make_df(
        spark, DATASET, [rows_in_split(rows, "test")[0] | {"risk_tier": "Low"}]
    )
    prediction_cols = ("predicted_tier", "probability")
    assert collect_tuples(
        train_final(dataset_df).score(dataset_df).select(*prediction_cols)
    ) == [("Low", 1.0)]
    tied_model = TierModel(["High", "Low"], {"intercept": [900.0, 900.0]})
    assert collect_tuples(tied_model.score(dataset_df).select(*prediction_cols)) == [
        ("High", 0.5)
    ]
