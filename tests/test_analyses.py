"""Test star schema analyses against hand-computed results, and estimates against exact counts."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from wardlens.analyses import estimates, jobs, measures, ratios, tiering
from wardlens.analyses.report import save_analyses, standard_analyses
from wardlens.crosscheck import sql_for
from wardlens.functions.tiers import TierRule
from wardlens.schema import DETAIL, HOSPITALS, RATIO, RAW_READMISSIONS, SUMMARY
from wardlens.sources.published import read_published

FIRST, SECOND = date(2020, 7, 1), date(2021, 7, 1)

HOSPITAL_COLUMNS = (
    *("facility_id", "facility_name", "state", "hospital_type", "hospital_ownership"),
    *("emergency_services", "hospital_overall_rating"),
)
HOSPITAL_ROWS = [
    ("010001", "Alder", "AL", "Acute", "Private", True, 1),
    ("010002", "Birch", "AL", "Acute", "Private", False, 2),
    ("010003", "Cedar", "AL", "Critical", "Public", False, None),
    ("050001", "Alder", "CA", "Acute", "Public", True, 5),
    ("050002", "Elm", "CA", "Critical", None, None, 3),
    ("05003F", "Fir", "CA", "Acute", "Public", False, 4),
    ("400001", "Ginkgo", "PR", "Acute", "Private", True, 3),
    ("990001", "Hazel", None, "Acute", "Tribal", True, 2),
]
SUMMARY_COLUMNS = (
    *SUMMARY.key,
    "facility_measure_count",
    "count_better",
    "count_worse",
)
SUMMARY_ROWS = [
    ("010001", "readmission", 8, 0, 3),
    ("010002", "readmission", 6, 1, 1),
    ("010003", "readmission", 4, 0, 1),
    ("050001", "readmission", 9, 2, 0),
    ("050002", "readmission", 5, 0, 2),
    ("05003F", "mortality", 7, 0, 4),
    ("400001", "readmission", 0, 0, 0),
    ("990001", "readmission", None, None, None),
]
DETAIL_COLUMNS = (*DETAIL.key, "state", RATIO, "number_of_discharges")
DETAIL_ROWS = [
    ("010001", "AMI", FIRST, "AL", Decimal("1.1"), 50),
    ("010001", "HF", FIRST, "AL", Decimal("1.2"), 60),
    ("010001", "PN", FIRST, "AL", Decimal("1.05"), None),
    ("010001", "HF", SECOND, "AL", Decimal("1.0001"), 40),
    ("010002", "AMI", FIRST, "AL", Decimal("1"), 100),
    ("010002", "HF", FIRST, "AL", None, 500),
    ("010003", "AMI", FIRST, "AL", None, None),
    ("050001", "AMI", FIRST, "CA", Decimal("1.0004"), 50),
    ("050001", "HF", FIRST, "CA", Decimal("1.0006"), 51),
    ("050002", "PN", FIRST, "NV", Decimal("0.9"), None),
    ("990001", "PN", FIRST, None, Decimal("1.3"), 200),
]

EXPECTED = {
    "worse_by_state": [("AL", 3, 5), ("CA", 1, 2)],
    # Null means sort first, and null ownership forms its own group.
    "readmissions_by_ownership": [
        ("Tribal", 1, None, None),
        (None, 1, 2.0, 0.0),
        ("Private", 3, 1.33, 0.33),
        ("Public", 2, 0.5, 1.0),
    ],
    "readmissions_by_rating": [(1, 1, 3.0), (2, 2, 1.0), (3, 2, 1.0), (5, 1, 0.0)],
    # Null ratings sort last. Elm is excluded because its emergency_services is null, not false.
    "watch_list": [
        ("Birch", "AL", "Acute", 2, 1),
        ("Cedar", "AL", "Critical", None, 1),
    ],
    # Counts Fir (no readmission row) and Ginkgo (zero measures), but not Hazel (null count).
    "unreported_hospitals": [(2,)],
    # Birch is excluded with exactly 100 discharges on rows with a ratio; 1.0005 rounds up.
    "highest_risk_hospitals": [
        ("Hazel", None, "Tribal", 1, 1.3, 200),
        ("Alder", "AL", "Private", 4, 1.088, 150),
        ("Alder", "CA", "Public", 2, 1.001, 101),
    ],
    "risk_by_condition": [
        ("PN", 3, 1.083, 2),
        ("HF", 3, 1.067, 3),
        ("AMI", 3, 1.033, 2),
    ],
    # Elm is grouped by the state on its detail row.
    "state_risk_exposure": [
        ("CA", 1, 1, 100.0),
        (None, 1, 1, 100.0),
        ("AL", 2, 1, 50.0),
        ("NV", 1, 0, 0.0),
    ],
    "risk_tiers": [
        ("010001", "Alder", "AL", 4, 4, "High"),
        ("050001", "Alder", "CA", 2, 2, "Medium"),
        ("990001", "Hazel", None, 1, 1, "Low"),
        ("010002", "Birch", "AL", 0, 2, "Low"),
        ("010003", "Cedar", "AL", 0, 1, "Low"),
        ("050002", "Elm", "CA", 0, 1, "Low"),
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    return [
        make_df(spark, table, (dict(zip(columns, row, strict=True)) for row in rows))
        for table, columns, rows in (
            (HOSPITALS, HOSPITAL_COLUMNS, HOSPITAL_ROWS),
            (SUMMARY, SUMMARY_COLUMNS, SUMMARY_ROWS),
            (DETAIL, DETAIL_COLUMNS, DETAIL_ROWS),
        )
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_returns_expected_rows_in_order(star, name):
    assert collect_tuples(standard_analyses(*star)[name]) == EXPECTED[name]


def test_rerun_overwrites_saved_results(spark, star, tmp_path):
    save_analyses(*(df.limit(3) for df in star), str(tmp_path))
    counts_df = save_analyses(*star, str(tmp_path)).select("analysis", "result_rows")
    assert dict(collect_tuples(counts_df)) == {
        name: len(rows) for name, rows in EXPECTED.items()
    }
    for name, rows in EXPECTED.items():
        assert set(collect_tuples(read_published(spark, f"{tmp_path}/{name}"))) == set(
            rows
        )


def test_groups_limits_and_thresholds_are_configurable(star):
    hospitals_df, summary_df, detail_df = star
    assert collect_tuples(
        measures.worse_by_state(hospitals_df, summary_df, group="mortality")
    ) == [("CA", 1, 4)]
    assert (
        ratios.highest_risk_hospitals(
            hospitals_df, detail_df, min_discharges=99, limit=9
        ).count()
        == 4
    )
    tiers_df = tiering.risk_tiers(
        hospitals_df, detail_df, rule=TierRule(Decimal("1.05"), high=2, medium=1)
    )
    assert [row["risk_tier"] for row in tiers_df.collect()] == [
        "High",
        "Medium",
        *["Low"] * 4,
    ]


def test_plan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(jobs.watch_list(spark, tiny_dir))
    assert "EqualTo(measure_group,readmission)" in plan
    assert "GreaterThanOrEqual(count_worse,1)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "footnote" not in plan


def test_exposure_estimates_are_within_five_percent(spark, sample_dir):
    exact_sql = f"""SELECT snapshot_at, state, count(DISTINCT facility_id),
                       count(DISTINCT facility_id) FILTER ({RATIO} > 1)
                FROM ({sql_for("valid_readmissions")}) WHERE {RATIO} IS NOT NULL GROUP BY ALL"""
    exact_rows = [
        tuple(row.values()) for row in run_sql(sample_dir, exact_sql).to_pylist()
    ]
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.approx_state_exposure(spark, sample_dir))
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_rows
    }
    assert all(at_risk <= reporting for reporting, at_risk in estimated.values())


def test_quantile_estimates_are_observed_ratios_within_rank_tolerance(spark):
    detail_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id < 7, 'RARE', 'COMMON') AS measure_name",
        "DATE '2021-07-01' AS start_date",
        f"CAST(if(id % 9 = 0, NULL, pmod(hash(id), 20000) / 10000) AS decimal(6,4)) AS {RATIO}",
    )
    rows = collect_dicts(detail_df.dropna())
    for group in collect_dicts(estimates.approx_ratio_quantiles(detail_df)):
        group_ratios = sorted(
            row[RATIO] for row in rows if row["measure_name"] == group["measure_name"]
        )
        assert group["hospitals"] == len(group_ratios)
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(group_ratios, group[name]) + 1,
                bisect_right(group_ratios, group[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(group_ratios)) for rank in ranks)
                <= len(group_ratios) / 1_000 + 1
            )


def test_reports_exact_counts_for_facilities_with_at_least_two_percent_of_valid_ids(
    spark,
):
    ids = (
        ["big"] * 1_500
        + [" big"] * 500
        + ["edge"] * 100
        + ["below"] * 99
        + [None, "N/A"] * 900
    )
    ids += map(str, range(5_000 - 2_199))
    raw_df = make_df(
        spark, RAW_READMISSIONS, ({"facility_id": facility_id} for facility_id in ids)
    ).repartition(8)
    assert_same_rows(
        collect_dicts(estimates.approx_resent_facilities(raw_df)),
        [{"facility_id": "big", "rows": 2_000}, {"facility_id": "edge", "rows": 100}],
    )
