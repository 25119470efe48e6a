"""Physical plans: no Python evaluation, no cartesian products, pruned scans, one fact scan."""

import pytest

from areapulse.plans import features, incidents, reports, sketches

PLANS = [
    reports.area_year_rates, reports.top_categories_per_area_year, reports.rolling_twelve_month_counts,
    reports.fbi_code_purity, reports.measure_count_correlation, features.build_count_features,
    features.build_level_features, features.hash_split_assignment, incidents.load_incidents,
    incidents.column_quality_profile, incidents.export_repeat_summary, sketches.sampled_category_shares,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANS, ids=lambda f: f.__name__)
def test_plan_stays_in_the_jvm(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_count_features_scan_incidents_once_with_pruned_columns(spark, sf_dir):
    df = features.build_count_features(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("incidents.parquet") == 1
    assert "description" not in plan and "location_desc" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf_dir):
    plan = _plan(reports.area_year_rates(spark, sf_dir))
    assert "WindowGroupLimit" in plan
