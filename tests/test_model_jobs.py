"""Laws of the trained-model jobs on the sf0.01 tables, checked against brute force."""

import numpy as np
import pytest

from areapulse.plans import briefing, classification, clustering, features, forecasting
from rows import incident, incidents_df


def _collect(df):
    return df.collect()


def test_forecast_levels_scores_every_recent_row_once(spark, sf_dir):
    out = forecasting.forecast_levels(spark, sf_dir)
    rows = _collect(out)
    expected = features.l1_normalized_features(spark, sf_dir).where("year >= 2015").count()
    keys = {(r.area, r.year, r.month) for r in rows}
    assert len(rows) == len(keys) == expected
    assert all(r.target_year == r.year + 1 and r.target_month == r.month for r in rows)
    assert all(0 <= r.prediction <= 4 for r in rows)


def test_level_confusion_sums_to_test_rows(spark, sf_dir):
    conf = _collect(forecasting.evaluate_level_classifier(spark, sf_dir))
    split = features.hash_split_assignment(spark, sf_dir)
    assert sum(r.n for r in conf) == split.where("split = 'test'").count()
    assert all(0 <= r.label <= 4 and 0 <= r.prediction <= 4 for r in conf)


def test_level_backtest_sums_to_labelled_later_rows(spark, sf_dir):
    conf = _collect(forecasting.backtest_level_forest(spark, sf_dir))
    rows = features.l1_normalized_features(spark, sf_dir)
    assert sum(r.n for r in conf) == rows.where("label IS NOT NULL AND year BETWEEN 2010 AND 2014").count()


def _xy(df, width):
    rows = df.collect()
    x = np.array([r.features for r in rows]).reshape(-1, width)
    y = np.array([float(r.label) for r in rows])
    return x, y


def test_count_backtest_matches_numpy(spark, sf_dir):
    got = forecasting.backtest_count_regression(spark, sf_dir).first()
    rows = features.build_count_features(spark, sf_dir).fillna(0, ["label"])
    xtr, ytr = _xy(rows.where("year < 2010"), 36)
    xte, yte = _xy(rows.where("year BETWEEN 2010 AND 2014"), 36)
    w = np.linalg.lstsq(xtr, ytr, rcond=None)[0]
    rmse = float(np.sqrt(np.mean((xte @ w - yte) ** 2)))
    assert (got.train_rows, got.test_rows) == (len(ytr), len(yte))
    assert got.test_rmse == pytest.approx(rmse, rel=1e-6)


def _normalized_split(spark, sf_dir):
    rows = forecasting._normalized_history(features.build_enriched_features(spark, sf_dir))
    return rows.where("split = 'train'"), rows.where("split = 'test'")


def test_normalized_regression_matches_numpy(spark, sf_dir):
    got = forecasting.evaluate_normalized_regression(spark, sf_dir).first()
    train, test = _normalized_split(spark, sf_dir)
    xtr, ytr = _xy(train, 43)
    xte, yte = _xy(test, 43)
    w = np.linalg.lstsq(xtr, ytr, rcond=None)[0]
    assert got.train_rmse == pytest.approx(float(np.sqrt(np.mean((xtr @ w - ytr) ** 2))), rel=1e-6)
    assert got.test_rmse == pytest.approx(float(np.sqrt(np.mean((xte @ w - yte) ** 2))), rel=1e-6)
    assert got.train_rows + got.test_rows == features.hash_split_assignment(spark, sf_dir).count()


def test_gd_weights_match_numpy_descent(spark, sf_dir):
    out = sorted(_collect(forecasting.gd_count_regression(spark, sf_dir)))
    assert [r.slot for r in out] == list(range(43))
    assert len({r.steps for r in out}) == 1
    train, _ = _normalized_split(spark, sf_dir)
    x, y = _xy(train, 43)
    n = len(y)
    w = np.zeros(43)
    for t in range(1, 100_001):
        new = w - (x.T @ (x @ w) - x.T @ y) / n / np.sqrt(t)
        change = np.linalg.norm(new - w)
        w = new
        if t >= 2 and change < 0.001 * max(np.linalg.norm(w), 1.0):
            break
    assert out[0].steps == t
    assert np.allclose([r.weight for r in out], w, rtol=1e-6, atol=1e-9)


def test_count_forecast_rows(spark, sf_dir):
    rows = _collect(forecasting.forecast_counts(spark, sf_dir))
    assert len(rows) == features.build_count_features(spark, sf_dir).where("year >= 2015").count()
    assert all(r.target_year == r.year + 1 for r in rows)


def test_boosted_regression_rows(spark, sf_dir):
    got = forecasting.boosted_count_regression(spark, sf_dir).first()
    assert got.test_rmse >= 0 and got.train_rows > 0 and got.test_rows > 0


def test_classifiers_score_each_test_incident_once(spark, sf_dir):
    cat = _collect(classification.classify_incidents(spark, sf_dir))
    arrest = _collect(classification.classify_arrests(spark, sf_dir))
    ids = [r.incident_id for r in cat]
    assert len(ids) == len(set(ids)) > 0
    assert sorted(ids) == sorted(r.incident_id for r in arrest)
    assert {r.label for r in arrest} <= {0, 1} and {r.prediction for r in arrest} <= {0, 1}


def test_history_clusters_follow_the_laws(spark, sf_dir):
    rows = _collect(clustering.cluster_areas_by_history(spark, sf_dir))
    by_m = {}
    for r in rows:
        by_m.setdefault(r.above_mean_years, set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_m.values())
    ordered = [next(iter(by_m[m])) for m in sorted(by_m)]
    assert ordered == sorted(ordered)
    assert set(ordered) == set(range(len(set(ordered))))


def test_residuals_and_cost(spark, sf_dir):
    res = _collect(clustering.history_cluster_residuals(spark, sf_dir))
    flags = {r.area: sorted(r.flags) for r in _collect(clustering.area_history_flags(spark, sf_dir))}
    groups = {}
    for r in res:
        groups.setdefault(r.cluster, []).append(r)
    centres = {c: np.mean([flags[r.area] for r in rs], axis=0) for c, rs in groups.items()}
    for r in res:
        d = np.linalg.norm(np.array(flags[r.area]) - centres[r.cluster])
        assert r.distance == pytest.approx(d, abs=1e-9)
        assert all(d <= np.linalg.norm(np.array(flags[r.area]) - c) + 1e-9 for c in centres.values())
    cost = clustering.history_cluster_cost(spark, sf_dir).first()
    assert cost.clusters == len(groups)
    assert cost.sum_distance == pytest.approx(sum(r.distance for r in res))
    assert cost.sum_squared == pytest.approx(sum(r.distance ** 2 for r in res))


@pytest.fixture(scope="module")
def many_categories(spark, tmp_path_factory):
    """Made-up incidents of 130 offence categories."""
    folder = str(tmp_path_factory.mktemp("categories"))
    rows = [incident(i, primary_type=f"OFFENCE {i % 130:03d}", beat=f"{i % 130:04d}") for i in range(1_300)]
    incidents_df(spark, rows).write.parquet(f"{folder}/incidents.parquet")
    return folder


def test_report_on_more_than_a_hundred_categories(spark, many_categories):
    rows = _collect(classification.category_classifier_report(spark, many_categories))
    assert {(r.label, r.category) for r in rows} == {(i + 1, f"OFFENCE {i:03d}") for i in range(130)}
    assert sum(r.test_rows for r in rows) == sum(r.predicted for r in rows) > 0


def test_incidents_of_more_than_a_hundred_categories(spark, many_categories):
    rows = _collect(classification.classify_incidents(spark, many_categories))
    assert max(r.label for r in rows) == 130 and all(r.label == r.incident_id % 130 + 1 for r in rows)


@pytest.fixture(scope="module")
def steady_areas(spark, sf_dir, tmp_path_factory):
    """Made-up incidents where areas 1 and 2 are above the mean in every year, and 3 to 5 in none."""
    folder = str(tmp_path_factory.mktemp("steady"))
    each = [(a, y) for a in range(1, 6) for y in range(2001, 2017) for _ in range(3 if a < 3 else 1)]
    rows = [incident(i, community=str(a), year=str(y), date=f"01/05/{y} 10:00:00 AM") for i, (a, y) in enumerate(each)]
    incidents_df(spark, rows).write.parquet(f"{folder}/incidents.parquet")
    for name in ("offence_types", "census_areas", "health_areas"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_briefing_of_areas_with_two_histories(spark, steady_areas):
    rows = _collect(briefing.area_briefing(spark, steady_areas))
    found = {r.area: (r.incidents_2015, r.above_mean_years, r.history_cluster) for r in rows}
    assert found == {1: (3, 15, 1), 2: (3, 15, 1), 3: (1, 0, 0), 4: (1, 0, 0), 5: (1, 0, 0)}
    assert all(r.forecast_2016 is not None for r in rows)


def test_two_histories_are_two_clusters(spark, steady_areas):
    rows = _collect(clustering.cluster_areas_by_history(spark, steady_areas))
    assert {tuple(r) for r in rows} == {(1, 15, 1), (2, 15, 1), (3, 0, 0), (4, 0, 0), (5, 0, 0)}


def test_cost_of_two_histories(spark, steady_areas):
    assert tuple(clustering.history_cluster_cost(spark, steady_areas).first()) == (2, 0.0, 0.0)


def test_residuals_of_two_histories(spark, steady_areas):
    rows = _collect(clustering.history_cluster_residuals(spark, steady_areas))
    assert {tuple(r) for r in rows} == {(1, 1, 0.0), (2, 1, 0.0), (3, 0, 0.0), (4, 0, 0.0), (5, 0, 0.0)}


def test_measure_clusters_share_identical_flags(spark, sf_dir):
    clusters = {r.area: r.cluster for r in _collect(clustering.cluster_areas_by_measures(spark, sf_dir))}
    flags = {r.area: tuple(r.flags) for r in _collect(clustering.area_measure_flags(spark, sf_dir))}
    assert set(clusters) == set(flags)
    seen = {}
    for area, f in flags.items():
        assert seen.setdefault(f, clusters[area]) == clusters[area]
    assert set(clusters.values()) == set(range(len(set(clusters.values()))))


def test_tuning_chooses_the_lowest_error(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = forecasting.tune_level_forest(spark, folder).collect()
    levels = features.build_level_features(spark, folder)
    assert {(r.trees, r.depth) for r in rows} == {(t, d) for t in (3, 20) for d in (5, 10, 20)}
    assert {r.test_rows for r in rows} == {levels.where("label is not null and year between 2012 and 2014").count()}
    chosen = [r for r in rows if r.chosen]
    assert chosen == [min(rows, key=lambda r: (r.error, r.trees, r.depth))]
