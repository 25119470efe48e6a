"""Approximate jobs stay within their stated error against exact counts."""

import math

from pyspark.sql import functions as F

from areapulse.functions import trimmed_int
from areapulse.operators.panel import keyed_incidents
from areapulse.operators.profiles import area_year_keyed
from areapulse.plans import base, sketches
from areapulse.plans.reports import _lag_rows


def _within_rank(sorted_values, q, p, tol):
    n = len(sorted_values)
    lo = sorted_values.index(q) + 1 if q in sorted_values else None
    hi = n - sorted_values[::-1].index(q) if q in sorted_values else None
    assert lo is not None, q
    target = p * n
    return lo - tol <= target <= hi + tol


def test_quintiles(spark, sf_dir):
    got = sketches.monthly_count_quintiles(spark, sf_dir).first()
    keyed = keyed_incidents(base.current(spark, sf_dir), extra=())
    counts = sorted(r.n for r in keyed.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("n")).collect())
    assert got.rows == len(counts)
    for p, q in ((0.2, got.q20), (0.4, got.q40), (0.6, got.q60), (0.8, got.q80)):
        assert _within_rank(counts, q, p, 0.01 * len(counts))


def test_distinct_blocks(spark, sf_dir):
    got = {(r.area, r.year): r.blocks for r in sketches.approx_distinct_blocks(spark, sf_dir).collect()}
    keyed = area_year_keyed(base.current(spark, sf_dir), extra=("block",))
    exact = {(r.area, r.year): r.n for r in keyed.groupBy("area", "year").agg(F.count_distinct("block").alias("n")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_locations(spark, sf_dir):
    got = {(r.area, r.location_desc): r.est_n for r in sketches.approx_top_locations(spark, sf_dir).collect()}
    cur = base.current(spark, sf_dir).select(trimmed_int("community").alias("area"), "location_desc")
    cur = cur.where("area IS NOT NULL AND area <> 0")
    totals = {r.area: r.n for r in cur.groupBy("area").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact = {(r.area, r.location_desc): r.n for r in
             cur.where("location_desc IS NOT NULL").groupBy("area", "location_desc").agg(F.count(F.lit(1)).alias("n")).collect()}
    for key, n in exact.items():
        big = n >= 0.05 * totals[key[0]]
        small = n < 0.04 * totals[key[0]]
        if big:
            assert key in got and abs(got[key] - n) <= 0.01 * totals[key[0]]
        if small:
            assert key not in got


def test_sampled_shares(spark, sf_dir):
    got = {r.primary_type: r for r in sketches.sampled_category_shares(spark, sf_dir).collect()}
    size = sum(r.sampled for r in got.values())
    cur = base.current(spark, sf_dir)
    total = cur.count()
    exact = {r.primary_type: r.n / total for r in cur.groupBy("primary_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert 0 < size < total
    for name, p in exact.items():
        if name in got:
            assert abs(got[name].share - p) <= 4 * math.sqrt(p * (1 - p) / size) + 1 / size
        else:
            assert p * size < 5
    # The sample is a function of the incident ids, so a rerun gives the same rows.
    again = {r.primary_type: r.sampled for r in sketches.sampled_category_shares(spark, sf_dir).collect()}
    assert again == {k: v.sampled for k, v in got.items()}


def test_lag_quantiles(spark, sf_dir):
    got = {r.year: r for r in sketches.approx_reporting_lag_quantiles(spark, sf_dir).collect()}
    rows = _lag_rows(spark, sf_dir).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r.lag_seconds / 3600.0)
    assert set(got) == set(by_year)
    for year, lags in by_year.items():
        lags.sort()
        assert got[year].rows == len(lags)
        for p, q in ((0.5, got[year].p50_hours), (0.9, got[year].p90_hours)):
            assert _within_rank(lags, q, p, 0.01 * len(lags) + 1)
