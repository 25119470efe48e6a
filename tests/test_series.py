"""Level shifts and seasonal forecasts of made-up series."""

import math
import random
from itertools import combinations

import pytest

from areapulse.operators.series import area_series, level_shifts, seasonal_forecasts
from areapulse.plans import series
from rows import incident, incidents_df


def cheapest_cuts(counts, shortest):
    """The best cuts after trying every choice."""
    n = len(counts)
    month = [sum(counts[m::12]) / len(counts[m::12]) for m in range(12)]
    adjusted = [c - month[i % 12] + sum(counts) / n for i, c in enumerate(counts)]
    noise = sum((b - a) ** 2 for a, b in zip(adjusted, adjusted[1:])) / (n - 1) / 2
    mean = lambda part: sum(part) / len(part)
    tried = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            parts = [adjusted[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, parts)) >= shortest:
                cost = sum((x - mean(p)) ** 2 for p in parts for x in p) + 3 * math.log(n) * noise * k
                tried.append((round(cost, 6), k, cuts, [mean(p) for p in parts]))
    _, _, cuts, levels = min(tried)
    return [(c, round(a, 9), round(b, 9)) for c, a, b in zip(cuts, levels, levels[1:])]


def test_shifts_are_the_best_of_all_cuts():
    draw = random.Random(2)
    found = 0
    for case in range(40):
        steps = [draw.choice([0, 5, 30]) for _ in range(6)]
        counts = [draw.randint(0, 6) + steps[i // 8] + 3 * (i % 12) for i in range(48)]
        want = cheapest_cuts(counts, 8)
        assert [(c, round(a, 9), round(b, 9)) for c, a, b in level_shifts(counts, 8)] == want
        found += len(want)
    assert found > 20


@pytest.mark.parametrize("counts", [[0] * 180, [7] * 180, list(range(12)) * 15])
def test_steady_series_have_no_shift(counts):
    assert level_shifts(counts) == []


def test_planted_shift_is_found_in_its_month(spark, scratch):
    rows = [incident(1_000 * a + 10 * m + i, community=str(a), date=f"{m % 12 + 1:02d}/05/{2001 + m // 12} 10:00:00 AM", year=str(2001 + m // 12))
            for a in (0, 7) for m in range(96 if a else 180) for i in range(5 if a else 2)]
    incidents_df(spark, rows + rows[:9]).write.parquet(f"{scratch}/incidents.parquet")
    assert [tuple(r) for r in series.area_level_shifts(spark, scratch).collect()] == [(7, 2009, 1, 5.0, 0.0)]


def test_series_has_a_place_for_every_month(spark):
    rows = [incident(1, date="03/01/2001"), incident(2, date="03/09/2001"), incident(3, date="12/01/2002", year="2002"),
            incident(4, date="01/01/2003", year="2003"), incident(5, date="?"), incident(6, community=" ")]
    rows = [r[:17] + ("2001",) + r[18:] if r[0] in (1, 2) else r for r in rows]
    found = [tuple(r) for r in area_series(incidents_df(spark, rows), 2001, 24).collect()]
    assert found == [(7, [0, 0, 2] + [0] * 20 + [1])]


def test_forecasts_follow_season_and_never_fall_below_zero():
    season = [0, 2, 4, 6, 8, 10, 12, 10, 8, 6, 4, 2]
    assert seasonal_forecasts(season * 5) == pytest.approx(season * 4)
    assert min(seasonal_forecasts([50] * 12 + [0] * 60)) == 0
    # one step by hand: level 10, then a month of 20
    level = 0.1 * 20 + 0.9 * 10
    trend = 0.01 * (level - 10)
    assert seasonal_forecasts([10] * 12 + [20]) == pytest.approx([level + 12 * trend + 0.1 * (20 - level)])


def test_forecast_table_and_its_errors(spark, sf_dir, scratch):
    errors = series.run_seasonal_count_forecast(spark, sf_dir, scratch)
    rows = spark.read.parquet(scratch).collect()
    areas = {r.area for r in rows}
    assert len(rows) == len(areas) * 174
    assert all((r.n is None) == ((r.year, r.month) > (2016, 6)) and r.prediction >= 0 for r in rows)
    assert 0 < errors["rmse"] < errors["last_year_rmse"]
