"""Place-based jobs against brute-force versions on made-up incidents."""

import math
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from areapulse.operators import nearby
from areapulse.operators.components import connected_components
from areapulse.plans import places
from rows import incident, incidents_df

DAY = 86_400


def components_of(links):
    """Smallest reachable node by plain search."""
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(around):
        todo = [node] if node not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = node
                todo += around[at]
    return found


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(501, 900)] + [(450, 899)]
    rest = [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(180)]
    links = [(a, b) for a, b in chain + star + rest if a != b]
    table = spark.createDataFrame(links + links[:50] + [(7, 7), (None, 8)], "a long, b long").repartition(5)
    rows = connected_components(table).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == components_of(links)


def test_hotspots_match_a_search_of_the_map(spark):
    draw = random.Random(8)
    rows, counts = [], {}
    for i in range(3_000):
        year, cell = draw.choice([2003, 2004]), (draw.randrange(-9, 9), draw.randrange(9))
        if draw.random() < (1 if sum(c // 3 for c in cell) % 4 == 0 else 0.1):
            counts[year, *cell] = counts.get((year, *cell), 0) + 1
            x, y = (1_000 * c + draw.choice([0, 500, 999.9]) for c in cell)
            rows.append(incident(i, year=f" {year}", x_coordinate=f"{x} ", y_coordinate=str(y)))
    rows += [incident(9_001, x_coordinate="1e12", y_coordinate="1"), incident(9_002, year=None, x_coordinate="1", y_coordinate="1"), incident(9_003)]
    want = {}
    for year in (2003, 2004):
        own = {k[1:]: n for k, n in counts.items() if k[0] == year}
        hot = {c for c, n in own.items() if n * len(own) >= 2 * sum(own.values())}
        groups = components_of([(a, b) for a in hot for b in hot if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1])
        for cell, first in groups.items():
            cells, n = want.get((year, *first), (0, 0))
            want[year, *first] = cells + 1, n + own[cell]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in places.hotspots(incidents_df(spark, rows)).collect()}
    assert found == want and any(cells > 2 for cells, _ in want.values())


def test_correlation_of_few_places_is_that_of_all_deals():
    spots = np.array([[0, 0], [1, 0], [2, 0], [9, 0], [9, 1], [9, 3], [5, 5]], float)
    counts = np.array([9, 8, 8, 1, 2, 1, 4])
    n = len(counts)

    def direct(deal):
        z = [c - sum(deal) / n for c in deal]
        near = [sorted((math.dist(spots[a], spots[b]), b) for b in range(n) if b != a)[:5] for a in range(n)]
        return sum(z[a] * sum(z[b] for _, b in near[a]) / 5 for a in range(n)) / sum(x * x for x in z)

    i, p = places.neighbour_correlation(spots, counts, 1)
    assert i == pytest.approx(direct(counts))
    deals = [direct(d) for d in permutations(counts.tolist())]
    assert abs(p - sum(d >= i - 1e-9 for d in deals) / len(deals)) < 0.02
    assert places.neighbour_correlation(spots, counts * 0 + 3, 1) == places.neighbour_correlation(spots[:1], counts[:1], 1) == (None, None)


def test_planted_gradient_is_no_chance(spark, scratch):
    def area(a, year, n):
        return [incident(1_000 * a + 100 * (year % 10) + i, community=str(a), year=str(year), x_coordinate=str(9_000 * a), y_coordinate="0") for i in range(n)]

    rows = [r for a in range(1, 20) for r in area(a, 2005, a) + area(a, 2006, 3)] + [incident(1, community="44"), incident(2, community="0", x_coordinate="1", y_coordinate="1")]
    incidents_df(spark, rows).write.parquet(f"{scratch}/incidents.parquet")
    found = {r.year: r for r in places.area_count_autocorrelation(spark, scratch).collect()}
    assert sorted(found) == list(range(2001, 2016)) and {r.areas for r in found.values()} == {19}
    assert found[2005].i > 0.5 and found[2005].p_value < 0.001
    assert found[2006].i is None and found[2006].p_value is None


@pytest.fixture(scope="module")
def crowd(spark):
    """Incidents of two types in a small area; many share a place or a time."""
    draw = random.Random(3)
    rows = [(draw.choice("ab"), float(draw.choice([0, 300, 400, 700, 1_200])), float(draw.choice([0, 400, 900])), draw.randrange(60) * DAY) for _ in range(400)]
    rows += [("c", 0.0, 0.0, 5), ("d", 10.0, 10.0, 0), ("d", 10.0, 10.0, 1), ("d", 9_000.0, 0.0, 90 * DAY)]
    return rows, spark.createDataFrame(rows, "primary_type string, x double, y double, t long")


def earlier_by_hand(rows):
    near = lambda a, b: a[0] == b[0] and math.dist(a[1:3], b[1:3]) <= 500 and 0 < a[3] - b[3] <= 14 * DAY
    return [sum(near(a, b) for b in rows) for a in rows]


def test_every_earlier_incident_nearby_counts(crowd):
    rows, table = crowd
    want = {}
    for (kind, x, y, _), k in zip(rows, earlier_by_hand(rows)):
        want[kind, x, y, k] = want.get((kind, x, y, k), 0) + 1
    assert {tuple(r)[:4]: r["n"] for r in places.earlier_nearby(table).collect()} == want


def test_earlier_incidents_count_across_the_parts_of_the_map(spark):
    draw = random.Random(5)
    side, stretch = nearby.SQUARE_FEET * nearby.SQUARES, nearby.FORTNIGHTS * nearby.NEAR_SECONDS
    near = lambda edge: float(edge * side + draw.randrange(-600, 600, 50))
    rows = [("a", near(draw.choice([-1, 0, 2])), near(draw.choice([0, 1])), draw.choice([0, 1, 5]) * stretch + draw.randrange(-15, 15) * DAY) for _ in range(900)]
    want = {}
    for (kind, x, y, _), k in zip(rows, earlier_by_hand(rows)):
        want[kind, x, y, k] = want.get((kind, x, y, k), 0) + 1
    found = places.earlier_nearby(spark.createDataFrame(rows, "primary_type string, x double, y double, t long")).collect()
    assert {tuple(r)[:4]: r["n"] for r in found} == want and max(k for *_, k in want) > 2


def test_few_pairs_at_once_count_the_same(monkeypatch):
    draw = np.random.default_rng(2)
    x, y, t = draw.integers(0, 9, 80) * 100.0, draw.integers(0, 9, 80) * 100.0, draw.integers(0, 14, 80) * DAY
    asking = np.arange(3, 80)
    monkeypatch.setattr(nearby, "PAIRS_AT_ONCE", 7)
    found = nearby.earlier_counts(np.zeros(80, int), x, y, t, np.ones(80, int), [-5, 0, 5], asking)
    assert found.tolist() == earlier_by_hand([("a", *r) for r in zip(x, y, t)])[3:]


def test_no_pairs_of_places_are_moved(crowd, capsys):
    places.earlier_nearby(crowd[1]).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Join" not in plan


def test_shares_are_the_most_likely_ones(crowd):
    rows, table = crowd
    found = {r.primary_type: r for r in places.triggered_shares(table).collect()}
    k = earlier_by_hand(rows)
    for kind in "abcd":
        own = [(r, n) for r, n in zip(rows, k) if r[0] == kind]
        days = max(1, (max(r[3] for r, _ in own) - min(r[3] for r, _ in own)) / DAY)
        square = lambda r: (r[1] // 1_000, r[2] // 1_000)
        rates = [(sum(square(r) == square(o) for o, _ in own) / 1e6 / days, n / (14 * math.pi * 500**2)) for r, n in own]
        likelihood = lambda s: sum(math.log((1 - s) * b + s * t) for b, t in rates)
        best = max((i / 4_000 for i in range(4_000)), key=likelihood)
        assert found[kind].incidents == len(own) and abs(found[kind].triggered_share - best) <= 0.001
    assert found["c"].triggered_share == 0 and 0 < found["d"].triggered_share < 1


def test_sequences_match_a_count_by_hand(spark):
    draw = random.Random(6)
    rows = [(draw.choice("ABBBB"), draw.choice("xxyz"), draw.randrange(0, 400) * DAY // 2) for _ in range(120)]
    rows += [("C", "x", 0), ("C", "y", 0), ("C", "z", 30 * DAY), ("D", "x", 5), ("D", "x", 30 * DAY + 6)]
    shown = set()
    for block, first, start in rows:
        for b2, second, then in rows:
            if b2 == block and start < then <= start + 30 * DAY:
                shown.add((first, second, None, block))
                shown |= {(first, second, third, block) for b3, third, last in rows if b3 == block and then < last <= start + 30 * DAY}
    want = {}
    for *names, _ in shown:
        want[tuple(names)] = want.get(tuple(names), 0) + 1
    table = spark.createDataFrame(rows + rows[:20], "block string, primary_type string, t long")
    found = places.category_sequences(table).collect()
    assert {tuple(r)[:3]: r.blocks for r in found} == want and len(found) == len(want)
    assert places.category_sequences(table.limit(0)).count() == 0


def test_mixes_are_the_closest_matrix(spark, sf_dir):
    rows = places.area_category_factors(spark, sf_dir).collect()
    areas, kinds = sorted({r.area for r in rows}), sorted({r.ct_id for r in rows})
    assert len(rows) == len(areas) * len(kinds)
    shares, fitted = np.zeros((2, len(areas), len(kinds)))
    for r in rows:
        at = areas.index(r.area), kinds.index(r.ct_id)
        shares[at], fitted[at] = r.share, r.fitted
    u, s, v = np.linalg.svd(shares)
    assert np.allclose(shares.sum(axis=1), 1)
    assert np.allclose(fitted, (u[:, :3] * s[:3]) @ v[:3], atol=1e-6)


def test_three_areas_are_fitted_exactly(spark):
    offences = spark.createDataFrame([(3, "THEFT"), (5, "ARSON"), (9, "FRAUD")], "ct_id int, ct_name string")
    kinds = ["THEFT", "ARSON", "ARSON", "Theft", "FRAUD", "THEFT"]
    rows = incidents_df(spark, [incident(i, community=str(i % 3), primary_type=k) for i, k in enumerate(kinds)] + [incident(9, community="5", primary_type="OTHER")])
    found = places.category_factors(rows, offences).collect()
    assert {r.area for r in found} == {0, 1, 2} and all(abs(r.fitted - r.share) < 1e-9 for r in found)
    assert {(r.ct_id, r.n) for r in found if r.area == 0} == {(3, 1), (5, 0), (9, 0)}
    assert places.category_factors(rows.where(F.lit(False)), offences).count() == 0
