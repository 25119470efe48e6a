"""Monthly incident counts of an area as one series: changes of level and seasonal forecasts.

A series has one number a month, so its length is bounded by the calendar
however many incidents there are, and each is worked on as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.operators.panel import keyed_incidents


def area_series(current: DataFrame, first_year: int, months: int) -> DataFrame:
    """(area, counts): the incidents of each of ``months`` months from January of ``first_year``, 0 where there are none."""
    at = (F.col("year") - first_year) * 12 + F.col("month") - 1
    counts = keyed_incidents(current, extra=()).select("area", at.alias("at")).where(F.col("at").between(0, months - 1))
    counts = counts.groupBy("area", "at").agg(F.count(F.lit(1)).alias("n"))
    by_month = counts.groupBy("area").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("by_month"))
    every = F.sequence(F.lit(0), F.lit(months - 1))
    return by_month.select("area", F.transform(every, lambda i: F.coalesce(F.col("by_month")[i], F.lit(0))).alias("counts"))


def level_shifts(counts: Sequence[int], shortest: int = 12) -> list[tuple[int, float, float]]:
    """Where a series moves to a new level: (first month of the new stretch, level before, level after).

    Counts are adjusted for their calendar month.  The stretches, of ``shortest``
    months or more, are those with the least squared distance from their own means
    plus a penalty for each cut, which grows with the noise between one month and
    the next.  Equal costs go to fewer cuts, then to the earlier ones.
    """
    n, total = len(counts), sum(counts)
    by_month = [sum(counts[m::12]) for m in range(12)]
    # n times the adjusted counts, so that all sums are whole numbers and exact
    adjusted = [n * c - 12 * by_month[i % 12] + total for i, c in enumerate(counts)]
    sums, squares = [0], [0]
    for a in adjusted:
        sums.append(sums[-1] + a)
        squares.append(squares[-1] + a * a)

    def distance(first: int, last: int) -> float:
        return ((last - first) * (squares[last] - squares[first]) - (sums[last] - sums[first]) ** 2) / (last - first)

    noise = sum((b - a) ** 2 for a, b in zip(adjusted, adjusted[1:])) / (2 * (n - 1))
    penalty = 3 * math.log(n) * noise
    rounding = 1e-11 * squares[-1]
    best: dict[int, tuple[float, tuple[int, ...]]] = {}  # per end, the lowest cost up to it and its cuts
    for end in range(shortest, n + 1):
        ways = [(distance(0, end), ())]
        ways += [(best[cut][0] + penalty + distance(cut, end), (*best[cut][1], cut)) for cut in range(shortest, end - shortest + 1)]
        least = min(cost for cost, _ in ways)
        best[end] = min((w for w in ways if w[0] <= least + rounding), key=lambda w: (len(w[1]), w[1]))
    cuts = [0, *best[n][1], n]
    levels = [(sums[b] - sums[a]) / (b - a) / n for a, b in zip(cuts, cuts[1:])]
    return list(zip(cuts[1:-1], levels, levels[1:]))


def seasonal_forecasts(
    counts: Sequence[int], level_share: float = 0.1, trend_share: float = 0.01, season_share: float = 0.1
) -> list[float]:
    """Forecasts of the months from the third year on, each made one year before from level, trend and season.

    The first year sets the level and the season; every later month moves them by
    the given shares of what it shows.
    """
    level = sum(counts[:12]) / 12
    trend, season = 0.0, [c - level for c in counts[:12]]
    found = []
    for i in range(12, len(counts)):
        n, month = counts[i], i % 12
        before = level
        level = level_share * (n - season[month]) + (1 - level_share) * (level + trend)
        trend = trend_share * (level - before) + (1 - trend_share) * trend
        season[month] = season_share * (n - level) + (1 - season_share) * season[month]
        found.append(max(0.0, level + 12 * trend + season[month]))
    return found
