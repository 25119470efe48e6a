"""Incidents that follow others of their type close by and within two weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.functions import parse_incident_time, trimmed_double
from areapulse.operators.versions import current_incidents
from areapulse.session import share_package

NEAR_FEET = 500
NEAR_SECONDS = 14 * 86_400
#: Side of a square of the map; what is near lies in the same square or one around it.
SQUARE_FEET = NEAR_FEET + 1
#: Squares along a side of the part of the map, and fortnights, that are compared in one piece.
SQUARES, FORTNIGHTS = 16, 8
PAIRS_AT_ONCE = 1_000_000


def placed_incidents(export: DataFrame) -> DataFrame:
    """(primary_type, x, y, t): the current incidents of an export that have a place, in feet, and a time, in seconds.

    The texts are read before the newest versions are found, which then moves
    numbers instead.
    """
    second = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), parse_incident_time("date"))
    x, y = trimmed_double("x_coordinate"), trimmed_double("y_coordinate")
    read = export.select("incident_id", "updated_on", "primary_type", x.alias("x"), y.alias("y"), second.alias("t"))
    return current_incidents(read).select("primary_type", "x", "y", "t").where("t is not null and abs(x) < 1e15 and abs(y) < 1e15")


def distinct_events(rows: DataFrame) -> DataFrame:
    """(primary_type, x, y, t, n): incidents of one type at the same place and second, counted."""
    return rows.groupBy("primary_type", "x", "y", "t").agg(F.count(F.lit(1)).alias("n"))


def earlier_counts(cell: np.ndarray, x: np.ndarray, y: np.ndarray, t: np.ndarray, n: np.ndarray, steps: list[int], asking: np.ndarray) -> np.ndarray:
    """For each event at the positions ``asking``, how many incidents came before it, near it and within two weeks.

    ``cell`` numbers the squares so that the fortnight before has the number one
    below; ``steps`` lead to the squares around.  Events of one place and fortnight
    are compared as a whole, so a place with many of them is not paired with itself.
    """
    order = np.lexsort((t, y, x, cell))
    cells, xs, ys, begins = cell[order], x[order], y[order], t[order] // NEAR_SECONDS * NEAR_SECONDS
    new = np.append(True, (np.diff(cells) != 0) | (np.diff(xs) != 0) | (np.diff(ys) != 0))
    times = (np.cumsum(new) - 1) * (NEAR_SECONDS + 1) + t[order] - begins
    seen = np.append(0, np.cumsum(n[order]))
    cells, xs, ys, begins = cells[new], xs[new], ys[new], begins[new]
    found = np.zeros(len(asking), np.int64)
    for step in steps:
        first = np.searchsorted(cells, cell[asking] + step - 1, "left")
        size = np.searchsorted(cells, cell[asking] + step, "right") - first
        ends = np.cumsum(size)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "right"))
        for a, b in zip(cuts, np.append(cuts[1:], len(asking))):
            who = np.repeat(np.arange(a, b), size[a:b])
            place = np.arange(len(who)) + np.repeat(first[a:b] - (ends[a:b] - size[a:b] - (ends[a - 1] if a else 0)), size[a:b])
            event = asking[who]
            near = np.square(x[event] - xs[place]) + np.square(y[event] - ys[place]) <= NEAR_FEET**2
            who, place = who[near], place[near]
            since = t[asking[who]] - begins[place]
            until, after = (np.searchsorted(times, place * (NEAR_SECONDS + 1) + np.clip(s, 0, NEAR_SECONDS)) for s in (since, since - NEAR_SECONDS))
            found[a:b] += np.bincount(who - a, seen[until] - seen[after], b - a).astype(np.int64)
    return found


def count_earlier(events: DataFrame) -> DataFrame:
    """``events`` (primary_type, x, y, t, n, asks) with ``k``, the number of earlier incidents near each that asks.

    Every event goes to its own part of the map and stretch of time, and those at
    an edge also to the parts beside it.  So events are moved once or a few times,
    but never a pair of them.  ``k`` is null where ``asks`` is false.
    """
    share_package(events.sparkSession)

    def parts(number, size: int, below: int):
        """The parts with the square or fortnight of that number, or with one that looks at it."""
        return F.explode(F.sequence(F.floor((number - below) / size), F.floor((number + 1) / size)))

    columns = ["primary_type", "x", "y", "t", "n", "asks"]
    dealt = events.select(*columns, parts(F.floor(F.col("x") / SQUARE_FEET), SQUARES, 1).alias("part_x"))
    dealt = dealt.select("*", parts(F.floor(F.col("y") / SQUARE_FEET), SQUARES, 1).alias("part_y"))
    dealt = dealt.select("*", parts(F.floor(F.col("t") / NEAR_SECONDS), FORTNIGHTS, 0).alias("stretch"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        group = table.select(["primary_type", "part_x", "part_y", "stretch"]).to_pandas()
        group = group.groupby(list(group), dropna=False, sort=False).ngroup().to_numpy()
        x, y, t, n, asks = (table[c].to_numpy() for c in columns[1:])
        # numbers within the part: 1 to its size inside, 0 and one more at the edges
        at_x, at_y = (np.floor(v / SQUARE_FEET).astype(np.int64) - table[p].to_numpy() * SQUARES + 1 for v, p in ((x, "part_x"), (y, "part_y")))
        at_t = t // NEAR_SECONDS - table["stretch"].to_numpy() * FORTNIGHTS + 1
        inside = (at_x > 0) & (at_x <= SQUARES) & (at_y > 0) & (at_y <= SQUARES) & (at_t > 0)
        row, column = (SQUARES + 2) * (FORTNIGHTS + 1), FORTNIGHTS + 1
        cell = ((group * (SQUARES + 2) + at_x) * (SQUARES + 2) + at_y) * column + at_t
        steps = [i * row + j * column for i in (-1, 0, 1) for j in (-1, 0, 1)]
        asking = np.flatnonzero(inside & asks)
        k = np.zeros(len(x), np.int64)
        if len(asking):
            k[asking] = earlier_counts(cell, x, y, t, n, steps, asking)
        counted = table.select(columns).append_column("k", pa.array(k, mask=~asks)).filter(pa.array(inside))
        yield from counted.to_batches()

    schema = "primary_type string, x double, y double, t long, n long, asks boolean, k long"
    return dealt.repartition("primary_type", "part_x", "part_y", "stretch").mapInArrow(count, schema)
