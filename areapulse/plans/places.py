"""Jobs on where incidents happen: hot zones, neighbouring areas, chains of incidents and offence mixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import parse_incident_time, trimmed_double, trimmed_int
from areapulse.operators.components import connected_components
from areapulse.operators.models import gramian
from areapulse.operators.nearby import NEAR_FEET, count_earlier, distinct_events, placed_incidents
from areapulse.operators.profiles import PROFILE_YEARS
from areapulse.plans import base
from areapulse.session import materialize, share_package

CELL_FEET = 1_000
FARTHEST = 1e9
NEIGHBOURS = 5
SHUFFLES, SHUFFLES_AT_ONCE = 20_000, 1_000
SEED = 17
CHAIN_SECONDS = 30 * 86_400
MIXES = 3


# Hot zones ---------------------------------------------------------------------------


def hotspots(current: DataFrame, cell_feet: int = CELL_FEET) -> DataFrame:
    """(year, cell_x, cell_y, cells, incidents): connected groups of hot squares of the map, by their first square.

    A square is hot with at least twice the mean count of the squares that have
    incidents in that year.  Hot squares that touch at a side or corner belong
    together.  Only counts per square are compared, so a busy place costs no more
    than its incidents.
    """
    x, y = trimmed_double("x_coordinate"), trimmed_double("y_coordinate")
    places = current.select(trimmed_int("year").alias("year"), x.alias("x"), y.alias("y")).where(
        F.col("year").isNotNull() & (F.abs("x") < FARTHEST) & (F.abs("y") < FARTHEST)
    )
    cells = places.groupBy(
        "year", F.floor(F.col("x") / cell_feet).alias("cell_x"), F.floor(F.col("y") / cell_feet).alias("cell_y")
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = cells.groupBy("year").agg(F.count("n").alias("cells"), F.sum("n").alias("total"))
    hot = cells.join(totals, "year").where(F.col("n") * F.col("cells") >= 2 * F.col("total"))
    cell = F.struct("year", "cell_x", "cell_y")
    hot = materialize(hot.select(cell.alias("cell"), "n"))

    around = F.array(*(F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))))
    links = hot.select("cell", F.explode(around).alias("step")).select(
        "cell",
        F.struct(
            "cell.year", (F.col("cell.cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell.cell_y") + F.col("step.y")).alias("cell_y")
        ).alias("next"),
    )
    links = links.join(hot.select(F.col("cell").alias("next")), "next").select("cell", "next")
    zones = connected_components(links)
    return (
        hot.join(zones, hot["cell"] == zones["node"], "left")
        .groupBy(F.coalesce("component", "cell").alias("first"))
        .agg(F.count("n").alias("cells"), F.sum("n").alias("incidents"))
        .select("first.*", "cells", "incidents")
    )


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`hotspots` of the current incidents."""
    return hotspots(base.current(spark, data_dir))


# Neighbouring areas ------------------------------------------------------------------


def neighbour_correlation(places: np.ndarray, counts: np.ndarray, seed: int) -> tuple[float | None, float | None]:
    """Moran's I of the counts at the places, and the share of random deals of the counts that give at least as much.

    The neighbours of a place are the five nearest others, ties by row order.
    Both are None with fewer than two places or equal counts.
    """
    n = len(counts)
    if n < 2 or (counts == counts[0]).all():
        return None, None
    apart = np.square(places[:, None] - places[None]).sum(axis=2)
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1, kind="stable")[:, : min(NEIGHBOURS, n - 1)]
    # n times the distance from the mean is a whole number, so equal deals give equal sums
    z = (n * counts - counts.sum()).astype(float)

    def likeness(deals: np.ndarray) -> np.ndarray:
        return (deals * deals[:, near].sum(axis=2)).sum(axis=1)

    own, draw = likeness(z[None])[0], np.random.default_rng(seed)
    least = own - 1e-9 * (z @ z)
    deals = (draw.permuted(np.tile(z, (SHUFFLES_AT_ONCE, 1)), axis=1) for _ in range(SHUFFLES // SHUFFLES_AT_ONCE))
    reached = sum(int((likeness(d) >= least).sum()) for d in deals)
    return own / near.shape[1] / (z @ z), reached / SHUFFLES


def area_count_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, areas, i, p_value): whether neighbouring areas have similar counts, and how likely that is by chance.

    An area lies at the mean place of its incidents.  The chance is estimated from
    20,000 random deals with a fixed seed.  Years are worked on apart, with one
    number for each area.
    """
    share_package(spark)
    x, y = trimmed_double("x_coordinate"), trimmed_double("y_coordinate")
    placed = x.isNotNull() & y.isNotNull() & (F.abs(x) < np.inf) & (F.abs(y) < np.inf)
    area = trimmed_int("community")
    counted = [F.count_if(trimmed_int("year") == year) for year in PROFILE_YEARS]
    areas = base.current(spark, data_dir).groupBy(area.alias("area")).agg(
        F.avg(F.when(placed, x)).alias("x"), F.avg(F.when(placed, y)).alias("y"), F.array(*counted).alias("counts")
    )
    known = (F.col("area") != 0) & F.exists("counts", lambda n: n > 0) & F.col("x").isNotNull()
    by_year = areas.where(known).select("area", "x", "y", F.posexplode("counts").alias("at", "n"))
    years = F.explode(F.sequence(F.lit(0), F.lit(len(PROFILE_YEARS) - 1)))
    every = spark.range(1).select(years.alias("at")).join(by_year, "at", "left")

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        year, rows = PROFILE_YEARS[rows["at"].iloc[0]], rows.dropna(subset="area").sort_values("area")
        found = neighbour_correlation(rows[["x", "y"]].to_numpy(float), rows["n"].to_numpy(np.int64), SEED + year)
        return pd.DataFrame([(year, len(rows), *found)], columns=["year", "areas", "i", "p_value"]).astype({"i": float, "p_value": float})

    found = every.groupBy("at").applyInPandas(correlate, "year int, areas long, i double, p_value double")
    return found.select("year", "areas", *(F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("i", "p_value")))


# Triggered incidents -----------------------------------------------------------------


def earlier_nearby(rows: DataFrame) -> DataFrame:
    """(primary_type, x, y, k, n, first, last): incidents by how many of their type came within 500 feet and 14 days before them.

    ``rows`` has ``primary_type``, ``x``, ``y`` and the time ``t`` in seconds, and
    ``n`` counts the incidents that are equal in type, place and ``k``; ``first``
    and ``last`` are their times.
    """
    counted = count_earlier(distinct_events(rows).withColumn("asks", F.lit(True)))
    return counted.groupBy("primary_type", "x", "y", "k").agg(F.sum("n").alias("n"), F.min("t").alias("first"), F.max("t").alias("last"))


def triggered_shares(rows: DataFrame) -> DataFrame:
    """(primary_type, incidents, triggered_share): how much of each type is set off by earlier incidents close by.

    Every incident has two possible rates: the usual one of its square of the map,
    and the one that its near predecessors alone would give.  The share is the
    mixture of both that makes the incidents most likely.  ``rows`` are as for
    ``earlier_nearby``.  The likelihood has one peak, which two passes over the
    counts find to within 0.0005.
    """
    square = [F.floor(F.col(c) / CELL_FEET).alias(f"s{c}") for c in "xy"]
    counts = materialize(earlier_nearby(rows).groupBy("primary_type", *square, "k").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")
    ))
    usual = counts.groupBy("primary_type", "sx", "sy").agg(F.sum("n").alias("m"))
    spans = counts.groupBy("primary_type").agg(((F.max("last") - F.min("first")) / 86_400).alias("days"))
    # how much higher the triggered rate is than the usual one
    triggered = F.col("k") / (14 * np.pi * NEAR_FEET**2)
    background = F.col("m") / (CELL_FEET**2 * F.greatest("days", F.lit(1.0)))
    rates = counts.join(usual, ["primary_type", "sx", "sy"]).join(spans, "primary_type")
    rates = materialize(rates.groupBy("primary_type", (triggered / background).alias("ratio")).agg(F.sum("n").alias("n")))

    def rising(share):
        """Whether the likelihood still grows at a share."""
        return F.sum(F.col("n") * (F.col("ratio") - 1) / (1 + share * (F.col("ratio") - 1))) > 0

    steps = 32
    coarse = reduce(lambda a, b: a + b, (rising(F.lit(i / steps)).cast("int") for i in range(steps)))
    first = rates.groupBy("primary_type").agg(coarse.alias("above"), F.sum("n").alias("incidents"))
    base_share = (F.col("above") - 1) / steps
    fine = reduce(lambda a, b: a + b, (rising(base_share + i / steps**2).cast("int") for i in range(1, steps)))
    second = rates.join(first.where("above > 0"), "primary_type").groupBy("primary_type", "above").agg(fine.alias("within"))
    share = base_share + (F.col("within") + 0.5) / steps**2
    return first.select("primary_type", "incidents").join(second.select("primary_type", share.alias("share")), "primary_type", "left").select(
        "primary_type", "incidents", F.coalesce("share", F.lit(0.0)).alias("triggered_share")
    )


def repeat_triggering_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`triggered_shares` of the current incidents with a time and a place."""
    return triggered_shares(placed_incidents(base.incidents(spark, data_dir)))


# Sequences ---------------------------------------------------------------------------


def shown_sequences(groups: np.ndarray, kinds: np.ndarray, times: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Sequences of two or three kinds (-1: no third) and the groups that show them, each later than the one before.

    ``begins`` marks the events that may come first.  For an event, the earliest
    next one of a kind leaves most time for a third, so no other needs a look.
    """
    keys = groups * (1 << 40) + times
    by_kind = {int(k): np.sort(keys[kinds == k]) for k in np.unique(kinds)}

    def following(after: np.ndarray, starts: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        events = np.append(by_kind[kind], np.iinfo(np.int64).max)
        found = events[np.searchsorted(events[:-1], after, "right")]
        soon = found - starts <= CHAIN_SECONDS
        return found[soon], starts[soon]

    for first in by_kind:
        starts = np.unique(keys[(kinds == first) & begins])
        for second in by_kind:
            then, since = following(starts, starts, second)
            if len(then):
                yield first, second, -1, np.unique(since >> 40)
                for third in by_kind:
                    _, whole = following(then, since, third)
                    if len(whole):
                        yield first, second, third, np.unique(whole >> 40)


def category_sequences(rows: DataFrame) -> DataFrame:
    """(first_category, second_category, third_category, blocks): how many blocks show each sequence within 30 days.

    ``rows`` has ``block``, ``primary_type`` and the time ``t`` in seconds.  A block's
    history is cut into periods of 30 days, each with the one after it, so no task
    gets the whole of a long one; events equal in kind and second count once.
    """
    share_package(rows.sparkSession)
    period = F.floor(F.col("t") / CHAIN_SECONDS)
    events = rows.select("block", "primary_type", "t", F.explode(F.array(period, period - 1)).alias("period")).distinct()
    dealt = events.repartition("block", "period").select("block", "primary_type", (F.col("t") - F.col("period") * CHAIN_SECONDS).alias("t"), "period")
    schema = "first_category string, second_category string, third_category string, block string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        blocks, kinds = (table[c].combine_chunks().dictionary_encode() for c in ("block", "primary_type"))
        times, periods = table["t"].to_numpy(), table["period"].to_numpy()
        pairs, groups = np.unique(np.stack([blocks.indices.to_numpy(), periods]), axis=1, return_inverse=True)
        for first, second, third, shown in shown_sequences(groups.ravel(), kinds.indices.to_numpy(), times, times < CHAIN_SECONDS):
            where = blocks.dictionary.take(pa.array(np.unique(pairs[0][shown])))
            names = [pa.repeat(kinds.dictionary[k] if k >= 0 else pa.scalar(None, pa.string()), len(where)) for k in (first, second, third)]
            yield pa.RecordBatch.from_arrays([*names, where], names=["first_category", "second_category", "third_category", "block"])

    shown = dealt.mapInArrow(find, schema).distinct()
    return shown.groupBy("first_category", "second_category", "third_category").agg(F.count("block").alias("blocks"))


def category_sequences_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`category_sequences` of the current incidents with a time."""
    second = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), parse_incident_time("date"))
    rows = base.current(spark, data_dir).select("block", "primary_type", second.alias("t"))
    return category_sequences(rows.where("t is not null and block is not null and primary_type is not null"))


# Offence mixes -----------------------------------------------------------------------


def category_factors(current: DataFrame, offences: DataFrame, mixes: int = MIXES) -> DataFrame:
    """(area, ct_id, n, share, fitted): each area's offence mix, and what ``mixes`` shared mixes make of it.

    ``fitted`` is the closest matrix of that rank.  Its rows are the areas' own,
    projected on the leading eigenvectors of the categories' Gram matrix, which one
    pass over the areas gives; only that small matrix reaches the driver.
    """
    slots = sorted(offences.collect())  # validated, so it has few rows
    keyed = current.select(trimmed_int("community").alias("area"), "primary_type").where("area is not null")
    counts = [F.count_if(F.col("primary_type") == row["ct_name"]) for row in slots]
    areas = keyed.groupBy("area").agg(F.array(*counts).alias("counts")).where(F.exists("counts", lambda n: n > 0))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    areas = materialize(areas.withColumn("total", total).withColumn("shares", F.transform("counts", lambda n: n / F.col("total"))))
    gram, _, _ = gramian(areas.withColumn("label", F.lit(0.0)), len(slots), "shares")
    leading = np.linalg.eigh(gram)[1][:, -mixes:]
    rows = zip(slots, (leading @ leading.T).tolist())
    targets = F.array(*(
        F.struct(F.lit(s["ct_id"]).alias("ct_id"), F.lit(i).alias("at"), F.array(*map(F.lit, weights)).alias("weights"))
        for i, (s, weights) in enumerate(rows)
    ))
    long = areas.select("area", "counts", "shares", F.explode(targets).alias("to"))
    fitted = F.aggregate(F.zip_with("shares", "to.weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return long.select(
        "area", "to.ct_id", F.col("counts")[F.col("to.at")].alias("n"), F.col("shares")[F.col("to.at")].alias("share"), fitted.alias("fitted")
    )


def area_category_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`category_factors` of the current incidents and the offence lookup."""
    return category_factors(base.current(spark, data_dir), base.offence_types(spark, data_dir))
