"""The monthly area panel and its feature tables.

For every community area and month the panel holds the number of incidents of
each listed offence category, the number of all incidents, and the number of
all incidents in the same area and month one year later (the label).

One aggregation over the incident facts builds everything: the offence lookup
is broadcast (its validated size is at most ``width`` rows), each incident row
adds one to the total and one to its category's slot, and Spark combines the
slots map-side before the single shuffle on (area, year, month).  The label is
a range window over that small aggregate, partitioned by (area, month), so no
second scan of the facts is needed and calendar gaps are respected: the
window looks for the row with year + 1, not for the next row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapulse.functions import bucket_right_closed, month_from_text, trimmed_int

PANEL_KEYS = ["area", "year", "month"]
DEFAULT_WIDTH = 36
DEFAULT_LEVEL_EDGES = (100, 200, 400, 800)


class OffenceLookupError(ValueError):
    """The offence lookup breaks a rule of the feature layout."""


def validate_offence_types(lookup: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Check the offence lookup and return it as (ct_id, ct_name).

    Names and ids must be unique and every id must lie in 0..width-1; names
    are compared exactly.  A violation raises before anything is written.
    The check is one aggregate over the lookup; after it passes the lookup has
    at most ``width`` rows, which is what makes broadcasting it safe.
    """
    stats = lookup.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ct_name").alias("names"),
        F.count_distinct("ct_id").alias("ids"),
        F.count_if(F.col("ct_id").isNull() | ~F.col("ct_id").between(0, width - 1)).alias("bad_ids"),
        F.count_if(F.col("ct_name").isNull()).alias("null_names"),
    ).first()
    if stats["bad_ids"]:
        raise OffenceLookupError(f"offence lookup has {stats['bad_ids']} ids that are null or outside 0-{width - 1}")
    if stats["null_names"]:
        raise OffenceLookupError("offence lookup has a null name")
    if stats["names"] != stats["rows"]:
        raise OffenceLookupError("offence lookup repeats a category name")
    if stats["ids"] != stats["rows"]:
        raise OffenceLookupError("offence lookup repeats a category id")
    return lookup.select(F.col("ct_id").cast("int").alias("ct_id"), "ct_name")


def keyed_incidents(current: DataFrame, extra: Sequence[str] = ("primary_type",)) -> DataFrame:
    """Current incidents with integer area, year and month; rows lacking one drop out.

    area is the trimmed community, year the trimmed year, month the first two
    characters of the date text (1-12).  Area 0 stays.
    """
    keyed = current.select(
        trimmed_int("community").alias("area"),
        trimmed_int("year").alias("year"),
        month_from_text("date").alias("month"),
        *extra,
    )
    return keyed.where(F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())


def with_category_slot(keyed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``ct_id``, the slot of the row's category, null for unlisted ones.

    The match is exact: 'Theft' and 'THEFT ' are not 'THEFT'.  ``lookup`` must
    come from :func:`validate_offence_types`, which bounds its size.
    """
    slots = F.broadcast(lookup.select("ct_id", F.col("ct_name").alias("primary_type")))
    return keyed.join(slots, "primary_type", "left")


def category_counts(slotted: DataFrame) -> DataFrame:
    """Long form: (area, year, month, ct_id, n) for listed categories."""
    return (
        slotted.where(F.col("ct_id").isNotNull())
        .groupBy(*PANEL_KEYS, "ct_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_panel(slotted: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """(area, year, month, total, listed, counts) for every area-month with an incident.

    ``total`` counts all incidents, ``listed`` those of listed categories and
    ``counts`` is an array of ``width`` longs, slot i the count of category i.
    """
    slot_counts = [
        F.coalesce(F.sum(F.when(F.col("ct_id") == i, 1)), F.lit(0)).cast("long") for i in range(width)
    ]
    return slotted.groupBy(*PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ct_id").alias("listed"),
        F.array(*slot_counts).alias("counts"),
    )


def with_future_total(panel: DataFrame, horizon_years: int = 1, name: str = "label") -> DataFrame:
    """Add the ``total`` of the same area and month ``horizon_years`` later, null when none."""
    w = Window.partitionBy("area", "month").orderBy("year").rangeBetween(horizon_years, horizon_years)
    return panel.withColumn(name, F.max("total").over(w))


def count_feature_rows(labelled_panel: DataFrame) -> DataFrame:
    """Feature rows: area-months with at least one listed incident, counts as doubles."""
    return labelled_panel.where(F.col("listed") > 0).select(
        *PANEL_KEYS,
        F.transform("counts", lambda x: x.cast("double")).alias("features"),
        F.col("label").cast("long").alias("label"),
    )


def enrich_with_measures(feature_rows: DataFrame, measures: DataFrame, names: Sequence[str]) -> DataFrame:
    """Put the area's measures in front of the count features.

    Inner join on area, so areas without a measures row drop out.  ``measures``
    has one row per area; it is small, and Spark broadcasts it by its size
    estimate or shuffles it otherwise.
    """
    m = measures.select("area", F.array(*[F.col(c).cast("double") for c in names]).alias("_measures"))
    return feature_rows.join(m, "area").select(
        *PANEL_KEYS,
        F.concat("_measures", "features").alias("features"),
        "label",
    )


def with_level_label(df: DataFrame, edges: Sequence[float] = DEFAULT_LEVEL_EDGES, col: str = "label") -> DataFrame:
    """Replace a count label by its right-closed level (100 is level 0, 101 level 1)."""
    return df.withColumn(col, bucket_right_closed(col, edges).cast("int"))


def l1_normalize(df: DataFrame, col: str = "features") -> DataFrame:
    """Divide each feature array by its L1 norm; an all-zero array stays zero."""
    norm = F.aggregate(col, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return df.withColumn(
        col,
        F.when(norm > 0, F.transform(col, lambda x: x / norm)).otherwise(F.col(col)),
    )
