"""Yearly area profiles and the above-average flags used for clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.functions import exact_flag, trimmed_int
from areapulse.operators.common import with_table_totals

PROFILE_YEARS = tuple(range(2001, 2016))


def area_year_keyed(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current incidents with integer area and year; no area, area 0 or no year drop out."""
    keyed = current.select(
        trimmed_int("community").alias("area"), trimmed_int("year").alias("year"), *extra
    )
    return keyed.where(F.col("area").isNotNull() & (F.col("area") != 0) & F.col("year").isNotNull())


def area_year_counts(keyed: DataFrame) -> DataFrame:
    """(area, year, incidents, arrests, domestic) with exact 'true' flags."""
    return keyed.groupBy("area", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(exact_flag("arrest")).cast("long").alias("arrests"),
        F.sum(exact_flag("domestic")).cast("long").alias("domestic"),
    )


def year_matrix(keyed: DataFrame, years: Sequence[int] = PROFILE_YEARS, prefix: str = "y") -> DataFrame:
    """One wide row per area with a count column per year, 0 when none.

    The years are explicit, so a missing year never shifts later columns and
    the pivot needs no extra job to find its values.  Each year column is a
    conditional count, so the whole matrix is one hash aggregate.
    """
    kept = keyed.where(F.col("year").isin(list(years)))
    return kept.groupBy("area").agg(
        *[F.count_if(F.col("year") == y).cast("long").alias(f"{prefix}{y}") for y in years]
    )


def above_mean_flags(matrix: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per area, flags in column order: 1 when strictly above the column mean, else 0.

    Exact: ``value * rows > column total`` in integers, so a tie gives 0.  The
    matrix has one row per area, so its totals are a window over the table.
    """
    totals = {"_rows": F.count(F.lit(1)), **{f"_sum_{c}": F.sum(c) for c in cols}}
    joined = with_table_totals(matrix, **totals)
    flags = F.array(
        *[F.when(F.col(c) * F.col("_rows") > F.col(f"_sum_{c}"), 1).otherwise(0) for c in cols]
    )
    return joined.select("area", flags.alias("flags")).withColumn(
        "above_mean_years", F.aggregate("flags", F.lit(0), lambda a, x: a + x)
    )
