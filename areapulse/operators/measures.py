"""Census and health measures per community area.

Both tables key areas by text ('07' in one, '7' in the other), so keys are
trimmed and read as integers before joining.  Measures are read as doubles;
text that is not a number ('' or '.') becomes null instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapulse.functions import trimmed_double, trimmed_int
from areapulse.operators.common import with_table_totals
from areapulse.sources.tables import AREA_MEASURE_NAMES, CENSUS_MEASURES, HEALTH_MEASURES


def _one_row_per_area(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Typed (area, measures...) with identical rows counted once.

    If an area still has differing rows, the row with the smallest area_code
    text wins (then the smallest measure texts, so the pick is repeatable).
    """
    typed = df.select(
        trimmed_int("area_code").alias("area"),
        "area_code",
        *[F.col(m).alias(f"_raw_{m}") for m in measures],
    ).where(F.col("area").isNotNull())
    typed = typed.dropDuplicates()
    w = Window.partitionBy("area").orderBy("area_code", *[f"_raw_{m}" for m in measures])
    return (
        typed.withColumn("_pick", F.row_number().over(w))
        .where("_pick = 1")
        .select("area", *[trimmed_double(f"_raw_{m}").alias(m) for m in measures])
    )


def census_measures(census: DataFrame) -> DataFrame:
    """(area, seven census measures) from the census table; the city-wide row drops out."""
    return _one_row_per_area(census, CENSUS_MEASURES)


def health_measures(health: DataFrame) -> DataFrame:
    """(area, birth_rate, fertility_rate) from the health table."""
    return _one_row_per_area(health, HEALTH_MEASURES)


def complete_census(census: DataFrame) -> DataFrame:
    """Census measures of areas whose seven measures all read as numbers."""
    m = census_measures(census)
    cond = F.lit(True)
    for c in CENSUS_MEASURES:
        cond = cond & F.col(c).isNotNull()
    return m.where(cond)


def area_profiles(census: DataFrame, health: DataFrame) -> DataFrame:
    """One row per area found in both tables with its nine measures."""
    return census_measures(census).join(health_measures(health), "area").select("area", *AREA_MEASURE_NAMES)


def at_or_above_mean_flags(profiles: DataFrame, names: Sequence[str] = AREA_MEASURE_NAMES) -> DataFrame:
    """Per area, one flag per measure: 0 when the value is below the measure's mean, else 1.

    The mean is taken over areas where the measure is not null; a tie or a
    null gives 1.  The test ``value * count < sum`` is exact in decimals, so a
    rounded double mean cannot turn a tie into a miss.  The table has one row
    per area, so its totals are a window over the whole table.
    """
    dec = "decimal(38,6)"
    totals = {f"_sum_{c}": F.sum(F.col(c).cast(dec)) for c in names}
    totals.update({f"_cnt_{c}": F.count(c) for c in names})
    joined = with_table_totals(profiles, **totals)
    flags = [
        F.when(F.col(c).cast(dec) * F.col(f"_cnt_{c}") < F.col(f"_sum_{c}"), 0).otherwise(1)
        for c in names
    ]
    return joined.select("area", F.array(*flags).alias("flags"))
