"""Jobs on the monthly series of each area."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.operators.series import area_series, level_shifts, seasonal_forecasts
from areapulse.plans import base
from areapulse.session import share_package
from areapulse.sources import write_table

FIRST_YEAR = 2001
#: Complete years, and all months with incidents up to June 2016.
COMPLETE_MONTHS, ALL_MONTHS = 15 * 12, 15 * 12 + 6
SCORED_YEARS = (2011, 2015)


def _year_and_month(at: int) -> tuple[int, int]:
    return FIRST_YEAR + at // 12, at % 12 + 1


def area_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When an area's monthly incident count moved to a lasting new level, with the levels before and after."""
    share_package(spark)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (area, *_year_and_month(at), before, after)
                for area, counts in zip(batch["area"], batch["counts"])
                for at, before, after in level_shifts([int(c) for c in counts])
            ]
            yield pd.DataFrame(rows, columns=["area", "year", "month", "level_before", "level_after"])

    series = area_series(base.current(spark, data_dir), FIRST_YEAR, COMPLETE_MONTHS)
    return series.mapInPandas(find, "area int, year int, month int, level_before double, level_after double")


def forecast_seasons(current: DataFrame) -> DataFrame:
    """(area, year, month, prediction, n) of current incidents: every month's count as forecast one year before.

    ``n`` is the count that came, null for months that have not been yet.
    """
    share_package(current.sparkSession)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (area, *_year_and_month(at), prediction, int(counts[at]) if at < len(counts) else None)
                for area, counts in zip(batch["area"], batch["counts"])
                for at, prediction in enumerate(seasonal_forecasts([int(c) for c in counts]), 24)
            ]
            yield pd.DataFrame(rows, columns=["area", "year", "month", "prediction", "n"]).astype({"n": "Int64"})

    series = area_series(current, FIRST_YEAR, ALL_MONTHS)
    return series.mapInPandas(forecast, "area int, year int, month int, prediction double, n long")


def seasonal_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`forecast_seasons` on the export."""
    return forecast_seasons(base.current(spark, data_dir))


def run_seasonal_count_forecast(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the forecast to ``out``, and return its root mean squared error for 2011-2015 and that of last year's count."""
    write_table(seasonal_count_forecast(spark, data_dir), out)
    forecast = spark.read.parquet(out)
    last = forecast.select("area", (F.col("year") + 1).alias("year"), "month", F.col("n").alias("last_year"))
    scored = forecast.where(F.col("year").between(*SCORED_YEARS)).join(last, ["area", "year", "month"])
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("n"), 2)))
    return scored.agg(error("prediction").alias("rmse"), error("last_year").alias("last_year_rmse")).first().asDict()
