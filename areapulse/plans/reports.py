"""Reporting jobs over current incidents.

Each job starts from the current version of every incident, projects the few
columns it needs (Catalyst prunes the rest at the Parquet scan and through the
de-duplication window) and finishes with one aggregation, sometimes followed
by a window over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import exact_flag, parse_incident_time, trimmed_int
from areapulse.operators.panel import keyed_incidents
from areapulse.operators.profiles import PROFILE_YEARS, area_year_counts, area_year_keyed, year_matrix
from areapulse.operators.rankings import dense_rank_desc, top_n_per_group
from areapulse.plans import base
from areapulse.sources.tables import AREA_MEASURE_NAMES

# Lag buckets of the reporting-lag profile: name and upper bound in days (exclusive).
LAG_BUCKETS = [("day", 1), ("week", 7), ("month", 31), ("year", 366)]


def area_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, arrests and domestic incidents per area and year, with their rates."""
    keyed = area_year_keyed(base.current(spark, data_dir), extra=("arrest", "domestic"))
    counts = area_year_counts(keyed)
    return counts.select(
        "area", "year", "incidents", "arrests", "domestic",
        (F.col("arrests") / F.col("incidents")).alias("arrest_rate"),
        (F.col("domestic") / F.col("incidents")).alias("domestic_share"),
    )


def area_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of the areas by incident count within each year (busiest is 1)."""
    keyed = area_year_keyed(base.current(spark, data_dir))
    counts = keyed.groupBy("area", "year").agg(F.count(F.lit(1)).alias("n"))
    return dense_rank_desc(counts, ["year"], "n").select("year", "area", "n", F.col("rank").cast("int"))


def category_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly count of each offence category and its change from the year before."""
    cur = base.current(spark, data_dir)
    rows = cur.select("primary_type", trimmed_int("year").alias("year")).where(F.col("year").isNotNull())
    counts = rows.groupBy("primary_type", "year").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("primary_type").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.max("n").over(w), F.lit(0)).cast("long")
    return counts.select("primary_type", "year", "n", prev.alias("prev_n")).withColumn(
        "change", F.col("n") - F.col("prev_n")
    )


def top_categories_per_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent offence categories in each area and year."""
    keyed = area_year_keyed(base.current(spark, data_dir), extra=("primary_type",))
    counts = keyed.groupBy("area", "year", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counts, ["area", "year"], "primary_type", 3)
    return top.select("area", "year", F.col("rank").cast("int"), "primary_type", "n")


def top_locations_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent kinds of place in each area (values exactly as stored)."""
    cur = base.current(spark, data_dir)
    rows = cur.select(trimmed_int("community").alias("area"), "location_desc").where(
        F.col("area").isNotNull() & (F.col("area") != 0) & F.col("location_desc").isNotNull()
    )
    counts = rows.groupBy("area", "location_desc").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counts, ["area"], "location_desc", 5)
    return top.select("area", F.col("rank").cast("int"), "location_desc", "n")


def area_month_seasonality(
    spark: SparkSession, data_dir: str, first_year: int = 2001, last_year: int = 2015
) -> DataFrame:
    """Mean incident count of each calendar month per area over full years; empty months count 0.

    One aggregate builds a 12-slot array per area, then ``posexplode`` yields
    all twelve months, so months without incidents appear without a join.
    """
    keyed = keyed_incidents(base.current(spark, data_dir), extra=())
    kept = keyed.where((F.col("area") != 0) & F.col("year").between(first_year, last_year))
    per_area = kept.groupBy("area").agg(
        F.array(*[F.count_if(F.col("month") == m).cast("long") for m in range(1, 13)]).alias("totals")
    )
    years = last_year - first_year + 1
    return per_area.select("area", F.posexplode("totals").alias("pos", "total")).select(
        "area",
        (F.col("pos") + 1).cast("int").alias("month"),
        "total",
        (F.col("total") / F.lit(float(years))).alias("mean_count"),
    )


def _area_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = keyed_incidents(base.current(spark, data_dir), extra=())
    return keyed.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("n"))


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def rolling_twelve_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area-month: the count, the trailing twelve-calendar-month total and the count a year earlier.

    Range windows over a month index, so months without incidents count as
    zero rather than shifting the window.
    """
    counts = _area_month_counts(spark, data_dir).withColumn("_m", _month_index())
    trailing = Window.partitionBy("area").orderBy("_m").rangeBetween(-11, 0)
    year_ago = Window.partitionBy("area").orderBy("_m").rangeBetween(-12, -12)
    return counts.select(
        "area", "year", "month", "n",
        F.sum("n").over(trailing).cast("long").alias("n_12m"),
        F.coalesce(F.max("n").over(year_ago), F.lit(0)).cast("long").alias("n_year_ago"),
    )


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: first and last month of its series, its length and its months without incidents."""
    keyed = keyed_incidents(base.current(spark, data_dir), extra=())
    idx = keyed.select("area", _month_index().alias("_m"))
    spans = idx.groupBy("area").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count_distinct("_m").alias("_filled")
    )
    months = F.col("_last") - F.col("_first") + 1
    return spans.select(
        "area",
        F.floor(F.col("_first") / 12).cast("int").alias("first_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("first_month"),
        F.floor(F.col("_last") / 12).cast("int").alias("last_year"),
        (F.col("_last") % 12 + 1).cast("int").alias("last_month"),
        months.cast("int").alias("months"),
        (months - F.col("_filled")).cast("int").alias("empty_months"),
    )


def hot_blocks_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The blocks with the most incidents in each year (top ten by default)."""
    cur = base.current(spark, data_dir)
    rows = cur.select(trimmed_int("year").alias("year"), "block").where(F.col("year").isNotNull())
    counts = rows.groupBy("year", "block").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, ["year"], "block", top)
    return ranked.select("year", F.col("rank").cast("int"), "block", "n")


def beat_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per police beat and year."""
    cur = base.current(spark, data_dir)
    rows = cur.select(
        trimmed_int("beat").alias("beat"), trimmed_int("year").alias("year"), "arrest"
    ).where(F.col("beat").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("beat", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_flag("arrest")).cast("long").alias("arrests")
    )


def _lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents with a well-formed date: year of the date and lag in seconds."""
    cur = base.current(spark, data_dir)
    occurred = parse_incident_time("date")
    updated = parse_incident_time("updated_on")
    rows = cur.select(
        F.year(occurred).alias("year"),
        F.timestamp_diff("SECOND", occurred, updated).alias("lag_seconds"),
    )
    return rows.where(F.col("year").isNotNull() & F.col("lag_seconds").isNotNull())


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after an incident its record was last updated, in buckets, per year."""
    lag = F.col("lag_seconds")
    day = 86400
    bucket = F.when(lag < 0, "negative")
    for name, days in LAG_BUCKETS:
        bucket = bucket.when(lag < days * day, name)
    bucket = bucket.otherwise("later")
    rows = _lag_rows(spark, data_dir)
    return rows.groupBy(F.col("year").cast("int").alias("year"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts by weekday (1 Monday .. 7 Sunday) and hour of day (0-23)."""
    cur = base.current(spark, data_dir)
    occurred = parse_incident_time("date")
    rows = cur.select(occurred.alias("t")).where(F.col("t").isNotNull())
    return rows.groupBy(
        (F.weekday("t") + 1).cast("int").alias("weekday"), F.hour("t").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


def offence_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(iucr, primary_type, n) for offence codes seen with two or more categories."""
    cur = base.current(spark, data_dir)
    pairs = cur.groupBy("iucr", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("iucr")
    return (
        pairs.withColumn("_types", F.count(F.lit(1)).over(w))
        .where(F.col("_types") >= 2)
        .select("iucr", "primary_type", "n")
    )


def fbi_code_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the national class code alone determines the offence category."""
    cur = base.current(spark, data_dir)
    pairs = cur.groupBy("fbi_code", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    top_key = F.struct((-F.col("n")).alias("neg_n"), F.col("primary_type"))
    per_code = pairs.groupBy("fbi_code").agg(
        F.sum("n").cast("long").alias("n"),
        F.count(F.lit(1)).cast("long").alias("categories"),
        F.min(top_key).alias("_top"),
    )
    return per_code.select(
        "fbi_code", "n", "categories",
        F.col("_top.primary_type").alias("top_category"),
        (-F.col("_top.neg_n") / F.col("n")).alias("top_share"),
    )


def distinct_offence_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct offence codes of current incidents, exactly as stored."""
    return base.current(spark, data_dir).select("iucr").distinct()


def category_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents ending in an arrest, per offence category."""
    cur = base.current(spark, data_dir)
    counts = cur.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_flag("arrest")).cast("long").alias("arrests")
    )
    return counts.withColumn("arrest_rate", F.col("arrests") / F.col("n"))


def yearly_arrest_counts(spark: SparkSession, data_dir: str, skip_years=(2016,)) -> DataFrame:
    """Incidents with an arrest (exactly 'true') per area and year; the partial year is left out."""
    keyed = area_year_keyed(base.current(spark, data_dir), extra=("arrest",))
    rows = keyed.where(~F.col("year").isin(list(skip_years)) & (F.col("arrest") == "true"))
    return rows.groupBy("area", "year").agg(F.count(F.lit(1)).alias("n"))


def location_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each whole location description occurs (null is one more value)."""
    return base.current(spark, data_dir).groupBy("location_desc").agg(F.count(F.lit(1)).alias("n"))


def area_year_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incident and arrest counts per area next to its nine measures."""
    keyed = area_year_keyed(base.current(spark, data_dir), extra=("arrest", "domestic"))
    counts = area_year_counts(keyed).select("area", "year", "incidents", "arrests")
    return counts.join(base.measures(spark, data_dir), "area").select(
        "area", "year", "incidents", "arrests", *AREA_MEASURE_NAMES
    )


def measure_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation across areas between each measure and each year's incident count.

    Areas come from the measures table; an area without incidents in a year
    counts 0.  Null when fewer than two areas have the measure or either side
    has no variance.
    """
    keyed = area_year_keyed(base.current(spark, data_dir)).where(F.col("year") != 2016)
    matrix = year_matrix(keyed)
    profiles = base.measures(spark, data_dir)
    joined = profiles.join(matrix, "area", "left")
    year_cols = [f"y{y}" for y in PROFILE_YEARS]
    years = F.explode(
        F.array(*[F.struct(F.lit(y).alias("year"), F.coalesce(F.col(c), F.lit(0)).alias("n"))
                  for y, c in zip(PROFILE_YEARS, year_cols)])
    )
    measures_long = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in AREA_MEASURE_NAMES])
    )
    long = joined.select("area", years.alias("y"), *AREA_MEASURE_NAMES).select(
        "area", "y.year", "y.n", measures_long.alias("m")
    ).select("area", "year", "n", "m.measure", "m.value")
    # Pearson r as covariance over the two standard deviations, all population
    # forms over the areas where the measure is known.  Spark's corr() divides
    # by zero under ANSI mode when one side is constant; try_divide gives null.
    n_known = F.when(F.col("value").isNotNull(), F.col("n").cast("double"))
    stats = long.groupBy("year", "measure").agg(
        F.count("value").alias("areas"),
        F.try_divide(
            F.covar_pop(n_known, F.col("value")),
            F.stddev_pop(n_known) * F.stddev_pop("value"),
        ).alias("_r"),
    )
    return stats.select(
        F.col("year").cast("int"), "measure", "areas",
        F.when(F.col("areas") >= 2, F.col("_r")).alias("r"),
    )
