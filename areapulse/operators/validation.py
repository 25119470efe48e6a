"""Validation and typing of current incidents.

A current incident is either typed into the clean table or quarantined with
the first check it fails, so no row is silently lost.  Both outputs come from
one pass over the same current rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapulse.functions import blank, lenient_flag, parse_incident_time, trimmed_int
from areapulse.operators.versions import latest_versions

# Typed incident columns, in output order.
TYPED_COLUMNS = [
    "incident_id", "case_number", "occurred_at", "year", "month", "area", "beat",
    "district", "ward", "category", "offence_code", "fbi_code", "location_desc",
    "arrest", "domestic", "updated_at",
]

# Names of the checks, in the order they are applied.
CHECK_ORDER = ["date", "year", "area", "code", "flag"]


def _int_or_blank(c: str) -> Column:
    return blank(c) | trimmed_int(c).isNotNull()


def failure_reason(df: DataFrame) -> Column:
    """The first failing check of a raw incident row, or null when it passes.

    date: not 'MM/DD/YYYY hh:mm:ss AM|PM' or not a real time; year: the trimmed
    year is not the year of the date; area: community neither blank nor an
    integer; code: beat, district or ward neither blank nor an integer; flag:
    arrest or domestic not 'true'/'false' (trimmed, any case).
    """
    occurred = parse_incident_time("date")
    year_ok = trimmed_int("year") == F.year(occurred)
    return (
        F.when(occurred.isNull(), "date")
        .when(~F.coalesce(year_ok, F.lit(False)), "year")
        .when(~_int_or_blank("community"), "area")
        .when(~(_int_or_blank("beat") & _int_or_blank("district") & _int_or_blank("ward")), "code")
        .when(lenient_flag("arrest").isNull() | lenient_flag("domestic").isNull(), "flag")
    )


def with_failure_reason(current: DataFrame) -> DataFrame:
    return current.withColumn("reason", failure_reason(current))


def typed_incidents(checked: DataFrame, all_versions: bool = False) -> DataFrame:
    """Typed rows of current incidents that pass every check.

    With ``all_versions``, ``checked`` has all versions of the incidents.  They are
    typed before the newest ones are picked, so the shuffle moves numbers and little text.
    """
    occurred = parse_incident_time("date")
    typed = checked.select(
        "incident_id",
        "case_number",
        occurred.alias("occurred_at"),
        trimmed_int("year").alias("year"),
        F.month(occurred).alias("month"),
        trimmed_int("community").alias("area"),
        trimmed_int("beat").alias("beat"),
        trimmed_int("district").alias("district"),
        trimmed_int("ward").alias("ward"),
        F.col("primary_type").alias("category"),
        F.col("iucr").alias("offence_code"),
        "fbi_code",
        "location_desc",
        lenient_flag("arrest").alias("arrest"),
        lenient_flag("domestic").alias("domestic"),
        "updated_on",
        "reason",
    )
    passed = (latest_versions(typed) if all_versions else typed).where(F.col("reason").isNull())
    return passed.withColumn("updated_at", parse_incident_time("updated_on")).drop("updated_on", "reason")


def quarantined_incidents(checked: DataFrame) -> DataFrame:
    """Current incidents that fail a check: id, reason and the raw date, year and community."""
    return checked.where(F.col("reason").isNotNull()).select(
        "incident_id", "reason", "date", "year", "community"
    )
