"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapulse.operators.measures import area_profiles, complete_census
from areapulse.operators.panel import validate_offence_types
from areapulse.operators.versions import current_incidents
from areapulse.sources import (
    read_census_areas,
    read_health_areas,
    read_incidents,
    read_offence_types,
    table_path,
)


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident export, all rows."""
    return read_incidents(spark, table_path(data_dir, "incidents"))


def incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw change feed, all rows."""
    return read_incidents(spark, table_path(data_dir, "incident_updates"))


def incident_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corrections of earlier exports, all rows."""
    return read_incidents(spark, table_path(data_dir, "incident_corrections"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table that needs no reader of its own."""
    return spark.read.parquet(table_path(data_dir, name))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents: per incident the newest version."""
    return current_incidents(incidents(spark, data_dir))


def offence_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated offence lookup."""
    return validate_offence_types(read_offence_types(spark, table_path(data_dir, "offence_types")))


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_census_areas(spark, table_path(data_dir, "census_areas"))


def health(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_health_areas(spark, table_path(data_dir, "health_areas"))


def census_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census measures of areas whose seven measures all read."""
    return complete_census(census(spark, data_dir))


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nine-measure profile per area."""
    return area_profiles(census(spark, data_dir), health(spark, data_dir))
