"""Schemas and readers for the incident export and its side tables.

Every reader passes an explicit schema, so a scan never infers types and a
changed file fails at read time instead of deep inside a job.  Readers return
the raw text columns; typing happens in the operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 columns of the incident export, in export order.
INCIDENT_COLUMNS = [
    "incident_id", "case_number", "date", "block", "iucr", "primary_type",
    "description", "location_desc", "arrest", "domestic", "beat", "district",
    "ward", "community", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

INCIDENT_SCHEMA = T.StructType(
    [T.StructField("incident_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in INCIDENT_COLUMNS[1:]]
)

OFFENCE_TYPE_SCHEMA = T.StructType(
    [T.StructField("ct_id", T.IntegerType()), T.StructField("ct_name", T.StringType())]
)

# Census measures, in feature-slot order 0-6.
CENSUS_MEASURES = [
    "housing_crowd", "below_poverty", "under_employ", "degreeless",
    "under_aged", "per_capita_income", "hardship_index",
]
# Health measures used by the jobs.
HEALTH_MEASURES = ["birth_rate", "fertility_rate"]
AREA_MEASURE_NAMES = CENSUS_MEASURES + HEALTH_MEASURES

CENSUS_SCHEMA = T.StructType(
    [T.StructField("area_code", T.StringType()), T.StructField("area_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CENSUS_MEASURES]
)

HEALTH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "area_code", "area_name", "birth_rate", "fertility_rate", "low_birth_weight",
        "prenatal_first_trimester", "teen_birth_rate", "infant_mortality",
    )]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The raw incident export (or its change feed) as 22 columns."""
    return read_table(spark, path, INCIDENT_SCHEMA)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool, line_breaks: bool = False) -> DataFrame:
    """CSV text by position: values may be quoted, with quotes inside doubled, and keep their outer spaces."""
    reader = spark.read.schema(schema).option("header", header).option("escape", '"').option("multiLine", line_breaks)
    return reader.csv(path)


def read_incident_csv(spark: SparkSession, path: str, header: bool = False, line_breaks: bool = False) -> DataFrame:
    """The incident export delivered as CSV, read by position with the same schema.

    Exports come both with and without a header line, so ``header`` is explicit.
    With ``line_breaks`` quoted values may span lines; each file is then read by
    one task, so a large export should come in several files.
    """
    return _read_csv(spark, path, INCIDENT_SCHEMA, header, line_breaks)


def read_offence_types(spark: SparkSession, path: str) -> DataFrame:
    """The offence lookup: ``ct_id`` is the feature slot of the category ``ct_name``."""
    return read_table(spark, path, OFFENCE_TYPE_SCHEMA)


def read_offence_types_csv(spark: SparkSession, path: str) -> DataFrame:
    """The offence lookup delivered as headerless 'id,name' text lines."""
    return _read_csv(spark, path, OFFENCE_TYPE_SCHEMA, header=False)


def read_area_measures_csv(
    spark: SparkSession, path: str, names: list[str], start: int = 2, header: bool = False
) -> DataFrame:
    """Per-area measures from comma-separated text, picked by position.

    Field 0 is the area code and fields ``start``, ``start + 1``, ... hold the
    measures in the order of ``names``; the fields in between (such as the
    area name) are skipped.  All fields stay text, so the typed readers in
    :mod:`areapulse.operators.measures` apply unchanged.
    """
    skipped = [f"skipped_{i}" for i in range(1, start)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("area_code", *skipped, *names)])
    return _read_csv(spark, path, schema, header).drop(*skipped)


def read_census_areas(spark: SparkSession, path: str) -> DataFrame:
    """Census measures per community area, all text."""
    return read_table(spark, path, CENSUS_SCHEMA)


def read_health_areas(spark: SparkSession, path: str) -> DataFrame:
    """Birth measures per community area, all text."""
    return read_table(spark, path, HEALTH_SCHEMA)
