"""Readers and writers with explicit schemas."""

from areapulse.sources.tables import (
    AREA_MEASURE_NAMES,
    CENSUS_MEASURES,
    CENSUS_SCHEMA,
    HEALTH_MEASURES,
    HEALTH_SCHEMA,
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    OFFENCE_TYPE_SCHEMA,
    read_census_areas,
    read_health_areas,
    read_incident_csv,
    read_incidents,
    read_area_measures_csv,
    read_offence_types,
    read_offence_types_csv,
    read_table,
    table_path,
)
from areapulse.sources.sinks import (
    read_feature_table,
    write_feature_table,
    write_forecast_lines,
    write_predictions_csv,
    write_table,
)

__all__ = [
    "AREA_MEASURE_NAMES",
    "CENSUS_MEASURES",
    "CENSUS_SCHEMA",
    "HEALTH_MEASURES",
    "HEALTH_SCHEMA",
    "INCIDENT_COLUMNS",
    "INCIDENT_SCHEMA",
    "OFFENCE_TYPE_SCHEMA",
    "read_census_areas",
    "read_feature_table",
    "read_health_areas",
    "read_incident_csv",
    "read_incidents",
    "read_area_measures_csv",
    "read_offence_types",
    "read_offence_types_csv",
    "read_table",
    "table_path",
    "write_feature_table",
    "write_forecast_lines",
    "write_predictions_csv",
    "write_table",
]
