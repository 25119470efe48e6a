"""Builders of small incident tables for unit tests.

Every value here is made up for the tests; defaults give a clean, current
incident and keyword arguments override single fields.
"""

from __future__ import annotations

from areapulse.sources import INCIDENT_COLUMNS, INCIDENT_SCHEMA

DEFAULTS = {
    "case_number": "ZZ0000001",
    "date": "01/05/2013 10:00:00 AM",
    "block": "001XX W TEST ST",
    "iucr": "0810",
    "primary_type": "THEFT",
    "description": "MADE UP",
    "location_desc": "STREET",
    "arrest": "false",
    "domestic": "false",
    "beat": "0111",
    "district": "1",
    "ward": "2",
    "community": "7",
    "fbi_code": "06",
    "x_coordinate": None,
    "y_coordinate": None,
    "year": "2013",
    "updated_on": "01/06/2013 10:00:00 AM",
    "latitude": None,
    "longitude": None,
    "location": None,
}


def incident(incident_id: int, **fields) -> tuple:
    values = {"incident_id": incident_id, **DEFAULTS, **fields}
    return tuple(values[c] for c in INCIDENT_COLUMNS)


def incidents_df(spark, rows):
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)
