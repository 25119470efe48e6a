"""Jobs that load, validate, version and merge the incident export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from areapulse.operators.encoding import encode
from areapulse.operators.quality import column_profile, repeat_summary
from areapulse.operators.validation import quarantined_incidents, typed_incidents, with_failure_reason
from areapulse.operators.versions import feed_outcomes, latest_versions, merge_versions, version_periods
from areapulse.plans import base
from areapulse.sources import INCIDENT_COLUMNS, write_table


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_failure_reason(base.current(spark, data_dir))


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of current incidents that pass every validation check."""
    return typed_incidents(_checked(spark, data_dir))


def quarantine_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents that fail validation, with the first failing check as reason."""
    return quarantined_incidents(_checked(spark, data_dir))


def run_load_incidents(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed table (partitioned by year) and the quarantine table under ``out_dir``.

    The validated rows are persisted once and both tables are written from
    them, so the export is de-duplicated and checked a single time.  A rerun
    replaces the earlier output.
    """
    checked = _checked(spark, data_dir).persist()
    try:
        paths = {
            "incidents": os.path.join(out_dir, "incidents"),
            "quarantine": os.path.join(out_dir, "quarantine"),
        }
        write_table(quarantined_incidents(checked), paths["quarantine"])
        write_table(typed_incidents(checked), paths["incidents"], partition_by=("year",))
        return paths
    finally:
        checked.unpersist()


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident: its latest version with all 22 raw columns."""
    return latest_versions(base.incidents(spark, data_dir)).select(*INCIDENT_COLUMNS)


def upsert_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table with the change feed merged in (newest version per incident)."""
    return merge_versions(base.incidents(spark, data_dir), base.incident_updates(spark, data_dir)).select(
        *INCIDENT_COLUMNS
    )


def run_upsert_incident_updates(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the merged table to ``out``.

    The merge is a pure function of the two inputs, so a rerun or a restart
    after a failure rewrites the same table.
    """
    write_table(upsert_incident_updates(spark, data_dir), out)
    return out


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an incident's category, place and arrest flag stayed the same, from all its versions."""
    return version_periods(base.incidents(spark, data_dir), base.incident_updates(spark, data_dir))


def run_incident_version_history(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the history to ``out``; a rerun with the same feed writes the same table."""
    write_table(incident_version_history(spark, data_dir), out)
    return out


def update_feed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many feed rows insert, replace, lose to a newer version or tie in time."""
    return feed_outcomes(base.incidents(spark, data_dir), base.incident_updates(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values per column of the raw export."""
    return column_profile(base.incidents(spark, data_dir), INCIDENT_COLUMNS, numeric=("incident_id",))


def export_repeat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, incidents, distinct rows, exact repeats and superseded versions of the export."""
    return repeat_summary(base.incidents(spark, data_dir), INCIDENT_COLUMNS)


def encode_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidents with 0/1 flags and a numeric category label."""
    return encode(base.current(spark, data_dir))


def run_encode_incidents(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the encoded table to ``out``, replacing earlier output."""
    write_table(encode_incidents(spark, data_dir), out)
    return out
