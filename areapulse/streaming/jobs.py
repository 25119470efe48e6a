"""Streaming ingest, merge and count jobs.

Each job reads files as they arrive (``readStream`` with an explicit schema),
writes every micro-batch to a folder of its own and keeps its progress in a
checkpoint folder.  Tables come from all micro-batches together by the same
steps as in the batch jobs.  These keep the newest version of each incident,
which depends on no order: the tables equal the batch jobs' results for any file
order and batch size.

``source`` is a folder of Parquet files, a single file or a path pattern.
``work_dir`` holds the checkpoint and the micro-batches; reuse it to resume a
stopped stream.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areapulse.functions import parse_incident_time, trimmed_int
from areapulse.operators.panel import PANEL_KEYS, keyed_incidents
from areapulse.operators.validation import quarantined_incidents, typed_incidents, with_failure_reason
from areapulse.operators.versions import FROM_FEED, latest_versions, merge_versions, newest_of_merge
from areapulse.session import state_dir
from areapulse.sources import INCIDENT_COLUMNS, INCIDENT_SCHEMA, read_incidents, table_path
from areapulse.streaming.batches import stream_to_folders, table_pattern


def incident_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The incident export (or change feed) as a stream of appended Parquet files."""
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_pattern(source))


# Ingest ------------------------------------------------------------------------


class IngestedIncidents(NamedTuple):
    """The two tables of the ingest, each incident in one of them by its newest version."""

    typed: DataFrame
    quarantine: DataFrame


def ingest_incidents(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None
) -> IngestedIncidents:
    """Stream the export into the typed table of current valid incidents and the quarantine.

    Both tables are derived from each incident's newest raw version, so an
    incident changes sides with it, and an export without rows gives two empty
    tables.  Micro-batches are stored as they come: the newest versions are only
    picked from all of them together, which takes one shuffle of the columns that
    the table needs.
    """
    rows = stream_to_folders(incident_stream(spark, source, files_per_batch), work_dir)
    checked = with_failure_reason(rows)
    return IngestedIncidents(typed_incidents(checked, all_versions=True), quarantined_incidents(latest_versions(checked)))


def stream_ingest_incidents(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed current valid incidents after streaming the whole export."""
    work_dir = work_dir or state_dir(spark, "stream_ingest_incidents")
    return ingest_incidents(spark, table_path(data_dir, "incidents"), work_dir).typed


# Area-month counts --------------------------------------------------------------

VERSION_COLUMNS = ("incident_id", "updated_on", "community", "year", "date")


def count_area_months(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """(area, year, month, n) of the current incidents of all that has streamed in.

    Micro-batches keep only the columns that the counts need, and an incident
    leaves its old count when a newer version moves it.
    """
    stream = incident_stream(spark, source, files_per_batch).select(*VERSION_COLUMNS)
    current = latest_versions(stream_to_folders(stream, work_dir, latest_versions))
    return keyed_incidents(current, extra=()).groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("n"))


def stream_area_month_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Incident counts per area-month after streaming the whole export."""
    work_dir = work_dir or state_dir(spark, "stream_area_month_counts")
    return count_area_months(spark, table_path(data_dir, "incidents"), work_dir)


# Upserts ---------------------------------------------------------------------------


def upsert_feed(
    spark: SparkSession, table: DataFrame, source: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge a streamed change feed into ``table``, and return the merged table.

    ``table`` itself is neither copied nor changed.  Ties in update time are
    resolved as in a batch merge, whatever the order of the micro-batches.
    """
    feed = incident_stream(spark, source, files_per_batch).withColumn(FROM_FEED, F.lit(1))
    return merge_versions(table, stream_to_folders(feed, work_dir, newest_of_merge))


def stream_incident_upserts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The incident table after streaming the whole change feed into it."""
    work_dir = work_dir or state_dir(spark, "stream_incident_upserts")
    table = read_incidents(spark, table_path(data_dir, "incidents"))
    return upsert_feed(spark, table, table_path(data_dir, "incident_updates"), work_dir)


# Quarantine log --------------------------------------------------------------------


def quarantine_changes(versions: DataFrame) -> DataFrame:
    """When incidents entered and left quarantine: (incident_id, changed_at, change, reason).

    ``versions`` has each incident's versions once, with the failing check as
    ``reason``.  A change is a bad version after a good or no one, and a good
    version after a bad one, whose reason is then given.
    """
    in_order = Window.partitionBy("incident_id").orderBy("changed_at")
    rows = versions.select("incident_id", parse_incident_time("updated_on").alias("changed_at"), "reason")
    rows = rows.withColumn("before", F.lag("reason").over(in_order))
    return rows.where(F.col("reason").isNull() != F.col("before").isNull()).select(
        "incident_id",
        "changed_at",
        F.when(F.col("reason").isNull(), "left").otherwise("entered").alias("change"),
        F.coalesce("reason", "before").alias("reason"),
    )


def log_quarantine_changes(
    spark: SparkSession, source: str, corrections: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the export and its corrections into a log of incidents entering and leaving quarantine.

    The stream keeps every version's check result, so an old version that comes
    late corrects the log.  Of versions with the same update time a correction
    counts.
    """

    def each_version(rows: DataFrame) -> DataFrame:
        return newest_of_merge(rows, ["incident_id", "updated_on"])

    def check(batch: DataFrame) -> DataFrame:
        return each_version(with_failure_reason(batch).select("incident_id", "updated_on", "reason", FROM_FEED))

    both = (incident_stream(spark, path, files_per_batch).withColumn(FROM_FEED, F.lit(i)) for i, path in enumerate((source, corrections)))
    return quarantine_changes(each_version(stream_to_folders(DataFrame.union(*both), work_dir, check)))


def stream_quarantine_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The quarantine log after streaming the whole export and its corrections."""
    work_dir = work_dir or state_dir(spark, "stream_quarantine_changes")
    tables = (table_path(data_dir, name) for name in ("incidents", "incident_corrections"))
    return log_quarantine_changes(spark, *tables, work_dir)


# Windowed daily counts --------------------------------------------------------------

def event_time(col: str = "date"):
    """Incident time as a TIMESTAMP whose UTC reading is the export's wall clock.

    Watermarks need a TIMESTAMP column; reading the wall clock as UTC keeps
    day windows on calendar days whatever the session time zone.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    micros = F.timestamp_diff("MICROSECOND", epoch, parse_incident_time(col))
    return F.timestamp_micros(micros)


def windowed_daily_counts(
    spark: SparkSession, source: str, work_dir: str, lateness: str = "2 days", files_per_batch: int | None = None
) -> DataFrame:
    """Daily incident counts per area (area, day, n), each day closed once the watermark passes it.

    The watermark trails the latest incident time seen by ``lateness``.  Rows
    for a day that is already closed are dropped, and further versions and
    repeats of an incident that arrive within the allowance count once.  Closed
    days are appended once, each micro-batch into its own folder, so a replayed
    batch overwrites its own output.
    """
    rows = incident_stream(spark, source, files_per_batch).select(
        "incident_id", event_time("date").alias("t"), trimmed_int("community").alias("area")
    ).where(F.col("t").isNotNull() & F.col("area").isNotNull())
    # the window starts at midnight UTC, so its day number is the day, in any session time zone
    day = F.date_from_unix_date((F.unix_seconds("window.start") / 86_400).cast("int"))
    counts = (
        rows.withWatermark("t", lateness)
        .dropDuplicatesWithinWatermark(["incident_id"])
        .groupBy(F.window("t", "1 day"), "area")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("area", day.alias("day"), "n")
    )
    return stream_to_folders(counts, work_dir)


def stream_windowed_daily_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed daily counts per area after streaming the export."""
    work_dir = work_dir or state_dir(spark, "stream_windowed_daily_counts")
    return windowed_daily_counts(spark, table_path(data_dir, "incidents"), work_dir)


# Corrections --------------------------------------------------------------------------

CORRECTED_WITHIN_HOURS = 90 * 24


def match_corrections(
    spark: SparkSession, source: str, corrections: str, work_dir: str,
    lateness: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Match corrections with the exports they correct: (incident_id, exported_at, corrected_at, changed).

    Both sides stream in and wait for each other.  A correction matches the
    versions of its incident from the 90 days before it, each once; ``changed``
    names the columns that differ.  By default rows wait for ever, so no match is
    missed in any order of arrival.  With ``lateness``, each side may trail its
    latest update time by that much; rows that come later are dropped, and what can
    find no match any more is forgotten, which bounds the state of a stream that
    never ends.

    Every row is shuffled twice, to drop copies and to meet its matches, and then
    kept.  So the columns to compare travel as one JSON list, which is smaller than
    many short columns; only matches are read back.
    """
    fields = [c for c in INCIDENT_COLUMNS if c not in ("incident_id", "updated_on")]

    def side(path: str, name: str) -> DataFrame:
        rows = incident_stream(spark, path, files_per_batch).select(
            "incident_id", event_time("updated_on").alias(f"{name}_at"), F.to_json(F.array("updated_on", *fields)).alias(name)
        )
        rows = rows.where(F.col(f"{name}_at").isNotNull())
        if lateness:
            rows = rows.withWatermark(f"{name}_at", lateness)
        rows = rows.dropDuplicates(["incident_id", f"{name}_at"])
        return rows.select(F.col("incident_id").alias(f"{name}_id"), f"{name}_at", name)

    in_time = f"corrected_at > exported_at and corrected_at <= exported_at + interval {CORRECTED_WITHIN_HOURS} hours"
    pairs = side(source, "exported").join(side(corrections, "corrected"), F.expr(f"exported_id = corrected_id and {in_time}"))
    pairs = pairs.withColumns({name: F.from_json(name, "array<string>") for name in ("exported", "corrected")})
    differing = [F.when(~F.get("exported", i).eqNullSafe(F.get("corrected", i)), F.lit(c)) for i, c in enumerate(fields, start=1)]
    found = pairs.select(
        F.col("exported_id").alias("incident_id"),
        parse_incident_time(F.get("exported", 0)).alias("exported_at"),
        parse_incident_time(F.get("corrected", 0)).alias("corrected_at"),
        F.array_compact(F.array(*differing)).alias("changed"),
    )
    return stream_to_folders(found, work_dir)


def stream_match_corrections(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every match between the whole export and its corrections, both streamed."""
    work_dir = work_dir or state_dir(spark, "stream_match_corrections")
    tables = (table_path(data_dir, name) for name in ("incidents", "incident_corrections"))
    return match_corrections(spark, *tables, work_dir)
