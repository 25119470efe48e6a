"""Feature tables of the forecasting jobs and the lookups they rely on.

The count table holds, per area and month, 36 listed-category counts and the
number of all incidents in the same area and month a year later.  The
enriched table puts seven census measures in front; the level table reduces
the label to a level 0-4.  All three come from one scan and one aggregation
of the current incidents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.functions import unit_hash
from areapulse.operators.panel import (
    DEFAULT_LEVEL_EDGES,
    DEFAULT_WIDTH,
    PANEL_KEYS,
    category_counts,
    count_feature_rows,
    enrich_with_measures,
    keyed_incidents,
    l1_normalize,
    monthly_panel,
    with_category_slot,
    with_future_total,
    with_level_label,
)
from areapulse.operators.refresh import refresh_features
from areapulse.plans import base
from areapulse.session import materialize
from areapulse.sources import CENSUS_MEASURES, read_feature_table, write_feature_table, write_table
from areapulse.sources.tables import AREA_MEASURE_NAMES

SPLIT_SEED = 42


def label_panel(current: DataFrame, offences: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """(area, year, month, total, listed, counts, label) for every area-month with an incident.

    Takes current incidents and the validated offence lookup, from any source.
    """
    return with_future_total(monthly_panel(with_category_slot(keyed_incidents(current), offences), width))


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`label_panel` on the export."""
    return label_panel(base.current(spark, data_dir), base.offence_types(spark, data_dir))


def build_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area-month: 36 listed-category counts and next year's count of all incidents."""
    return count_feature_rows(labelled_panel(spark, data_dir))


def build_enriched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features with the area's seven census measures in slots 0-6."""
    return enrich_with_measures(
        build_count_features(spark, data_dir), base.census_complete(spark, data_dir), CENSUS_MEASURES
    )


def build_level_features(
    spark: SparkSession, data_dir: str, edges=DEFAULT_LEVEL_EDGES
) -> DataFrame:
    """Enriched features with next year's count reduced to a level 0-4."""
    return with_level_label(build_enriched_features(spark, data_dir), edges)


def l1_normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level feature rows with each feature vector divided by its L1 norm."""
    return l1_normalize(build_level_features(spark, data_dir))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form (area, year, month, ct_id, n) of listed-category counts."""
    keyed = keyed_incidents(base.current(spark, data_dir))
    return category_counts(with_category_slot(keyed, base.offence_types(spark, data_dir)))


def with_hash_split(df: DataFrame, train_share: float, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'train' when the key hash is below ``train_share``, else 'test'.

    The hash of 'seed|area|year|month' depends only on the row's keys, so the
    split is the same on every run and every partitioning.
    """
    h = unit_hash(seed, "area", "year", "month")
    return df.withColumn("split", F.when(h < train_share, "train").otherwise("test"))


def history_rows(df: DataFrame, before_year: int = 2015) -> DataFrame:
    """Labelled rows before ``before_year``."""
    return df.where(F.col("label").isNotNull() & (F.col("year") < before_year))


def hash_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 train/test assignment of the labelled level-feature history."""
    rows = history_rows(build_level_features(spark, data_dir))
    return with_hash_split(rows, 0.7).select(*PANEL_KEYS, "split")


def load_offence_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offence lookup after its checks (unique names, unique ids in 0-35)."""
    return base.offence_types(spark, data_dir)


def load_area_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per area with its seven census and two health measures."""
    return base.measures(spark, data_dir).select("area", *AREA_MEASURE_NAMES)


def level_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the level table per year and next-year level (null is its own group)."""
    return build_level_features(spark, data_dir).groupBy("year", "label").agg(F.count(F.lit(1)).alias("n"))


def refresh_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count feature table kept current with the change feed.

    Starts from the table of the stored incidents and recounts only the rows
    the feed can change; the result equals the table of the merged incidents.
    """
    stored = build_count_features(spark, data_dir)
    table, _ = refresh_features(
        stored,
        base.incidents(spark, data_dir),
        base.incident_updates(spark, data_dir),
        base.offence_types(spark, data_dir),
        DEFAULT_WIDTH,
    )
    return table


def run_build_features(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the count, enriched and level tables under ``out_dir``, partitioned by year.

    The count table is counted and written first; the other two read it.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("count", "enriched", "level")}
    write_feature_table(build_count_features(spark, data_dir), paths["count"])
    counts = read_feature_table(spark, paths["count"])
    enriched = enrich_with_measures(counts, base.census_complete(spark, data_dir), CENSUS_MEASURES)
    write_feature_table(enriched, paths["enriched"])
    write_feature_table(with_level_label(read_feature_table(spark, paths["enriched"])), paths["level"])
    return paths


def run_refresh_count_features(spark: SparkSession, data_dir: str, table: str) -> list[int]:
    """Bring the stored count table at ``table`` up to date with the change feed.

    Only the year partitions holding recounted rows are rewritten (dynamic
    partition overwrite); the others are left untouched, and one that has lost
    all its rows is overwritten with an empty file.  A feed whose changes don't
    touch the counts rewrites nothing, and a rerun with the same feed writes the
    same rows again.  Returns the rewritten years.
    """
    new_table, keys = refresh_features(
        read_feature_table(spark, table),
        base.incidents(spark, data_dir),
        base.incident_updates(spark, data_dir),
        base.offence_types(spark, data_dir),
        DEFAULT_WIDTH,
    )
    years = {r["year"] for r in keys.select("year").distinct().collect()}
    if not years:
        return []
    # The new rows are read from the table they overwrite, so cut the lineage
    # with a reliable checkpoint before the partitions are replaced.
    changed = materialize(new_table.where(F.col("year").isin(*years)))
    stored_years, filled = (
        {r["year"] for r in rows.where(F.col("year").isin(*years)).select("year").distinct().collect()}
        for rows in (read_feature_table(spark, table), changed)
    )
    if filled:
        (
            changed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(table)
        )
    for year in stored_years - filled:
        write_table(changed.drop("year").limit(0), os.path.join(table, f"year={year}"))
    return sorted(stored_years | filled)
