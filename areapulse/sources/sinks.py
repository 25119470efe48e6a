"""Writers for job outputs.

All writers replace earlier output by default, so a rerun of a job gives the
same files instead of failing on an existing path or appending duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet, optionally partitioned by the given columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_feature_table(df: DataFrame, path: str) -> None:
    """Store a keyed feature table (keys, ``features`` array, nullable ``label``).

    Partitioned by year so that the time splits of the training jobs read only
    the years they need.
    """
    write_table(df, path, partition_by=("year",))


def read_feature_table(spark: SparkSession, path: str, as_vector: bool = False) -> DataFrame:
    """Load a feature table written by :func:`write_feature_table`.

    With ``as_vector`` the ``features`` array becomes an ML vector column.
    """
    df = spark.read.parquet(path)
    df = df.select("area", F.col("year").cast("int").alias("year"), "month", "features", "label")
    if as_vector:
        df = df.withColumn("features", array_to_vector("features"))
    return df


def write_forecast_lines(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """One text line '(v1, v2, ...)' per row, in the given column order."""
    line = F.concat(F.lit("("), F.concat_ws(", ", *[F.col(c).cast("string") for c in cols]), F.lit(")"))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_predictions_csv(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Predictions with their true labels and keys as one CSV table with a header."""
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)
