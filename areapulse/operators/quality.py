"""Data-quality measures of the raw export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.functions import text_blank


def column_profile(df: DataFrame, cols: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """Per column: rows, nulls, blanks and exact distinct non-null values.

    Each column is read by tasks of its own, so a task that combines repeats before
    the shuffle holds the values of one column, not those of all.  A second small
    aggregate turns the per-value counts into the four measures.  ``numeric``
    columns are compared as numbers and are never blank.
    """
    columns = [df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    per_value = reduce(DataFrame.unionAll, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_blank = ~F.col("column_name").isin(list(numeric)) & text_blank("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank, F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count("value").cast("long").alias("distinct_values"),
    )


def repeat_summary(df: DataFrame, cols: Sequence[str], key: str = "incident_id") -> DataFrame:
    """rows, distinct keys, distinct whole rows, exact repeats and superseded versions.

    Equal rows are counted first, so each task sends one row for all of its
    copies, and only those counts are gathered by ``key``.
    """
    by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    by_key = by_row.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    totals = by_key.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
    )
    return totals.select(
        "rows", "incidents", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"),
        (F.col("distinct_rows") - F.col("incidents")).alias("superseded"),
    )
