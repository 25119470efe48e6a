"""Top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    n: int,
    count_col: str = "n",
    rank_col: str = "rank",
) -> DataFrame:
    """Number the values of each group by count descending, ties by value ascending, keep 1..n.

    Strings compare in code-point order.  Spark plans the ``row_number() <= n``
    filter as a window group limit, so each task keeps at most ``n`` rows per
    group before the shuffle; a hot group never travels whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def dense_rank_desc(df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of ``value_col`` descending within each group (equal values share a rank)."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w))


def sort_panel(df: DataFrame, keys: Sequence[str] = ("year", "month", "area")) -> DataFrame:
    """Order panel rows by integer keys (so area 2 comes before area 10)."""
    return df.orderBy(*keys)
