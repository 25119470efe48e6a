"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window


def with_table_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add whole-table aggregates (``name=F.sum(...)`` and the like) to every row.

    Meant for small tables whose size has a fixed bound: one row per area, per
    class or per category, never per incident.  The aggregates run as a window
    over the whole table, which gathers it into one task; at these sizes that
    costs less than a second job, and the plan stays a single pass with no
    join.
    """
    whole = Window.partitionBy()
    return df.select("*", *[agg.over(whole).alias(name) for name, agg in totals.items()])
