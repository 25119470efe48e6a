"""Weighted rendezvous sharding and gapless numbering inside shards.

Every record draws one score per shard from a hash of its key and the shard's
number, and goes to the shard with the highest score.  A shard that is added
can only win records for itself, and one that is removed only gives up its own,
so changing the number of shards moves as few records as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapulse.llm.common import fresh_name, stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; shard i gets a share in proportion to ``weights[i]``.

    The score is -weight / ln(u) with u uniform in (0, 1), which makes the
    chance to win proportional to the weight.  A null key is a key like any
    other.  Equal scores go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(
        *(F.struct(F.lit(float(w)).alias("weight"), F.lit(i).alias("shard")) for i, w in enumerate(weights))
    )

    def score(s: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-s["weight"] / F.ln(uniform)).alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def with_slots(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a new column ``name``.

    No group is gathered in one task: rows are numbered per group and stored
    partition, and each of these runs starts where the earlier partitions of
    its group end.  An existing column ``name`` is replaced; rows of a null
    group are numbered as a group of their own.  The order inside a group is
    arbitrary but fixed once stored.
    """
    part, order, start = (fresh_name(df, c) for c in ("_part", "_order", "_start"))
    rows = (
        stored(df.drop(name))
        .withColumn(part, F.spark_partition_id())
        .withColumn(order, F.monotonically_increasing_id())
    )
    key = fresh_name(df, "_group")
    rows = rows.withColumn(key, F.struct(F.col(group).alias("value")))
    starts = (
        rows.groupBy(key, part)
        .count()
        .withColumn(
            start,
            F.sum("count").over(Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(key, part, F.coalesce(start, F.lit(0)).alias(start))
    )
    position = F.row_number().over(Window.partitionBy(key, part).orderBy(order)) - 1
    return (
        rows.withColumn(name, position.cast("long"))
        .join(starts, [key, part])
        .withColumn(name, F.col(name) + F.col(start))
        .drop(key, part, order, start)
    )
