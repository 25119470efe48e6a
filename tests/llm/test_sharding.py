from collections import Counter

import pytest
from pyspark.sql import functions as F

from areapulse.llm.sharding import rendezvous_shard, with_slots


def shards(spark, weights, n=20_000):
    rows = spark.range(n).select("id", rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    return {r["id"]: r["shard"] for r in rows}


def test_an_added_shard_only_takes(spark):
    before, after = shards(spark, [1.0] * 7), shards(spark, [1.0] * 8)
    moved = [after[k] for k in before if before[k] != after[k]]
    assert set(moved) == {7}
    assert 0.1 < len(moved) / len(before) < 0.15


def test_shares_follow_the_weights(spark):
    counts = Counter(shards(spark, [1.0, 2.0, 5.0]).values())
    for shard, share in enumerate([1 / 8, 2 / 8, 5 / 8]):
        assert counts[shard] / 20_000 == pytest.approx(share, abs=0.015)


def test_weights_must_be_positive():
    for weights in ([], [1.0, 0.0]):
        with pytest.raises(ValueError):
            rendezvous_shard(F.lit(1), weights)


def test_slots_have_no_gaps_with_a_hot_and_a_null_group(spark):
    rows = spark.range(3_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 > 0, (F.col("id") % 5).cast("string")).alias("group"),
        F.lit("old").alias("slot"), F.lit(1).alias("_part"),
    ).repartition(6)
    numbered = with_slots(rows, "group")
    assert sorted(numbered.columns) == ["_part", "group", "id", "slot"]
    found = {}
    for row in numbered.collect():
        found.setdefault(row["group"], []).append(row["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    assert sum(map(len, found.values())) == 3_000 and None in found


def test_odd_and_empty_tables(odd_docs, no_docs):
    placed = with_slots(odd_docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * 3)), "shard")
    assert placed.count() == odd_docs.count()
    assert with_slots(no_docs, "shard").count() == 0
