"""Turns a table of documents into packed training sequences, in five stages.

Each stage works on what the one before has kept.  ``run`` writes every stage's
result before the next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.llm import jobs
from areapulse.llm.common import documents, fresh_name, held_out, whole_rows
from areapulse.llm.decontamination import drop_contaminated
from areapulse.llm.language import UNKNOWN, identify_languages, learn_languages
from areapulse.llm.quality_classifier import learn_quality, score_quality
from areapulse.llm.simhash import near_duplicate_groups
from areapulse.session import state_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that have a language; only texts that are null or without letters go.

    Very short texts and those in two languages stay, though their score is low.
    """
    prototypes = learn_languages(docs, ~held_out(F.col("doc_id")))
    found = identify_languages(whole_rows(docs), prototypes, key="row")
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = jobs.quality_labels(spark, data_dir).where(~held_out(F.col("doc_id")))
    found = score_quality(whole_rows(docs), learn_quality(docs, labels, "quality"), key="row")
    return found.where(F.col("score") >= jobs.GOOD_QUALITY).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document, that with the smallest id; those without an id come last.

    Documents are told apart by id and text, so groups may hold several that share an id or have none.
    """
    name = fresh_name(docs, "_document")
    # a struct orders by its fields, and two structs are equal if both lack the id
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"))
    named = docs.withColumn(name, document)
    groups = near_duplicate_groups(named, jobs.DUPLICATE_SHINGLE, jobs.DUPLICATE_BITS, key=name)
    kept = groups.where(F.col(name) == F.col("component")).select(name).distinct()
    # copies of a document meet where the join brings them, so texts are shuffled once
    return named.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, jobs.benchmark_items(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return jobs.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; every result is a table in the session's checkpoint folder."""
    folder, docs = state_dir(spark, "corpus"), documents(spark, data_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
