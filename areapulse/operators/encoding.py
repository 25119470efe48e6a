"""Cleaning and encoding of incidents for the category and arrest classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapulse.functions import blank, trimmed_double
from areapulse.session import materialize

# Columns whose blank value drops an incident from the encoded table.
ENCODE_REQUIRED = ["arrest", "domestic", "beat", "district", "ward", "community", "fbi_code"]
# Class codes of an old export that slid one field; they drop an incident wherever they appear.
ENCODE_DENYLIST = {
    "iucr": ["08A", "08B"],
    "beat": ["08A", "08B"],
    "district": ["08A", "08B"],
    "ward": ["08A", "08B"],
    "community": ["08A", "08B"],
    "fbi_code": ["08A", "08B"],
}
# Extra rules of the classifier's training rows.
CLASSIFY_REQUIRED = ["district", "ward", "community"]
CLASSIFY_DENYLIST = {
    "beat": ["04A", "04B"],
    "district": ["04A", "04B"],
    "ward": ["04A", "04B"],
    "community": ["04A", "04B"],
    "fbi_code": ["04A", "04B", "01A", "01B"],
}
# Feature columns of the classifiers, in vector order.
CATEGORY_FEATURES = ["arrest", "domestic", "beat", "district", "ward", "community", "fbi_code"]
CODE_COLUMNS = ["beat", "district", "ward", "community", "fbi_code"]


#: Up to this many categories the dictionary is sent to every executor.
BROADCAST_CATEGORIES = 10_000


def category_dictionary(df: DataFrame, col: str = "primary_type") -> DataFrame:
    """(category, label): distinct values numbered 1, 2, ... in code-point order.

    Values are taken exactly as stored, so 'Theft' and 'THEFT ' get their own
    numbers.  The distinct set is small (one row per category), so numbering it
    with an unpartitioned window touches only that small result.
    """
    distinct = df.select(F.col(col).alias("category")).where(F.col("category").isNotNull()).distinct()
    return distinct.withColumn("label", F.row_number().over(Window.orderBy("category")).cast("int"))


def keep_filled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is blank (null, empty or only spaces)."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & ~blank(c)
    return df.where(cond)


def drop_codes(df: DataFrame, denylist: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop rows whose column exactly equals one of its listed codes."""
    cond: Column = F.lit(True)
    for c, codes in denylist.items():
        cond = cond & ~F.coalesce(F.col(c).isin(list(codes)), F.lit(False))
    return df.where(cond)


def false_is_zero(c: str) -> Column:
    """0 when the text is exactly 'false', else 1 ('False' gives 1)."""
    return F.when(F.col(c) == "false", 0).otherwise(1).cast("int")


def encode(current: DataFrame) -> DataFrame:
    """Encoded incidents: (incident_id, category, arrest, domestic, codes..., label).

    The dictionary is built from all current rows before any filtering; the
    join to it is on exact category text and keeps every row.  Both need the
    current versions, so these are stored once, with the columns in use.  A few
    categories hold most incidents; the dictionary is therefore counted and
    broadcast, and only one of more than ``BROADCAST_CATEGORIES`` is joined by a
    shuffle.
    """
    current = materialize(current.select("incident_id", "primary_type", "iucr", *CATEGORY_FEATURES))
    dictionary = materialize(category_dictionary(current))
    if dictionary.count() <= BROADCAST_CATEGORIES:
        dictionary = F.broadcast(dictionary)
    kept = drop_codes(keep_filled(current, ENCODE_REQUIRED), ENCODE_DENYLIST)
    rows = kept.select(
        "incident_id",
        F.col("primary_type").alias("category"),
        false_is_zero("arrest").alias("arrest"),
        false_is_zero("domestic").alias("domestic"),
        *CODE_COLUMNS,
    )
    return rows.join(dictionary, "category", "left").select(
        "incident_id", "category", "arrest", "domestic", *CODE_COLUMNS, "label"
    )


def classifier_rows(encoded: DataFrame) -> DataFrame:
    """Encoded rows fit for the classifiers, with the five codes read as numbers.

    Rows with a blank district, ward or community, a listed class code, or a
    code that does not read as a number drop out.
    """
    kept = drop_codes(keep_filled(encoded, CLASSIFY_REQUIRED), CLASSIFY_DENYLIST)
    typed = kept.select(
        "incident_id", "label", "arrest", "domestic",
        *[trimmed_double(c).alias(c) for c in CODE_COLUMNS],
    )
    cond: Column = F.lit(True)
    for c in CODE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)
