"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from areapulse.session import ensure_checkpoint_dir, share_package
from areapulse.sources import table_path

TOKENIZER_DIR = "TOKENIZER_DIR"


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    A lost executor then costs a re-read instead of a recomputation, and row
    order and partition numbers stay as they are.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow`` with a function of this package."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def whole_rows(df: DataFrame) -> DataFrame:
    """``df`` with all its columns inside one, ``row``, which operators can take for the key."""
    return df.select(F.struct("*").alias("row"))


def with_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key and the text of every document; the key alone if the text is one of its fields."""
    return docs.select(key, text) if text in docs.columns else docs.select(key)


def texts_of(batch: pa.RecordBatch, text: str) -> pa.Array:
    """The texts of a batch of what ``with_text`` gives."""
    return batch.column(1) if batch.num_columns > 1 else pc.struct_field(batch.column(0), text)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def text_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes; null text counts as empty."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def held_out(key: Column) -> Column:
    """True for the quarter of keys that training never sees: CRC-32 of the key's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)
