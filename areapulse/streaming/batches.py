"""Streams that keep what they have read: every micro-batch in a folder of its own.

Spark repeats a failed micro-batch with the same number, and the repeat replaces
its folder, so a restart neither loses nor repeats rows.  Jobs work out their
tables from all folders together.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def table_pattern(path: str) -> str:
    """A pattern that only ``path`` matches; a stream takes it for a table that is one file as well as for a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_to_folders(
    stream: DataFrame, work_dir: str, shorten: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> DataFrame:
    """Run a stream over all data available now, and return the rows of all its micro-batches, also of earlier runs.

    ``shorten`` takes what isn't needed out of a micro-batch before it is written.
    """
    out = os.path.join(work_dir, "rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        shorten(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    nothing = shorten(stream.sparkSession.createDataFrame([], stream.schema))
    try:
        return stream.sparkSession.read.schema(nothing.schema).parquet(out).select(*nothing.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
