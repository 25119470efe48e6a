"""Where jobs keep their durable working state.

Checkpoints and stream state must live on storage every executor can reach,
which the cluster names in ``spark.checkpoint.dir``.  Jobs read that setting
from the session.  Only a local session without it gets a fresh folder of its
own, so that tests and single-machine runs work; on a cluster a missing
setting is an error rather than a silent machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

import areapulse


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="areapulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for the durable state of job ``name`` under the checkpoint folder.

    With ``run_id`` the folder is stable, so a restarted job finds its earlier
    progress; without it every call gets a new folder.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "areapulse", name, run_id or uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used where one table feeds several passes (a model fit, then scoring and
    metrics): the plan behind it runs once, its lineage is cut, and a lost
    executor re-reads the files instead of recomputing the plan.  Spark removes
    the files with the DataFrame if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder the driver imported it from.

    Only matters where the package is neither installed nor in the workers' working directory.
    """
    folder = os.path.dirname(os.path.dirname(areapulse.__file__))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, folder]))
