"""Where jobs write their stage tables.

Stage tables, quarantine tables and streaming checkpoints go under the shared folder that the
cluster names in ``spark.checkpoint.dir``. The setting is read from the session. Only a local
session without the setting gets a private temporary folder, so that tests and single-machine runs
work out of the box; on a cluster a machine-local folder would be lost with its executor, so the
setting is then required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="railmine-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def stage_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named stage under the shared folder, e.g. ``stage_path(spark, "ingest", "curated")``."""
    return "/".join([shared_root(spark), "railmine", *parts])


def new_stage_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a stage, so that runs over other data leave its table alone."""
    return stage_path(spark, name, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder so retries do not recompute its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
