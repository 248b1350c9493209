"""Intermediate tables in the cluster's shared storage.

Results that are read more than once, or that feed the next iteration, are written to Parquet
under ``spark.checkpoint.dir``. This truncates their lineage, protects against executor loss,
and gives Spark accurate size statistics for planning the next step.
"""

import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wikisift.sources import filesystem

_application_folders: dict[str, str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wikisift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a unique path under this application's scratch directory in shared storage."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = filesystem.create_temp_folder(
            spark, get_shared_folder(spark), "wikisift"
        )
        _application_folders[app_id] = folder
    return f"{_application_folders[app_id]}/{name}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and read the result back."""
    filesystem.create_overwrite_writer(rows, path).parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(path)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a scratch table."""
    path = new_scratch_path(rows.sparkSession)
    table = store(rows, path)
    _scratch_tables[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            filesystem.remove_managed_folder(table.sparkSession, path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
