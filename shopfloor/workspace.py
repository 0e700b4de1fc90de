"""Store intermediate results in the cluster's shared folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from shopfloor.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/shopfloor/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write data materialized inside the block to a temporary folder that is deleted on success.

    Intended for recurring jobs that write their results elsewhere, such as the micro-batches of a stream.
    """
    with Folder(
        spark, f"{get_shared_folder(spark)}/shopfloor/scratch"
    ).staging() as staging_folder:
        token = _scratch_folder.set(staging_folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    This truncates the lineage and gives Spark accurate size statistics, so that downstream joins broadcast
    the result only if it really is small.
    """
    scratch_dir = _scratch_folder.get()
    path = (
        f"{scratch_dir}/step-{uuid.uuid4().hex}"
        if scratch_dir
        else new_temp_path(rows.sparkSession, "step")
    )
    # These files are read only a few times, so dictionary encoding is not worth the cost.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and order but does not measure size."""
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
