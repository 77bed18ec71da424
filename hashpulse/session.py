"""Spark session setup and scratch storage in the cluster's shared directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs run the same plans every micro-batch: cache generated code, but limit execution history.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side fits this limit at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Approximate backlog bytes per core that a streaming job reads in one micro-batch.
BATCH_BYTES_PER_CORE = 1 << 30

_settings_lock = threading.RLock()

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames materialized within the innermost active ``tidy`` scope.
_scoped_materializations: ContextVar[list[DataFrame]] = ContextVar("own_steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("hashpulse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit for one micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode, where all
    executors share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hashpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/hashpulse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.partitionBy(list(partition_by)).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_materializations.get([]).append(materialized_df)
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the directories backing DataFrames from ``materialize``. Call only after their last read."""
    for df in dfs:
        spark = df.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(_materialized_paths.pop(df))
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up intermediate tables. Cleanup also runs on failure."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        scoped_dfs, result = [], None
        token = _scoped_materializations.set(scoped_dfs)
        try:
            result = job(*args, **kwargs)
            result = result if result in scoped_dfs else materialize(result)
        finally:
            _scoped_materializations.reset(token)
            discard(
                *(
                    df
                    for df in scoped_dfs
                    if df is not result and df in _materialized_paths
                )
            )
        _scoped_materializations.get([]).append(result)
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
