"""Spark session setup and execution helpers shared by the jobs."""

from __future__ import annotations

import atexit
import math
import posixpath
import shutil
import sys
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratewise.errors import ConfigurationError

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sales data is over ten times larger in a sort or hash table than on disk, so Spark's default partition size spills.
TASK_BYTES_KEY = "spark.cratewise.taskBytes"
DEFAULT_TASK_BYTES = "16m"
PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles many more plans than the default codegen cache holds, and most of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# One session entry per active ``releasing_shuffles`` block, used for reference counting.
_shuffle_cleanup_sessions: list[SparkSession] = []
# One session entry per active ``bounded_tasks`` block, and each session's original config values.
_bounded_task_sessions: list[SparkSession] = []
_original_confs: dict[SparkSession, dict[str, str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    app_name: str = "cratewise", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The jobs also run in any existing session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (overrides or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    If the setting is missing, a local session uses a temporary directory that is deleted on exit. On a cluster the
    setting is required, because node-local data would be lost if the node failed.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not posixpath.dirname(current_dir or "").endswith(
            posixpath.normpath(urlsplit(configured_dir).path)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="cratewise-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    with bounded_tasks(frame):
        return frame.checkpoint()


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``16m`` to a number of bytes."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)


def _estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the size of a DataFrame's input files. A directory with multiple input files is measured as a whole."""
    spark, uri_by_dir = frame.sparkSession, {}
    for file in frame.inputFiles():
        parent_dir = posixpath.dirname(file)
        uri_by_dir[parent_dir] = parent_dir if parent_dir in uri_by_dir else file
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    conf = spark._jsc.hadoopConfiguration()
    hadoop_paths = (path_cls(uri_cls(uri)) for uri in uri_by_dir.values())
    return sum(
        path.getFileSystem(conf).getContentSummary(path).getLength()
        for path in hadoop_paths
    )


@contextmanager
def bounded_tasks(frame: DataFrame) -> Iterator[None]:
    """Temporarily cap the partition size, so that the task count scales with the DataFrame's input size.

    Existing settings for smaller or more partitions take precedence. Blocks may overlap; the last one to exit
    restores the session config.
    """
    spark = frame.sparkSession
    conf = frame.sparkSession.conf
    task_bytes = _parse_byte_size(conf.get(TASK_BYTES_KEY, DEFAULT_TASK_BYTES))
    num_tasks = math.ceil(_estimate_input_bytes(frame) / task_bytes)
    if num_tasks <= 1:
        yield
        return
    with _conf_lock:
        _original_confs.setdefault(
            spark,
            {
                key: conf.get(key, None)
                for key in (*PARTITION_SIZE_KEYS, INITIAL_PARTITION_NUM_KEY)
            },
        )
        _bounded_task_sessions.append(spark)
        for key in PARTITION_SIZE_KEYS:
            conf.set(key, min(task_bytes, _parse_byte_size(conf.get(key))))
        if num_tasks > int(
            conf.get(INITIAL_PARTITION_NUM_KEY, None)
            or conf.get("spark.sql.shuffle.partitions")
        ):
            conf.set(INITIAL_PARTITION_NUM_KEY, num_tasks)
    try:
        yield
    finally:
        with _conf_lock:
            _bounded_task_sessions.remove(spark)
            if spark not in _bounded_task_sessions:
                for key, value in _original_confs.pop(spark).items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the session configures it explicitly.

    By default, shuffle files remain until garbage collection, so they accumulate on disk in multi-step jobs.
    Blocks may overlap; the last one to exit restores the session config.
    """
    with _conf_lock:
        manages_conf = (
            spark in _shuffle_cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_conf:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _shuffle_cleanup_sessions.append(spark)
    try:
        yield
    finally:
        if manages_conf:
            with _conf_lock:
                _shuffle_cleanup_sessions.remove(spark)
                if spark not in _shuffle_cleanup_sessions:
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def repartition_if_needed(frame: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a DataFrame across all cores if it would use at most half of them. Large inputs are not shuffled."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism, unique_key)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions run to completion before the first failure is raised.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that its size is known and reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
