"""A Parquet file streaming source for raw sales records, with helpers for running queries on it."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import StreamingQuery

from cratewise.runtime import repartition_if_needed
from cratewise.sources import files
from cratewise.sources.lake import Lake, Table
from cratewise.tables import SOURCE_FIELDS_SCHEMA

FEED_SCHEMA = f"row_id bigint, {SOURCE_FIELDS_SCHEMA}, received_at timestamp_ntz"

# Duplicate and late records can arrive after any delay, so queries have no watermark and must keep state off-heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}

# By default, Spark ignores files over a week older than the newest one, which could drop late-arriving copies.
_UNLIMITED_AGE = "36500d"

# Headroom for skew, so that a task with more rows than average does not overflow into an extra micro-batch.
_TASK_SKEW_FACTOR = 1.2

# Each task aggregates its split of a micro-batch in memory, where a row takes about 30 times its size on disk.
SPLIT_BYTES = 8 * 2**20
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ROWS_PER_STATE_PARTITION = 1_500_000

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source directory and its micro-batch settings.

    With a trigger ``interval`` such as "5 minutes", a query keeps running. Without one, it processes the available
    data and stops until it is restarted. In both cases it resumes from its checkpoint in the lake.

    Spark fixes the number of state partitions when a query first starts, defaulting to the session's shuffle
    partitions. Size ``state_partitions`` for the state that the query will accumulate, not for its first batch.
    Each task reads ``split_bytes`` of a batch, or one row group if that is larger.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    file_pattern: str = "*.parquet"
    split_bytes: int = SPLIT_BYTES

    def lines(self) -> DataFrame:
        """Return a streaming DataFrame of raw sales records.

        Spark splits each batch using the current config of the session that opened the stream, not the config that the
        query started with. The stream is therefore opened in a dedicated session to keep the split size fixed.
        """
        reader = _clone_session(
            self.spark, {MAX_PARTITION_BYTES_KEY: str(self.split_bytes)}
        ).readStream.schema(FEED_SCHEMA)
        reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_AGE
        )
        stream_df = reader.parquet(
            self.folder, recursiveFileLookup=True, pathGlobFilter=self.file_pattern
        )
        return _rebind_to_session(self.spark, stream_df)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        lake: Lake,
        on_batch: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a streaming query. Spark replays the last batch after a failure, so ``on_batch`` must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(on_batch)
        )
        conf = self.spark.conf
        with _query_start_lock:
            overrides = {
                key: conf.get(key, None) or value
                for key, value in ROCKSDB_STATE_CONF.items()
            }
            overrides[MAX_PARTITION_BYTES_KEY] = str(self.split_bytes)
            if self.state_partitions:
                overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
            with _override_session_conf(conf, overrides):
                return writer.start(checkpointLocation=lake.path(f"checkpoint.{name}"))


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the same config as ``spark``, then apply the overrides."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        with suppress(
            AnalysisException
        ):  # Application-wide configs cannot be changed per session
            session.conf.set(key, value)
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to ``spark``, so that its queries appear in ``spark.streams``."""
    view_name = f"feed_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _override_session_conf(
    conf: RuntimeConfig, wanted: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it on startup, so it can be restored right afterwards."""
    previous = {key: conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def append_batch(lake: Lake, table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch exactly once by writing it to its own partition, which a replay overwrites."""
    lake.replace_partitions(
        table, batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    )


def replay(sales_df: DataFrame, num_batches: int = 3) -> Iterator[Feed]:
    """Replay stored sales records through a new feed, for backfills and for testing streaming jobs.

    Each task splits its rows into several files. The feed is yielded twice, initially exposing only each task's first
    file, so running a query on both exercises a stop and a restart. The number of state partitions scales with the
    row count, so each task's share of a batch stays bounded.
    """
    spark = sales_df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, sales_df.rdd.getNumPartitions()
    )
    row_count = sales_df.count()
    rows_per_file = math.ceil(_TASK_SKEW_FACTOR * row_count / (num_tasks * num_batches))
    state_partitions = max(num_tasks, math.ceil(row_count / ROWS_PER_STATE_PARTITION))
    feed = Feed(
        spark,
        f"{files.create_scratch_dir(spark)}/feed",
        files_per_batch=num_tasks,
        state_partitions=state_partitions,
    )
    write_options = {
        "maxRecordsPerFile": rows_per_file,
        "parquet.block.size": feed.split_bytes // 2,
    }
    repartition_if_needed(sales_df, "row_id").write.options(**write_options).parquet(
        feed.folder, compression="zstd"
    )
    yield replace(feed, file_pattern="*-c000.*")
    yield feed
