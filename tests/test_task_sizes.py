"""Test that the task count scales with input size while partition sizes stay bounded."""

import pytest
from pyspark.sql import functions as F

from cratewise.runtime import (
    TASK_BYTES_KEY,
    INITIAL_PARTITION_NUM_KEY,
    PARTITION_SIZE_KEYS,
    bounded_tasks,
    materialize,
)
from cratewise.sources.lake import stored


@pytest.fixture
def numbers(spark, tmp_path):
    def make_parquet_df(count):
        path = str(tmp_path / f"{count} numbers")
        spark.range(count, numPartitions=2).select(
            F.xxhash64("id").alias("number")
        ).write.parquet(path)
        return spark.read.parquet(path)

    spark.conf.set(TASK_BYTES_KEY, "16k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    yield make_parquet_df
    spark.conf.unset(TASK_BYTES_KEY)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


@pytest.mark.parametrize("compute", [stored, materialize])
@pytest.mark.parametrize("count", [10_000, 100_000])
def test_rows_per_task_stay_bounded_as_input_grows(numbers, compute, count):
    partitioned_df = compute(
        numbers(count).distinct().withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [
        size for _, size in partitioned_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 3000


def test_bounded_tasks_keeps_smaller_partition_size_and_restores_conf_on_outermost_exit(
    spark, numbers, request
):
    def get_partition_settings():
        return [
            spark.conf.get(key, None)
            for key in (*PARTITION_SIZE_KEYS, INITIAL_PARTITION_NUM_KEY)
        ]

    spark.conf.set(PARTITION_SIZE_KEYS[0], "8KB")
    request.addfinalizer(lambda: spark.conf.unset(PARTITION_SIZE_KEYS[0]))
    with bounded_tasks(numbers(40_000)):
        with bounded_tasks(numbers(10_000)):
            pass
        assert get_partition_settings() == ["8192", "16384", "20"]
    assert get_partition_settings() == ["8KB", None, None]
