"""Test that operators return the same rows when shuffle outputs and cached blocks are repeatedly lost mid-run."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from cratewise.llm import queries
from tests.llm.corpus import sort_rows


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does for a lost executor."""
    jvm_context = spark.sparkContext._jsc.sc()
    spark_env = jvm_context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def simulate_executor_loss_after_each_step(spark, monkeypatch) -> None:
    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    actions = [
        (DataFrame, name) for name in ("checkpoint", "collect", "count", "toArrow")
    ]
    for cls, name in [*actions, (DataFrameWriter, "parquet")]:
        monkeypatch.setattr(cls, name, with_executor_loss(getattr(cls, name)))


def test_executor_loss_forces_recomputation_of_shuffles_and_caches(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        yield from batches

    source_df = (
        spark.range(10, numPartitions=1).mapInArrow(count_calls, "id long").cache()
    )
    shuffled_df = source_df.repartition(2, "id")
    assert shuffled_df.collect() == shuffled_df.collect() and call_count.value == 1
    simulate_executor_loss(spark)
    assert len(shuffled_df.collect()) == 10 and call_count.value == 2
    source_df.unpersist()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.toxicity_scores,
        queries.source_mix,
        queries.exact_copies,
        queries.near_copies,
        queries.quality_scores,
        queries.token_index,
        queries.packed_sequences,
        queries.main_texts,
        queries.repeated_passages,
    ],
)
def test_results_are_unchanged_after_losing_all_executors(
    spark, data_dir, monkeypatch, query
):
    dataset_dir = str(data_dir / "sf0.001")
    expected = sort_rows(map(tuple, query(spark, dataset_dir).collect()))
    simulate_executor_loss_after_each_step(spark, monkeypatch)
    result_df = query(spark, dataset_dir)
    initial_rows, recomputed_rows = (
        sort_rows(map(tuple, result_df.collect())) for _ in range(2)
    )
    assert expected and initial_rows == recomputed_rows == expected
