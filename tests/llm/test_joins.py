from pyspark.sql import functions as F

from cratewise.llm.joins import (
    BROADCAST_THRESHOLD_KEY,
    broadcast_if_small,
    salted_repartition,
    lookup_join,
)
from cratewise.runtime import create_literal_df
from tests.llm.corpus import configured, sort_rows, collect_sorted_rows


def create_skewed_df(spark):
    return spark.range(600, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_matches_all_hot_key_rows_across_multiple_tasks(
    spark, without_broadcasts
):
    lookup_df = create_literal_df(
        spark, [(0, "hot"), (1, "cold"), (None, "none")], "key long, name string"
    )
    joined_rows = (
        lookup_join(create_skewed_df(spark), lookup_df, ["key"], "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [
        (n, "hot" if n % 3 == 0 else "cold" if n == 1 else None) for n in range(600)
    ]
    assert sort_rows((row.id, row.name) for row in joined_rows) == sort_rows(expected)
    assert len({row.task for row in joined_rows if row.name == "hot"}) >= 4


def test_salted_repartition_splits_hot_keys_and_preserves_rows(
    spark, without_broadcasts
):
    salted_df = salted_repartition(create_skewed_df(spark), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(salted_df, "id") == sort_rows((n,) for n in range(600))
    assert len({row.task for row in salted_df.collect() if row.key == 0}) >= 4


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    def get_join_plan(array_length: int) -> str:
        lookup_df = spark.range(3).withColumn(
            "items", F.array_repeat(F.struct(F.lit("x" * 100)), array_length)
        )
        return (
            spark.range(9)
            .join(broadcast_if_small(lookup_df), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with configured(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "BroadcastHashJoin" in get_join_plan(2)
        assert "Broadcast" not in get_join_plan(200)
