"""Join helpers that avoid shuffling text where possible and tolerate heavy skew, such as a third of rows on one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cratewise.llm.words import doc_id
from cratewise.runtime import materialize
from cratewise.sources.files import create_scratch_dir

BROADCAST_THRESHOLD_KEY = "spark.cratewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
ROWS_PER_LANE = 128
# Any key outside the N most frequent accounts for less than 1/N of the rows.
MAX_HOT_KEYS = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def staged(df: DataFrame) -> DataFrame:
    """Stage a wide DataFrame as Parquet in shared scratch space. Unlike a checkpoint, it is compressed and columnar."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def row_key(*extra_cols: Column) -> Column:
    """Build a join key from the id and a content hash, so documents with null or duplicate ids can still be matched."""
    return F.struct(
        doc_id(), F.xxhash64(F.col("text").cast("string"), *extra_cols).alias("content")
    ).alias("row_key")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, BinaryType | StringType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.select(F.sum(_estimate_bytes(F.struct(*df.columns), df.schema))).first()[0]
        or 0
    ) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its estimated size is within the threshold."""
    materialized_df = materialize(table)
    return (
        F.broadcast(materialized_df)
        if _fits_broadcast(materialized_df)
        else materialized_df
    )


def _find_hot_keys(key_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hashes of the keys with the highest row ``count``, each with its number of salt buckets (``_lanes``)."""
    top_keys_df = (
        key_counts_df.filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_LANE),
        F.lit(get_shuffle_partitions(key_counts_df)),
    ).cast("int")
    return F.broadcast(
        materialize(
            top_keys_df.groupBy(F.xxhash64(*keys).alias("_hot")).agg(
                F.max(num_salts).alias("_lanes")
            )
        )
    )


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot: DataFrame, salt: Column
) -> DataFrame:
    joined_df = (
        df.withColumn("_hot", F.xxhash64(*keys))
        .join(hot, "_hot", "left")
        .fillna({"_lanes": 1})
    )
    return joined_df.select(*df.columns, salt.alias("_lane"))


def _row_salt() -> Column:
    """Derive a salt from the partition id. It can separate identical rows and, unlike a random salt, is retry-safe."""
    # Make the salt non-nullable so Spark adds no null filter and two consumers of a join can reuse one shuffle.
    return F.coalesce(F.spark_partition_id() % F.col("_lanes"), F.lit(0))


def salted_repartition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, spreading each hot key across several partitions. ``df`` is scanned twice."""
    hot_keys_df = _find_hot_keys(df.groupBy(*keys).count(), keys)
    return (
        _with_salt(df, keys, hot_keys_df, _row_salt())
        .repartition(*keys, "_lane")
        .drop("_lane")
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts_df: DataFrame,
) -> DataFrame:
    """Perform an inner or left shuffle join, spreading the rows of each hot key across salt buckets.

    The matching ``table`` row is replicated to every bucket. ``key_counts_df`` holds the row ``count`` for each key.
    """
    hot_keys_df = _find_hot_keys(key_counts_df, keys)
    replicated_df = _with_salt(
        table, keys, hot_keys_df, F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    return (
        _with_salt(df, keys, hot_keys_df, _row_salt())
        .join(replicated_df, [*keys, "_lane"], how)
        .drop("_lane")
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    load: str | None = None,
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``df`` to a lookup ``table`` with one row per key.

    Small tables are broadcast; larger ones use ``salted_join``. ``load`` names a column of ``table`` holding each key's
    row count in ``df``. If it is omitted, the counts are computed here at the cost of an extra scan of ``df``.
    """
    table = materialize(table)
    if _fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    key_counts_df = (
        table.select(*keys, F.col(load).alias("count"))
        if load
        else df.groupBy(*keys).count()
    )
    return salted_join(df, table, keys, how, key_counts_df)


def filter_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is flagged ``kept`` in ``decisions_df``, preserving all columns.

    ``decisions_df`` has one row per row of ``documents``. The result is deduplicated by row key. Only dropped and
    duplicate keys are joined, since they are far fewer than the documents that pass through unchanged.
    """
    key_stats_df = decisions_df.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    exceptions_df = materialize(
        key_stats_df.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_df = documents.select(row_key(), F.struct("*").alias("document"))
    unique_df = keyed_df.join(
        broadcast_if_small(exceptions_df.select("row_key")), "row_key", "left_anti"
    )
    duplicate_keys_df = exceptions_df.filter("kept").select("row_key")
    if duplicate_keys_df.isEmpty():
        return unique_df.select("document.*")
    duplicates_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "row_key", "left_semi"
    )
    deduped_df = duplicates_df.groupBy("row_key").agg(
        F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document")
    )
    return unique_df.unionByName(deduped_df).select("document.*")
