"""Landing directory that holds incoming source data as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.runtime import repartition_if_needed

ROW_ORDER_COLUMNS = ("row_id",)


class Inbox:
    """Input tables for the jobs. Each is a file or directory at ``<root>/<name>.parquet`` and is read on demand.

    Schemas are inferred from the files rather than declared, so a missing column is detected instead of read as null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.root}/{name}.parquet"

    def add(self, name: str, df: DataFrame) -> None:
        """Write a new input table. This fails if the table already exists, since inputs are never overwritten."""
        df.write.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return self.spark.read.parquet(self.path(name))

    def sales(self) -> DataFrame:
        """Read the raw sales records: ``row_id``, the nine string columns and ``received_at``."""
        return repartition_if_needed(self.table("sales_raw"), *ROW_ORDER_COLUMNS)

    def delivery(self) -> DataFrame:
        """Read the incremental batch of complete months, which has the same schema as the raw sales."""
        return repartition_if_needed(self.table("sales_update"), *ROW_ORDER_COLUMNS)

    def sales_replies(self) -> DataFrame:
        """Read the saved API responses that contain sales data."""
        return repartition_if_needed(self.table("sales_replies"), "reply_id")

    def metadata_replies(self) -> DataFrame:
        """Read the saved API responses that contain the source's column metadata."""
        return self.table("metadata_replies")

    def csv_files(self) -> DataFrame:
        """Read the incoming CSV files, with one file's contents per row."""
        return repartition_if_needed(self.table("csv_batches"), "file_id")
