"""A data lake of named Parquet tables, CSV exports and JSON documents on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.errors import IncompleteOutputError
from cratewise.runtime import (
    bounded_tasks,
    run_concurrently,
    create_literal_df,
    releasing_shuffles,
    union_all,
)
from cratewise.sources import files
from cratewise.sources.csv_files import read_csv, write_csv
from cratewise.sources.releases import SLOT_COLUMN, Release, get_slot_dir

# JSON document key listing the companion directories that must contain data for the output to be complete.
FOLDERS = "folders"

# Zstandard compresses hex keys to half the size that Snappy does. A reader decompresses up to one row group at a
# time, so small row groups keep tables with long text values from exhausting its memory.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


@dataclass(frozen=True)
class Table:
    """Definition of a table named ``layer.table``. The schema is declared unless the columns depend on the data.

    ``hidden`` declares partition columns that are stored but not exposed to readers. Tables with the same ``release``
    can be overwritten atomically and stay readable during the write; they have at most one partition column.

    ``layout`` repartitions and sorts rows before writing. By default, rows are rebalanced by the partition columns.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    hidden: str | None = None
    release: str | None = None
    layout: Callable[[DataFrame], DataFrame] | None = None

    @property
    def stored_schema(self) -> str:
        return ", ".join(filter(None, (self.schema, self.hidden)))


class Lake:
    """Storage for all job outputs under one root. The output ``layer.name`` is stored at ``<root>/layer/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the cluster's shared directory. It lasts until the application ends."""
        return cls(spark, files.create_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of a layer or an output."""
        return f"{self.root}/{name.replace('.', '/', 1)}"

    def document_path(self, name: str) -> str:
        """Return the path of an output stored as a single JSON file."""
        return f"{self.path(name)}.json"

    def create_layers(self, layers: Iterable[str]) -> None:
        """Create the layer directories if they do not exist."""
        for layer in layers:
            files.make_dirs(self.spark, self.path(layer))

    def release_of(self, table: Table) -> Release:
        """Return the current release of a table that belongs to one."""
        return Release.latest(self.spark, self._release_path(table))

    def is_complete(self, output: Table | str) -> bool:
        """Return whether an output was fully written. Spark writes the success marker after all data files."""
        if isinstance(output, Table) and output.release:
            live_dirs = self.release_of(output).live.get(output.name)
            return live_dirs is not None and self._holds_data(output.name, live_dirs)
        name = get_output_name(output)
        if files.exists(self.spark, f"{self.path(name)}/{files.SUCCESS_MARKER}"):
            return True
        document = self.read_document(name)
        required_dirs = document.get(FOLDERS, ()) if isinstance(document, dict) else ()
        return document is not None and self._holds_data(name, required_dirs)

    def require(self, output: Table | str) -> None:
        """Raise if an output is missing or incomplete, so that a partial write is not mistaken for a full dataset."""
        if not self.is_complete(output):
            raise IncompleteOutputError(
                f"{get_output_name(output)} is missing or incomplete under {self.root}"
            )

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read a table, optionally filtered by a predicate that may reference hidden columns."""
        self.require(table)
        path = self.path(table.name)
        if table.schema is None:
            df = self.spark.read.parquet(path)
        elif table.release is None:
            df = self.spark.read.schema(table.stored_schema).parquet(path)
        elif live_paths := [
            f"{path}/{slot_dir}" for slot_dir in self.release_of(table).live[table.name]
        ]:
            df = (
                self.spark.read.schema(table.stored_schema)
                .option("basePath", path)
                .parquet(*live_paths)
            )
        else:
            df = self._empty(table)
        filtered_df = df if where is None else df.filter(where)
        return (
            filtered_df.select(*StructType.fromDDL(table.schema).names)
            if table.schema
            else filtered_df
        )

    def write(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table."""
        if table.release:
            self.write_together({table: rows})
        else:
            _write_parquet(table, rows, self.path(table.name))

    def write_all(self, outputs: Mapping[Table, Callable[[], DataFrame]]) -> None:
        """Build and overwrite independent tables concurrently."""
        run_concurrently(
            self.spark,
            (
                lambda table=table: self.write(table, outputs[table]())
                for table in outputs
            ),
        )

    def write_together(
        self,
        outputs: Mapping[Table, DataFrame],
        partitions: Sequence[Any] | None = None,
        **notes: Any,
    ) -> None:
        """Atomically overwrite tables of one release. The new data may be derived from their current contents.

        If ``partitions`` is given, partitioned tables have only the partitions with those values overwritten, and each
        of them must receive rows. ``notes`` is metadata that is committed atomically with the data.
        """
        (release_path,) = {self._release_path(table) for table in outputs}
        current_release = Release.latest(self.spark, release_path)

        def stage_table(table: Table) -> list[str]:
            staged_dirs = self.write_spare(
                table, outputs[table], current_release, partitions
            )
            return (
                staged_dirs
                if partitions is None
                else staged_dirs + current_release.beside(table.name, staged_dirs)
            )

        dirs_per_table = run_concurrently(
            self.spark, (partial(stage_table, table) for table in outputs)
        )
        Release.publish(
            self.spark,
            release_path,
            {table.name: dirs for table, dirs in zip(outputs, dirs_per_table)},
            notes,
        )

    def write_spare(
        self,
        table: Table,
        rows: DataFrame,
        current_release: Release,
        partitions: Sequence[Any] | None,
    ) -> list[str]:
        """Write a table, or the given partitions, to inactive slots and return the slot directories."""
        if not table.partition_by:
            slot_dir = get_slot_dir(current_release.spare_slot(table.name))
            _write_parquet(table, rows, f"{self.path(table.name)}/{slot_dir}")
            return [slot_dir]
        (partition_col,) = table.partition_by
        if partitions is None:
            partitions = [
                value for (value,) in rows.select(partition_col).distinct().collect()
            ]
        slots = {
            value: current_release.spare_slot(table.name, {partition_col: value})
            for value in partitions
        }
        in_slot_one = (
            F.col(partition_col)
            .cast("string")
            .isin([str(value) for value, slot in slots.items() if slot])
        )
        slotted_df = rows.withColumn(SLOT_COLUMN, in_slot_one.cast("int"))
        _write_parquet(
            replace(table, partition_by=(partition_col, SLOT_COLUMN)),
            slotted_df,
            self.path(table.name),
            overwriting="dynamic",
        )
        return [
            get_slot_dir(slot, {partition_col: value}) for value, slot in slots.items()
        ]

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps do not recompute it."""
        self.write(table, rows)
        return self.read(table)

    def create_if_absent(self, *tables: Table) -> None:
        """Initialize missing tables for incremental loads. An incomplete table with no rows is recreated."""

        def is_absent(table: Table) -> bool:
            if self.is_complete(table):
                return False
            path = self.path(table.name)
            return (
                not files.exists(self.spark, path)
                or self.spark.read.schema(table.schema).parquet(path).isEmpty()
            )

        self.write_all(
            {table: partial(self._empty, table) for table in filter(is_absent, tables)}
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table that is not part of a release."""
        _write_parquet(table, rows, self.path(table.name), mode="append")

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. The table must not be part of a release."""
        _write_parquet(table, rows, self.path(table.name), overwriting="dynamic")

    def export(self, name: str, rows: DataFrame, compressed: bool = False) -> None:
        """Overwrite a CSV export, writing ``.csv.gz`` files if ``compressed`` is set."""
        write_csv(rows, self.path(name), compressed)

    def export_json(self, name: str, rows: DataFrame) -> None:
        """Overwrite a JSON Lines export."""
        rows.write.options(**files.SUCCESS_MARKER_OPTIONS).json(
            self.path(name), mode="overwrite"
        )

    def read_export(self, name: str, schema: str) -> DataFrame:
        """Read a CSV export with the given schema."""
        self.require(name)
        return read_csv(self.spark, self.path(name), schema)

    def write_document(self, name: str, content: dict[str, Any]) -> None:
        """Overwrite a small JSON document."""
        files.write_text(
            self.spark, self.document_path(name), json.dumps(content, indent=2)
        )

    def read_document(self, name: str) -> dict[str, Any] | None:
        """Read a small JSON document, or return None if it is missing or incomplete."""
        return files.read_json(self.spark, self.document_path(name))

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table, using Parquet footers. Missing tables count as 0."""
        tables = list(tables)
        zero_counts_df = create_literal_df(
            self.spark,
            [(table.name, 0) for table in tables],
            "table_name string, rows bigint",
        )
        row_marker_dfs = (
            self.read(table).select(
                F.lit(table.name).alias("table_name"), F.lit(1).alias("rows")
            )
            for table in filter(self.is_complete, tables)
        )
        return (
            union_all([zero_counts_df, *row_marker_dfs])
            .groupBy("table_name")
            .agg(F.sum("rows").alias("row_count"))
        )

    def register(self, tables: Iterable[Table], prefix: str = "") -> None:
        """Register non-empty tables as SQL views, with one catalog database per layer. No data is copied.

        The views query the lake's files, so they reflect later writes and releases. Register a table again only if
        its columns have changed. Lakes that share a catalog each need their own ``prefix``.
        """
        for table in tables:
            view_name = prefix + table.name
            table_path = self._sql_path(self.path(table.name))
            columns = ", ".join(f"`{column}`" for column in self.read(table).columns)
            query = f"SELECT {columns} FROM parquet.{table_path}"
            if table.release:
                slot_dir_expr = " || '/' || ".join(
                    f"'{column}=' || {column}"
                    for column in (*table.partition_by, SLOT_COLUMN)
                )
                release_path = self._sql_path(self._release_path(table))
                live_dirs_query = f"SELECT max_by(live.`{table.name}`, number) FROM json.{release_path}"
                query += f" WHERE array_contains(({live_dirs_query}), {slot_dir_expr})"
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:layer)",
                {"layer": view_name.split(".")[0]},
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _release_path(self, table: Table) -> str:
        return self.path(f"release.{table.release}")

    def _holds_data(self, name: str, subdirs: Iterable[str]) -> bool:
        return all(
            files.has_data(self.spark, f"{self.path(name)}/{subdir}")
            for subdir in subdirs
        )

    def _empty(self, table: Table) -> DataFrame:
        return create_literal_df(self.spark, [], table.stored_schema)

    def _sql_path(self, path: str) -> str:
        return f"`{files.to_absolute_path(self.spark, path).replace('`', '``')}`"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize line-level rows for reuse across passes. Unlike a checkpoint, Parquet is compressed and columnar."""
    return Lake.scratch(rows.sparkSession).store(
        Table("stage.rows", rows.schema.toDDL()), rows
    )


def as_they_come(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Tables written one partition at a time use this layout to skip rebalancing."""
    return rows


def get_output_name(output: Table | str) -> str:
    """Return the name of a table or other output."""
    return output.name if isinstance(output, Table) else output


def _write_parquet(
    table: Table,
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    overwriting: str = "static",
) -> None:
    if table.layout:
        rows = table.layout(rows)
    elif table.partition_by:
        # Without rebalancing, every task writes a small file to every partition. Spark still splits large partitions.
        rows = rows.hint("rebalance", *table.partition_by)
    options = (
        files.SUCCESS_MARKER_OPTIONS
        | _PARQUET_OPTIONS
        | {"partitionOverwriteMode": overwriting}
    )
    with releasing_shuffles(rows.sparkSession), bounded_tasks(rows):
        rows.write.options(**options).partitionBy(*table.partition_by).parquet(
            path, mode
        )
