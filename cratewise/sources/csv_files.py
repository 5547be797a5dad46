"""Read and write CSV directories with lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.sources.files import SUCCESS_MARKER_OPTIONS

# Use RFC 4180 quoting and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark reads both quoted and unquoted empty values as null unless ``nullValue`` is overridden. This sentinel uses
# Unicode noncharacters, which do not occur in interchanged text; it is never written.
_SENTINEL_TEXT = "\uffff\ufffe"

# Values may contain line breaks, so files are not splittable; this limit keeps each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite a CSV directory. If the DataFrame is sorted, file name order preserves its sort order."""
    writer = df.write.options(
        **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    if compressed:
        writer.options(**_GZIP_OPTIONS)
    writer.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output with an explicit schema, failing on any header or value that does not match it."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_SENTINEL_TEXT, enforceSchema=False
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")
