"""One-off exports. Each writer fails if its output directory already exists."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from moodwire.files import Location, escape_glob
from moodwire.sources.schemas import Columns, to_ddl

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if Location(spark, path).exists():
            raise FileExistsError(f"Output exists already: {path}")


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as LF-terminated UTF-8 lines, one file per partition."""
    lines.write.text(path, lineSep="\n")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly."""
    # By default Spark also reads "" as null. With a sentinel that matches no field, only unquoted empty fields are null.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(to_ddl(columns)).csv(escape_glob(path))


def partitioned_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    """Return a writer that rebalances so small partitions get one file and skewed ones are split across tasks."""
    return (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, then read it back and return it."""
    partitioned_writer(df, partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )
