"""Import historical reports into a typed table so that they remain usable without the source tweets."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moodwire.sinks.exports import require_paths_absent, write_parquet
from moodwire.sources.report_files import read_records


class ImportResult(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def import_report(
    spark: SparkSession, report_path: str, output: str, quarantine: str
) -> ImportResult:
    """Parse a report file or directory, write its records to ``output`` and return the written data.

    Malformed records, and lines before a file's first record, are written to ``quarantine`` with their source file.
    """
    require_paths_absent(spark, output, quarantine)
    records = read_records(spark, report_path)
    return ImportResult(
        write_parquet(records.filter("fields IS NOT NULL").select("fields.*"), output),
        write_parquet(
            records.filter("misfit IS NOT NULL").selectExpr("file", "misfit AS record"),
            quarantine,
        ),
    )
