"""Reader for reports in the line layout, where a record may span multiple lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    split,
    split_part,
    struct,
    when,
)

from moodwire.files import escape_glob
from moodwire.functions.layout import format_date
from moodwire.operators.flags import MATCH, NO_MATCH
from moodwire.workspace import materialize, union_materialized

_RECORD_START_PATTERN = r"\A-?[0-9]+,\(\(\("
_NUMBER_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_RECORD_PATTERN = rf"(?s){_RECORD_START_PATTERN}(?:[^,\n]*, ){{3}}.*(?:,(?:{MATCH}|{NO_MATCH})){{2}},{_NUMBER_PATTERN}\z"
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
# Small pages let Parquet page skipping find the rare boundary fragments and malformed records without a full scan.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file`` and either its parsed ``fields`` or, if malformed, its raw text as ``misfit``.

    A record runs from a line that starts with an id up to the next such line. Any text before a file's first record
    counts as one malformed record. Even a single large file is read in parallel: each task merges and parses the lines
    within its Arrow batches, and only the fragments at batch boundaries are shuffled for reassembly.
    """
    lines_df = spark.read.text(escape_glob(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").rlike(_RECORD_START_PATTERN).alias("is_start"),
        col("value").alias("record"),
    )
    # Boundary fragments are not parsed yet, so both ``fields`` and ``misfit`` are null in their rows.
    fragments_df = _merge_continuation_lines(lines_df).withColumns(
        {
            "piece": expr("IF(at_edge, record, NULL)"),
            "record": expr("IF(at_edge, NULL, record)"),
        }
    )
    fragments_df = materialize(
        _parse_or_keep_malformed(fragments_df), "report-records", _SMALL_PAGE_OPTIONS
    )
    reassembled_df = (
        fragments_df.filter("at_edge")
        .withColumn(
            "number",
            count_if("is_start").over(
                Window.partitionBy("file").orderBy("block", "line")
            ),
        )
        .groupBy("file", "number")
        .agg(sort_array(collect_list(struct("block", "line", "piece"))).alias("pieces"))
        .select("file", array_join("pieces.piece", "\n").alias("record"))
    )
    reassembled_df = materialize(
        _parse_or_keep_malformed(reassembled_df), "report-edges"
    )
    return union_materialized(reassembled_df, fragments_df).filter(
        "fields IS NOT NULL OR misfit IS NOT NULL"
    )


def _parse_or_keep_malformed(records_df: DataFrame) -> DataFrame:
    return (
        parse_records(records_df)
        .withColumn("misfit", expr("IF(fields IS NULL, record, NULL)"))
        .drop("record")
    )


def _merge_continuation_lines(lines_df: DataFrame) -> DataFrame:
    """Append each line to the previous one unless it starts a record. Rows flagged ``at_edge`` may be incomplete."""

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            blocks = batch["block"].to_numpy()
            is_start = batch["is_start"].to_numpy(zero_copy_only=False)
            is_boundary = np.r_[
                True, (np.diff(file_ids) != 0) | (np.diff(blocks) != 0), True
            ]
            offsets = np.flatnonzero(is_boundary | np.r_[is_start, True])
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["record"]), "\n"
            )
            fragments = (
                batch.drop_columns("record")
                .take(offsets[:-1])
                .append_column("record", records)
            )
            yield fragments.append_column(
                "at_edge", pa.array(~is_start[offsets[:-1]] | is_boundary[offsets[1:]])
            )

    return lines_df.mapInArrow(
        merge_lines, f"{lines_df.schema.toDDL()}, at_edge boolean"
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each record into a typed ``fields`` struct, which is null if the record does not match the layout.

    The layout does not escape commas in the country or the hashtags. If that makes the split between the two
    ambiguous, both are null and ``unsplit`` holds their combined text.
    """

    def parse_nullable(value: Column) -> Column:
        return nullif(value, lit("null"))

    split_df = records_df.withColumn(
        "parts", when(col("record").rlike(_RECORD_PATTERN), split("record", ","))
    )
    extracted_df = split_df.withColumns(
        {
            "id": expr("try_cast(parts[0] AS bigint)"),
            "printed_date": expr("substring(parts[1], 4)"),
            "rest": expr(
                "substring(array_join(slice(parts, 5, size(parts) - 7), ','), 2)"
            ),
        }
    )
    country_and_hashtags = split("rest", ", ")
    is_unambiguous = size(country_and_hashtags) == 2
    fields = struct(
        "id",
        "date",
        expr("substring(parts[2], 2) AS text"),
        parse_nullable(expr("substring(parts[3], 2)")).alias("name"),
        when(is_unambiguous, parse_nullable(get(country_and_hashtags, 0))).alias(
            "country"
        ),
        when(is_unambiguous, parse_nullable(get(country_and_hashtags, 1))).alias(
            "hashtags"
        ),
        when(~is_unambiguous, col("rest")).alias("unsplit"),
        element_at("parts", -3).alias("topic_flag"),
        element_at("parts", -2).alias("keyword_flag"),
        element_at("parts", -1).cast("double").alias("score"),
    )
    is_valid = isnotnull("id") & (
        coalesce(format_date("date"), lit("null")) == col("printed_date")
    )
    parsed_df = extracted_df.withColumn("date", _parse_date(col("printed_date")))
    return parsed_df.select(*records_df.columns, when(is_valid, fields).alias("fields"))


def _parse_date(text: Column) -> Column:
    """The instant that ``Mon Mar 04 21:05:30 UTC 2024`` names; null for anything else."""
    month, day, time_of_day, year = (
        split_part(text, lit(" "), lit(position)) for position in (2, 3, 4, 6)
    )
    year = lpad(year, greatest(length(year), lit(4)), "0")
    date = concat_ws("-", year, array_position(lit(_MONTHS), month), day)
    return concat(date, lit("T"), time_of_day, lit("Z")).try_cast("timestamp")
