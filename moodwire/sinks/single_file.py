"""Write a single text file in parallel."""

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from moodwire.errors import reconcile
from moodwire.files import Location
from moodwire.sinks.exports import require_paths_absent, write_text

# A multiple of every page size, so that two machines never write to the same page of a network drive.
BLOCK_BYTES = 64 * 1024 * 1024
_FILE_NAME = "part-00000.txt"


def write_single_text(
    lines: DataFrame, path: str, block_bytes: int = BLOCK_BYTES
) -> None:
    """Write a single-column DataFrame as LF-terminated UTF-8 lines to one file in the new directory ``path``.

    Partitions are written in parallel and then concatenated: on a mounted drive by tasks that each copy
    ``block_bytes`` of the file, on HDFS without copying. The file is renamed into place only once it is complete.
    File systems that support neither random writes nor concatenation, such as S3, fall back to a single task.
    """
    spark = lines.sparkSession
    require_paths_absent(spark, path)
    # Resolve the path first: a mount table such as ViewFS hides the capabilities of the underlying file system.
    path = Location(spark, path).resolved()
    output_dir = Location(spark, path)
    if not (output_dir.mounted_path() or output_dir.can_concatenate()):
        write_text(lines.coalesce(1), path)
        return

    staging = f"{path}/_parts-{uuid.uuid4().hex}"
    try:
        write_text(lines, staging)
        merged_file = _concat_part_files(spark, staging, block_bytes)
        merged_file.move_to(f"{path}/{_FILE_NAME}")
    finally:
        Location(spark, staging).delete()
    Location(spark, f"{path}/_SUCCESS").create()


def _concat_part_files(spark: SparkSession, staging: str, block_bytes: int) -> Location:
    """Concatenate the part files in ``staging`` in order and return the merged file, also in ``staging``."""
    part_files = [
        Location(spark, file) for file in Location(spark, staging).glob("part-*")
    ]
    part_sizes = {part: size for part in part_files if (size := part.size())}
    merged_file, *remaining_parts = part_sizes or part_files[:1]
    if remaining_parts and merged_file.mounted_path():
        merged_file = Location(spark, f"{staging}/whole")
        parts = [(part.mounted_path(), size) for part, size in part_sizes.items()]
        _copy_parts_by_block(spark, parts, merged_file.mounted_path(), block_bytes)
    elif remaining_parts:
        merged_file.concatenate(remaining_parts)
    reconcile("Bytes in the text file", merged_file.size(), sum(part_sizes.values()))
    return merged_file


def _copy_parts_by_block(
    spark: SparkSession, parts: Sequence[tuple[str, int]], target: str, block_bytes: int
) -> None:
    """Concatenate ``parts``, given as (path, size) pairs, into a new file, using one task per output block."""
    *part_offsets, total_bytes = accumulate((size for _, size in parts), initial=0)
    blocks = {offset: [] for offset in range(0, total_bytes, block_bytes)}
    for (part, size), part_offset in zip(parts, part_offsets):
        for offset in range(
            part_offset - part_offset % block_bytes, part_offset + size, block_bytes
        ):
            blocks[offset].append(
                (
                    part,
                    max(offset - part_offset, 0),
                    min(offset + block_bytes - part_offset, size),
                )
            )

    def copy_block(block: tuple[int, list[tuple[str, int, int]]]) -> int:
        offset, byte_ranges = block
        with open(target, "r+b") as target_file:
            target_file.seek(offset)
            for part, start, end in byte_ranges:
                with open(part, "rb") as source_file:
                    source_file.seek(start)
                    target_file.write(source_file.read(end - start))
            return target_file.tell() - offset

    with open(target, "xb") as target_file:
        target_file.truncate(total_bytes)
    copied_bytes = (
        spark.sparkContext.parallelize(list(blocks.items()), len(blocks))
        .map(copy_block)
        .sum()
    )
    reconcile("Bytes copied into the text file", copied_bytes, total_bytes)
