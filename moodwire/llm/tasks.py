"""Helpers for running this package's Python code in Spark tasks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.files import Location
from moodwire.llm.arrays import slices_by_bytes
from moodwire.llm.frames import to_valid_utf8
from moodwire.workspace import new_temp_path

Batches = Iterator[pa.RecordBatch]

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 256 * 1024
_ROW_BYTES = 512
# Cap the batch size: each running task holds several off-heap copies, and Spark's default limit is ten times higher.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 1024 * 1024

_ship_lock = Lock()
_shipped_apps: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it with ``addPyFile``, so executors do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_apps:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files("moodwire"), "moodwire"):
                archive.writestr(name, source)
        zip_location = Location(spark, f"{new_temp_path(spark, 'library')}.zip")
        zip_location.create(buffer.getvalue())
        sc.addPyFile(quote(zip_location.qualified(), "/:@"))
        _shipped_apps.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text. Nulls are passed as empty strings."""
    _prepare_session(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        result = func(texts)
        release_memory()
        return result

    return arrow_udf(process_batch, return_type)(to_valid_utf8(text))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like ``map_text_batches``, but process each batch in byte-limited slices. Individual texts are never split."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in slices_by_bytes(texts, SLICE_BYTES, _ROW_BYTES)
            ]
        )

    return map_text_batches(text, process_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields dicts of columns, which are converted to batches with ``schema``."""
    _prepare_session(df.sparkSession)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and allocators retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
