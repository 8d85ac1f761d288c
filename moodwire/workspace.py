"""Helpers for caching intermediate results and materializing them to storage that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from moodwire.files import Location, escape_glob

_MIN_ROWS_PER_PARTITION = 50_000
_scoped_temp_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which is removed
    when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="moodwire-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark).rstrip('/')}/moodwire-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, purpose: str, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Write ``frame`` to the shared directory, with any Parquet ``options``, and read it back.

    The result is not recomputed downstream, survives executor loss and gives the planner size statistics.
    """
    path = new_temp_path(frame.sparkSession, purpose)
    _scoped_temp_paths.get([]).append(path)
    writer = frame.write.options(**(options or {}))
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def union_materialized(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union unmodified :func:`materialize` results in a single scan, using the schema of ``first_df``."""
    directories = {
        unquote(file).rpartition("/")[0]
        for df in (first_df, *other_dfs)
        for file in df.inputFiles()
    }
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *map(escape_glob, sorted(directories))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results materialized in the block. They must not be used outside it."""
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            Location(spark, path).delete()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed from its lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def pinned(frame: DataFrame, keys: Sequence[str], purpose: str) -> Iterator[DataFrame]:
    """Cache ``frame`` partitioned and sorted by ``keys``, so iterative joins and aggregations need not reshuffle it.

    It is materialized first to truncate its lineage. Adaptive query execution does not coalesce the partitions
    of a cached DataFrame, so the partition count is reduced here for small inputs.
    """
    materialized_df = materialize(frame, purpose)
    max_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(
        materialized_df.count() // _MIN_ROWS_PER_PARTITION + 1, max_partitions
    )
    with cached(
        materialized_df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    ) as partitioned_df:
        # Populate the cache eagerly; otherwise multiple references in one plan would each compute it concurrently.
        partitioned_df.count()
        yield partitioned_df


def iterate(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    purpose: str,
    cut_every: int = 5,
) -> DataFrame:
    """Apply ``step`` to the state ``iterations`` times. ``step`` must reference its input only once.

    The state is materialized every ``cut_every`` iterations and after the last one. This truncates the lineage,
    which keeps query plans small and limits recomputation after executor loss.
    """
    for iteration in range(1, iterations + 1):
        state_df = step(state_df)
        if iteration % cut_every == 0 or iteration == iterations:
            state_df = materialize(state_df, purpose)
    return state_df
