"""Parquet tables for jobs that may be interrupted and retried at any point.

Each write goes to its own directory and is committed by creating an empty marker file of the same name in
``_commits``. Readers never see a partial write, a replayed batch is skipped, and nothing is overwritten or
deleted. A table supports only one writer at a time.

Snapshot and append tables can also be read by any plain Parquet reader: failed and superseded writes stay in
directories whose names start with an underscore, which such readers ignore.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, desc, lit, row_number

from moodwire.files import Location, escape_glob
from moodwire.sinks.exports import partitioned_writer, write_parquet
from moodwire.sources.schemas import Columns, to_ddl


class Commit(NamedTuple):
    """A completed write that covers all commits numbered from ``since`` to ``number``."""

    number: int
    since: int
    attempt: str

    @classmethod
    def new(cls, number: int, since: int) -> "Commit":
        return cls(number, since, uuid.uuid4().hex[:12])

    @classmethod
    def of_path(cls, path: str) -> "Commit":
        number, since, attempt = path.rpartition("commit=")[2].split("_")
        return cls(int(number), int(since), attempt)

    @property
    def name(self) -> str:
        return f"{self.number}_{self.since}_{self.attempt}"


class _CommittedTable:
    def __init__(self, spark: SparkSession, root: str, columns: Columns):
        self.spark = spark
        self.root = root
        self.columns = columns

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(
            map(
                Commit.of_path,
                Location(self.spark, self.root).glob("_commits/commit=*"),
            )
        )

    def has_batch(self, batch_id: int) -> bool:
        return bool(
            Location(self.spark, self.root).glob(f"_commits/commit={batch_id}_*")
        )

    def complete(self, batch_id: int) -> bool:
        """Commit the batch if an earlier attempt wrote it in full. Return whether the batch is now committed."""
        return self.has_batch(batch_id)

    def unused_folders(self) -> list[str]:
        """Return the directories of failed or superseded writes, which are safe to delete while no writer is active.

        The previous version is retained because readers and resuming jobs may still need it.
        """
        live_commits = self._live()
        retained = (
            {*live_commits, *self._live(before=live_commits[0].number)}
            if live_commits
            else set()
        )
        return [
            folder
            for folder in self._folders()
            if Commit.of_path(folder) not in retained
        ]

    def _live(self, before: int | None = None) -> list[Commit]:
        """Return the commits that have not been superseded by a later one, newest first."""
        live_commits = []
        for commit in reversed(self.commits()):
            if before is None or commit.number < before:
                live_commits.append(commit)
                before = commit.since
        return live_commits

    def _folders(self) -> list[str]:
        return Location(self.spark, self.root).glob("commit=*")

    def _folder(self, commit: Commit) -> str:
        return f"{self.root}/commit={commit.name}"

    def _finish(self, commit: Commit) -> None:
        Location(self.spark, f"{self.root}/_commits/commit={commit.name}").create()

    def _scan(self, folders: Sequence[str], columns: Columns) -> DataFrame:
        if not folders:
            typed_nulls = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            ]
            return self.spark.range(1).limit(0).selectExpr(*typed_nulls)
        reader = self.spark.read.schema(to_ddl({**columns, "commit": "string"})).option(
            "basePath", self.root
        )
        return reader.parquet(*map(escape_glob, folders)).selectExpr(*columns)


class SnapshotTable(_CommittedTable):
    """A table that is fully replaced on each run. The current version is always at :meth:`location`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        partition_by: str | None = None,
    ):
        super().__init__(spark, root, columns)
        self.partition_by = partition_by

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Publish ``df`` and read it back. If ``check`` raises on the written data, the old version stays current."""
        self._publish()
        commit = Commit.new(len(self.commits()), since=0)
        written_df = write_parquet(df, self._folder(commit), self.partition_by)
        if check:
            check(written_df)
        self._finish(commit)
        self._publish()
        return self.read()

    def location(self) -> str:
        """Return the path of a plain Parquet directory that any tool can read. It is stable across versions."""
        return f"{self.root}/current"

    def read(self) -> DataFrame:
        if not self.commits():
            raise FileNotFoundError(f"Nothing has been published at {self.root}")
        folder = self._unpublished() or self.location()
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(escape_glob(folder))
            .select(*self.columns)
        )

    def _unpublished(self) -> str | None:
        """Return the directory of the latest commit if it has not been published yet."""
        folders = [self._folder(commit) for commit in self.commits()[-1:]]
        return next(
            (folder for folder in folders if Location(self.spark, folder).exists()),
            None,
        )

    def _publish(self) -> None:
        """Swap in the latest commit with two renames. If interrupted between them, a retry performs the second."""
        if folder := self._unpublished():
            if (superseded := Location(self.spark, self.location())).exists():
                superseded.move_to(self._folder(self.commits()[-2]))
            Location(self.spark, folder).move_to(self.location())

    def _folders(self) -> list[str]:
        return Location(self.spark, self.root).glob("_versions/commit=*")

    def _folder(self, commit: Commit) -> str:
        return f"{self.root}/_versions/commit={commit.name}"


class _BatchedTable(_CommittedTable):
    """Base class for tables that store batches under ``commit=<name>`` or ``<partition_by>=<value>/commit=<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        partition_by: str | None = None,
    ):
        super().__init__(spark, root, columns)
        self.partition_by = partition_by
        self._pattern = f"{partition_by}=*/commit=*" if partition_by else "commit=*"

    def _write(self, df: DataFrame, commit: Commit, root: str) -> None:
        output_df = df.select(*self.columns)
        if self.partition_by:
            output_df = output_df.hint("rebalance", self.partition_by).withColumn(
                "commit", lit(commit.name)
            )
            output_df.write.partitionBy(self.partition_by, "commit").parquet(
                root, mode="append"
            )
        else:
            output_df.write.parquet(f"{root}/commit={commit.name}")

    def _folders(self) -> list[str]:
        return Location(self.spark, self.root).glob(self._pattern)

    def _finished(self, pattern: str) -> list[str]:
        commits = set(self.commits())
        return [
            folder
            for folder in Location(self.spark, self.root).glob(pattern)
            if Commit.of_path(folder) in commits
        ]


class AppendTable(_BatchedTable):
    """An append-only table written in numbered batches, optionally partitioned by ``partition_by``.

    A batch is written under ``_staging`` and moved into the table once it is complete. If a job stops during the move,
    the retry moves the remaining directories instead of rewriting the batch, so readers never see duplicates.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if self.complete(batch_id):
            return
        commit = Commit.new(batch_id, since=batch_id)
        self._write(df, commit, self._staging(commit))
        Location(self.spark, f"{self._staging(commit)}/_whole").create()
        self._move_into_view(commit)

    def complete(self, batch_id: int) -> bool:
        if self.has_batch(batch_id):
            return True
        success_markers = Location(self.spark, self.root).glob(
            f"_staging/commit={batch_id}_*/_whole"
        )
        if success_markers:
            self._move_into_view(
                Commit.of_path(success_markers[0].removesuffix("/_whole"))
            )
        return bool(success_markers)

    def read(self) -> DataFrame:
        return self._scan(self._finished(self._pattern), self.columns)

    def unused_folders(self) -> list[str]:
        """Return the staging directories left over from committed batches, including their failed attempts."""
        committed_ids = {commit.number for commit in self.commits()}
        staging_folders = Location(self.spark, self.root).glob("_staging/commit=*")
        return [
            folder
            for folder in staging_folders
            if Commit.of_path(folder).number in committed_ids
        ]

    def _staging(self, commit: Commit) -> str:
        return f"{self.root}/_staging/commit={commit.name}"

    def _move_into_view(self, commit: Commit) -> None:
        depth = self._pattern.count("/") + 1
        for folder in Location(self.spark, self._staging(commit)).glob(self._pattern):
            Location(self.spark, folder).move_to(
                "/".join([self.root, *folder.split("/")[-depth:]])
            )
        self._finish(commit)


class PartitionedTable(_BatchedTable):
    """Job state partitioned by an integer column, so that a batch reads and writes only the partitions it touches.

    A batch appends to each partition for which it has rows or, with ``replacing``, overwrites that partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        partition_by: str,
        replacing: bool = False,
    ):
        super().__init__(
            spark,
            root,
            {**columns, "batch": "bigint", partition_by: "bigint"},
            partition_by,
        )
        self.replacing = replacing

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch unless it is already committed, recording ``batch_id`` in the ``batch`` column."""
        if not self.has_batch(batch_id):
            commit = Commit.new(batch_id, since=batch_id)
            self._write(
                df.withColumn("batch", lit(batch_id).cast("bigint")), commit, self.root
            )
            self._finish(commit)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only those in ``partitions``. Other partitions are pruned before files are listed."""
        partition_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        return self._scan(self._in_use(partition_glob), self.columns)

    def read_batch(self, batch_id: int) -> tuple[DataFrame, set[int]]:
        """Return the rows of batch ``batch_id`` and the partitions they belong to."""
        folders = self._finished(f"{self.partition_by}=*/commit={batch_id}_*")
        return self._scan(folders, self.columns), set(map(self._partition_of, folders))

    def unused_folders(self) -> list[str]:
        """Return the directories of failed writes and replaced partitions."""
        return sorted(set(self._folders()) - set(self._in_use("*")))

    def _in_use(self, partition_glob: str) -> list[str]:
        folders = sorted(
            self._finished(f"{self.partition_by}={partition_glob}/commit=*"),
            key=Commit.of_path,
        )
        return (
            list({self._partition_of(folder): folder for folder in folders}.values())
            if self.replacing
            else folders
        )

    def _partition_of(self, folder: str) -> int:
        return int(folder.split("/")[-2].removeprefix(f"{self.partition_by}="))


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, updated by numbered batches of upserts and deletes.

    A batch writes only its own rows, and reads select the latest version of each key, ordered by ``newest_by`` and
    then by batch ID. To keep reads cheap, every ``fan_in``-th batch compacts the last ``fan_in`` batches, every
    ``fan_in ** 2``-th batch the last ``fan_in ** 2``, and so on. An optional ``partition_by`` column enables
    partition pruning and must be functionally dependent on the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        fan_in: int = 16,
        partition_by: str | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(spark, root, columns)
        self.keys = keys
        self.newest_by = newest_by
        self.fan_in = fan_in
        self.partition_by = partition_by

    def upsert(
        self, changes_df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Apply ``changes_df``, which must have one row per key, unless batch ``batch_id`` is already committed."""
        batch_ids = [commit.number for commit in self.commits()]
        if batch_id in batch_ids:
            return
        if batch_ids and batch_id < batch_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} comes after batch {batch_ids[-1]} in {self.root}"
            )
        batch_ids.append(batch_id)
        compaction_span = 1
        while len(batch_ids) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        commit = Commit.new(batch_id, since=batch_ids[-compaction_span])

        is_deleted = lit(False) if delete_if is None else delete_if
        df = changes_df.select(
            *self.columns,
            is_deleted.alias("deleted"),
            lit(batch_id).cast("bigint").alias("batch"),
        )
        if compaction_span > 1:
            existing_df = self._versions(
                [other for other in self._live() if other.number >= commit.since]
            )
            df = self._newest(existing_df.unionByName(df))
        partitioned_writer(df, self.partition_by).parquet(self._folder(commit))
        self._finish(commit)

    def add_to_totals(
        self, increments_df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Sum ``increments_df`` by key, add the sums to the stored totals and upsert the affected keys."""
        df = increments_df.select(*self.columns, lit(True).alias("changed"))
        df = df.unionByName(
            self.read(before=batch_id).withColumn("changed", lit(False))
        )
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in self.columns.items()
            if name not in self.keys
        ]
        totals_df = df.groupBy(*self.keys).agg(
            bool_or("changed").alias("changed"), *sums
        )
        self.upsert(totals_df.filter("changed"), batch_id, delete_if)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state just before batch ``before``.

        ``narrow`` filters the stored row versions ahead of the deduplication shuffle. If it keeps a row, it
        must also keep all newer versions of that key.
        """
        live_commits = self._live(before)
        versions_df = (
            narrow(self._versions(live_commits))
            if narrow
            else self._versions(live_commits)
        )
        latest_df = self._newest(versions_df) if len(live_commits) > 1 else versions_df
        return latest_df.filter("NOT deleted").select(*self.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by batch ``batch_id``."""
        commit_df = self._versions(self._live(before=batch_id + 1)[:1])
        return commit_df.filter(f"batch = {batch_id} AND NOT deleted").select(
            *self.columns
        )

    def _versions(self, commits: Sequence[Commit]) -> DataFrame:
        folders = [self._folder(commit) for commit in commits]
        return self._scan(
            folders, {**self.columns, "deleted": "boolean", "batch": "bigint"}
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        # A key has at most one row per commit, so window partitions stay small.
        latest_first = Window.partitionBy(*self.keys).orderBy(
            *map(desc, (*self.newest_by, "batch"))
        )
        return (
            versions_df.withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )
