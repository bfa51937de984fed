"""Parquet tables with one directory per commit, so that failed or retried writes are safe.

Each write creates a directory named ``commit=<number>_<token>``. Nothing is overwritten, so a
DataFrame continues to reflect the table as of the time it was read.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, substr, substring
from pyspark.sql.types import BooleanType, StringType, StructType

from txnlens import schemas
from txnlens.sources import tables
from txnlens.sources.files import VISIBLE_FILES_GLOB, LayoutError, SharedPath

DELETED = "deleted"
COMPACT_AFTER = 100

_COMMIT = "commit"
_DIGITS = 10
_SNAPSHOT = "snapshot"


def _commit_name(commit_number: int, token: str) -> str:
    return f"{_COMMIT}={commit_number:0{_DIGITS}d}_{token}"


def _commit_glob(token: str = "*") -> str:
    return f"{_COMMIT}={'?' * _DIGITS}_{token}"


def _number(commit_name: str | None) -> int:
    return int(commit_name.removeprefix(f"{_COMMIT}=")[:_DIGITS]) if commit_name else 0


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader.

    A directory containing non-commit data is rejected, because readers would ignore those files
    once commits exist alongside them. Filters on ``partition_by`` enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.folder = SharedPath(spark, path)
        self.partition_by = list(partition_by)
        self._written: dict[str, str] = {}
        if self.folder.is_file() or self.folder.count(
            VISIBLE_FILES_GLOB
        ) > self.folder.count(_commit_glob()):
            raise LayoutError(
                f"{path} holds data that was not written as commits. Name a new folder."
            )

    def has(self, token: str) -> bool:
        """Return whether a write with this idempotency token has been committed."""
        return self._last_commit(token) > 0

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Append ``df`` atomically. Retrying with an already committed ``token`` is a no-op."""
        if token is None or not self.has(token):
            self._commit(df, token or uuid.uuid4().hex)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._last_commit()

    def retire(self, token: str) -> None:
        """Delete the commit for ``token`` if this instance wrote it. Commits from earlier runs are kept."""
        if token in self._written:
            (self.folder / self._written.pop(token)).discard()

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._read_commits(self.schema).select(self.schema.names)

    def rows_by_token(self) -> DataFrame:
        """Return the number of rows in each commit, as ``token`` and ``row_count`` columns."""
        token = substr(col(_COMMIT), lit(_DIGITS + 2)).alias("token")
        return (
            self._read_commits(self.schema)
            .groupBy(token)
            .agg(count("*").alias("row_count"))
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _commit(
        self, df: DataFrame, token: str, commit_number: int | None = None
    ) -> None:
        staging_dir = (self.folder / _COMMIT).draft()
        self._stored(df).write.parquet(staging_dir.path, partitionBy=self.partition_by)
        # Assign the number after writing, so a slow write is ordered after those that finished in the meantime.
        commit_name = _commit_name(commit_number or self._last_commit() + 1, token)
        staging_dir.rename(self.folder / commit_name)
        self._written[token] = commit_name

    def _last_commit(self, token: str = "*") -> int:
        return _number(self.folder.last_name(_commit_glob(token)))

    def _read_commits(
        self, file_schema: StructType, commit_names: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given commits (all by default), including the ``commit`` partition column."""
        schema = schemas.extend(file_schema, **{_COMMIT: StringType()})
        if self.is_new():
            return tables.empty(self.spark, schema)
        base_path = self.folder.path
        paths = [f"{base_path}/{name}" for name in commit_names] or [base_path]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key and last-write-wins semantics.

    A write stores only its own rows, and readers select the latest version of each key. Keys must
    be unique within a write. A row with ``deleted`` set to true is a tombstone for its key.

    The table is compacted every ``compact_after`` writes to keep reads cheap under a long-running
    stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int | None = COMPACT_AFTER,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._versions = schemas.extend(schema, **{DELETED: BooleanType()})

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Upsert ``df`` atomically. Retrying with an already committed ``token`` leaves the data unchanged."""
        super().write(df, token)
        if self.compact_after and self.writes_since_snapshot() >= self.compact_after:
            self.compact()

    def writes_since_snapshot(self) -> int:
        """Return the number of commits a reader must merge with the latest snapshot."""
        return self._last_commit() - self._last_commit(_SNAPSHOT)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan.

        ``prefilter`` drops row versions before deduplication to avoid shuffling them.
        If it keeps a version of a key, it must also keep all later versions.
        """
        active_commits = self._since_snapshot()
        df = self._read_commits(self._versions, active_commits)
        if prefilter:
            df = prefilter(df)
        if len(active_commits) > 1:
            value_cols = [
                name for name in self._versions.names if name not in self.keys
            ]
            versioned = df.withColumn(
                _COMMIT, substring(_COMMIT, 1, _DIGITS).cast("bigint")
            )
            df = versioned.groupBy(self.keys).agg(
                *(max_by(name, _COMMIT).alias(name) for name in value_cols)
            )
        return df.filter(~col(DELETED).eqNullSafe(True)).select(self.schema.names)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Snapshot the current rows if there are new commits, so that readers can skip earlier commits."""
        latest_commit = self._last_commit()
        if latest_commit > self._last_commit(_SNAPSHOT):
            self._commit(transform(self.read()), _SNAPSHOT, latest_commit)

    def _since_snapshot(self) -> list[str]:
        """Return the directory names of the latest snapshot and all subsequent commits."""
        snapshot_number = self._last_commit(_SNAPSHOT)
        newer_commits = list(
            takewhile(
                lambda name: _number(name) > snapshot_number,
                self.folder.names(_commit_glob()),
            )
        )
        return (
            [*newer_commits, _commit_name(snapshot_number, _SNAPSHOT)]
            if snapshot_number
            else newer_commits
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return (df if DELETED in df.columns else df.withColumn(DELETED, lit(False))).to(
            self._versions
        )


class StateTable(UpsertTable):
    """An ``UpsertTable`` for one stream's state. Each micro-batch looks up its keys and upserts its changes.

    Files are sorted by key so that key filters skip most Parquet pages. The table has no other
    readers, so compaction deletes the earlier commits written by this run.
    """

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Write a snapshot and delete this run's earlier commits, keeping the latest to detect retries."""
        previous_commits = dict(self._written)
        super().compact(transform)
        snapshot_number = self._last_commit(_SNAPSHOT)
        for name in previous_commits.values():
            if _number(name) < snapshot_number:
                (self.folder / name).discard()
        self._written = {
            token: name
            for token, name in self._written.items()
            if _number(name) >= snapshot_number
        }

    def _stored(self, df: DataFrame) -> DataFrame:
        versions = super()._stored(df)
        rebalanced = (
            versions.hint("rebalance", *self.partition_by)
            if self.partition_by
            else versions
        )
        return rebalanced.sortWithinPartitions(*self.partition_by, *self.keys)
