"""Versioned Parquet tables that jobs can update and resume from after a restart.

A table is a folder of numbered commits. Each is written to a new subfolder and becomes visible only
once Spark writes its ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so interrupted
writes are ignored and readers never see partial data. A table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tastemesh.storage import files

SNAPSHOT = "snapshot"
CHANGES = "changes"
_COMMIT_NAME_PATTERN = re.compile(
    rf"([0-9]+)-({SNAPSHOT}|{CHANGES})-([0-9a-f]+)-?(\w*)"
)


class Commit(NamedTuple):
    """Commit metadata. ``stamp`` is a unique commit ID, and ``made_from`` is the writer's identifier for its input."""

    number: int
    kind: str
    stamp: str
    made_from: str
    path: str


def compute_fingerprint(df: DataFrame) -> str:
    """Return a hash of the DataFrame's schema and contents that is independent of row order. Requires one scan."""
    totals = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
    return sha256(repr((df.dtypes, *totals)).encode()).hexdigest()[:32]


class StoredTable:
    """A table that is fully replaced on each write. The latest snapshot holds its current contents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write_options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._write_options = {
            **(write_options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }

    def last_commit(self) -> Commit | None:
        return next(self._finished_commits(), None)

    def version(self) -> int | None:
        """Return the number of the latest completed commit, or None if there is none."""
        last_commit = self.last_commit()
        return last_commit and last_commit.number

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current contents, or the contents as of commit ``version``."""
        return self.spark.read.parquet(
            *(commit.path for commit in self._readable_commits(version))
        )

    def replace(self, df: DataFrame, made_from: str = "") -> DataFrame:
        """Write ``df`` as a new snapshot and return a scan of the written data."""
        version = self.version()
        return self._commit(
            df, 0 if version is None else version + 1, SNAPSHOT, made_from
        )

    def read_or_build(
        self, build: Callable[[], DataFrame], made_from: str
    ) -> DataFrame:
        """Read the table if it was built from the same input; otherwise store and return the result of ``build``."""
        last_commit = self.last_commit()
        return (
            self.read()
            if last_commit and last_commit.made_from == made_from
            else self.replace(build(), made_from)
        )

    def superseded(self) -> list[str]:
        """Return the commit folders that the current version no longer needs, for use by retention jobs."""
        live_commits = list(self._live_commits())
        return [
            commit.path
            for commit in self._attempts()
            if live_commits and commit.number < live_commits[-1].number
        ]

    def _commit(
        self, df: DataFrame, version: int, kind: str, made_from: str = ""
    ) -> DataFrame:
        path = (
            f"{self.path}/{version:010d}-{kind}-{uuid4().hex}-{made_from}".removesuffix(
                "-"
            )
        )
        df.write.options(**self._write_options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch, files.list_folder(self.spark, self.path)
            ),
        )
        commits = (
            Commit(int(match[1]), *match.group(2, 3, 4), f"{self.path}/{match[0]}")
            for match in matches
        )
        return sorted(commits, reverse=True)

    def _finished_commits(self) -> Iterator[Commit]:
        return (
            commit
            for commit in self._attempts()
            if files.exists(self.spark, f"{commit.path}/_SUCCESS")
        )

    def _live_commits(self, version: int | None = None) -> Iterator[Commit]:
        """Yield completed commits, newest first, up to and including the most recent snapshot."""
        for commit in self._finished_commits():
            if version is None or commit.number <= version:
                yield commit
                if commit.kind == SNAPSHOT:
                    return

    def _readable_commits(self, version: int | None) -> list[Commit]:
        live_commits = list(self._live_commits(version))
        if not live_commits:
            raise FileNotFoundError(f"no finished commit in {self.path}")
        return live_commits


class ChangeTable(StoredTable):
    """An append-only log of change batches, so the cost of a write depends only on its batch size.

    ``merge`` reduces the stored rows to the current state and must preserve their columns. It runs on read,
    and its result is snapshotted every ``snapshot_every`` batches to keep reads fast. Without ``merge``,
    the table is the union of its batches. Before the first batch, it is an empty table with ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._merge = merge
        self._snapshot_every = snapshot_every

    def append(self, batch_id: int, changes_df: DataFrame) -> None:
        """Append a batch. Batches that are already committed are skipped, so replays are idempotent."""
        version = self.version()
        if version is not None and version >= batch_id:
            return
        self._commit(changes_df, batch_id, CHANGES)
        if self._merge and (batch_id + 1) % self._snapshot_every == 0:
            self._commit(self.current(), batch_id, SNAPSHOT)

    def current(self) -> DataFrame:
        df = (
            self.spark.createDataFrame([], self._schema).limit(0)
            if self.version() is None
            else self.read()
        )
        return self._merge(df) if self._merge else df
