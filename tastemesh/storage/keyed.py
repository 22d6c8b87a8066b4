"""Tables with one row per key, where an upsert writes only the changed rows (merge-on-read)."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tastemesh.storage.sizes import is_broadcastable
from tastemesh.storage.stored import CHANGES, SNAPSHOT, Commit, StoredTable

# Boolean column that marks a row of an update as a tombstone.
TOMBSTONE_COLUMN = "removed"

# Rounding error allowed in a sum of about 1 when its terms are added in a different order.
FLOAT_TOLERANCE = 1e-14


class ChangeSet(NamedTuple):
    """The ``keys`` written to a table since a given commit, and the table contents ``before`` those writes."""

    keys: DataFrame
    before: DataFrame


class KeyedTable(StoredTable):
    """A snapshot plus incremental updates, compacted into a new snapshot every ``snapshot_every`` updates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path, {"compression": "zstd"})
        self.keys = list(keys)
        self._snapshot_every = snapshot_every

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest row for each key. The snapshot is not shuffled as long as the updates are small."""
        *updates, snapshot = self._readable_commits(version)
        snapshot_df = self.spark.read.parquet(snapshot.path)
        if not updates:
            return snapshot_df
        latest_row = max_by(
            struct(*snapshot_df.columns, TOMBSTONE_COLUMN), "commit"
        ).alias("newest")
        updates_df = (
            self._rows_of(updates)
            .groupBy(*self.keys)
            .agg(latest_row)
            .select("newest.*")
        )
        return snapshot_df.join(updates_df, self.keys, "left_anti").unionByName(
            updates_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        )

    def versions(self) -> DataFrame:
        """Return all row versions that ``read`` merges. ``commit`` is the update number, or -1 for snapshot rows."""
        *updates, snapshot = self._readable_commits(None)
        snapshot_df = self.spark.read.parquet(snapshot.path).withColumns(
            {TOMBSTONE_COLUMN: lit(False), "commit": lit(-1)}
        )
        return (
            snapshot_df.unionByName(self._rows_of(updates)) if updates else snapshot_df
        )

    def has_large_updates(self) -> bool:
        """Return whether the updates are too large to broadcast, forcing ``read`` to shuffle the snapshot."""
        *updates, _ = self._readable_commits(None)
        return bool(updates) and not is_broadcastable(self._rows_of(updates))

    def update(self, df: DataFrame, made_from: str | None = None) -> None:
        """Upsert the rows of ``df``, and delete the keys flagged in ``TOMBSTONE_COLUMN``."""
        last_commit = self.last_commit()
        version = last_commit.number + 1
        made_from = last_commit.made_from if made_from is None else made_from
        changes_df = (
            df
            if TOMBSTONE_COLUMN in df.columns
            else df.withColumn(TOMBSTONE_COLUMN, lit(False))
        )
        self._commit(changes_df, version, CHANGES, made_from)
        if version % self._snapshot_every == 0:
            self._commit(self.read(), version, SNAPSHOT, made_from)

    def follow(
        self,
        sources: Sequence["KeyedTable"],
        build: Callable[[], DataFrame],
        refresh: Callable[..., DataFrame],
    ) -> DataFrame:
        """Incrementally refresh this derived table from ``sources`` and return its contents.

        ``refresh`` receives the stored rows and one ``ChangeSet`` per source, which may span several commits,
        and returns the update. ``build`` does a full rebuild on the first run and after a source is replaced.
        """
        last_commit = self.last_commit()
        source_state = "_".join(source.last_commit().stamp for source in sources)
        if last_commit and last_commit.made_from == source_state:
            return self.read()
        processed_stamps = (
            last_commit.made_from.split("_") if last_commit else [None] * len(sources)
        )
        change_sets = [
            source.changes_since(stamp)
            for source, stamp in zip(sources, processed_stamps, strict=True)
        ]
        if not all(change_sets):
            return self.replace(build(), source_state)
        self.update(refresh(self.read(), *change_sets), source_state)
        return self.read()

    def changes_since(self, stamp: str | None) -> ChangeSet | None:
        """Return the changes since commit ``stamp``, or None if it is unknown or the table has since been replaced."""
        commits = list(self._finished_commits())
        newer_commits = list(takewhile(lambda commit: commit.stamp != stamp, commits))
        if len(newer_commits) == len(commits):
            return None
        base_commit = commits[len(newer_commits)]
        updates = [commit for commit in newer_commits if commit.kind == CHANGES]
        # A compaction snapshot reuses the number of the last commit it covers, so any other number is a replacement.
        if {commit.number for commit in newer_commits} - {
            commit.number for commit in (base_commit, *updates)
        }:
            return None
        before_df = self.read(base_commit.number)
        return ChangeSet(
            (self._rows_of(updates) if updates else before_df.limit(0))
            .select(*self.keys)
            .distinct(),
            before_df,
        )

    def _rows_of(self, updates: Sequence[Commit]) -> DataFrame:
        update_dfs = (
            self.spark.read.parquet(commit.path).withColumn(
                "commit", lit(commit.number)
            )
            for commit in updates
        )
        return reduce(DataFrame.unionByName, update_dfs)


def compute_diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], noisy: str | None = None
) -> DataFrame:
    """Return the update from ``old_df`` to ``new_df``: new and changed rows, plus a tombstone per deleted key.

    ``noisy`` names a column of floating-point sums in which differences below ``FLOAT_TOLERANCE`` are ignored.
    """
    row_struct = struct(*new_df.columns)
    before_df = old_df.select(*keys, row_struct.alias("old"))
    after_df = new_df.select(*keys, row_struct.alias("new"))
    diff_df = before_df.join(after_df, list(keys), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    if noisy:
        within_tolerance = (
            F.abs(col("old")[noisy] - col("new")[noisy]) < FLOAT_TOLERANCE
        )
        other_fields_equal = col("old").dropFields(noisy) == col("new").dropFields(
            noisy
        )
        diff_df = diff_df.filter(
            ~(within_tolerance & other_fields_equal).eqNullSafe(True)
        )
    value_columns = (
        col("new")[name].alias(name) for name in new_df.columns if name not in keys
    )
    return diff_df.select(
        *keys, *value_columns, col("new").isNull().alias(TOMBSTONE_COLUMN)
    )
