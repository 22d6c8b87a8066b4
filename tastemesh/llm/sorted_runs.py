"""LSM-style sorted runs: an append-only index from line hash to the id of the document that keeps the line."""

import re
from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.storage import files
from tastemesh.storage.bucketed import read_bucketed, write_bucketed
from tastemesh.storage.scratch import materialise_bucketed, release

# Use 128 bits, because a corpus with 10^11 distinct lines has hundreds of collisions with a 64-bit hash.
HASH_COLUMNS = ["hash_a", "hash_b"]
ENTRY_SCHEMA = "hash_a BIGINT, hash_b BIGINT, _id BIGINT"

_RUN_NAME_PATTERN = re.compile(r"([0-9]+)-level([0-9]+)-buckets([0-9]+)-[0-9a-f]+")


class SortedRuns:
    """Rows that are unique on ``HASH_COLUMNS``, stored as sorted, bucketed intermediate tables.

    All runs use the same bucketing, so a join or a merge reads them in place and shuffles only the
    batch. ``fan_in`` runs of one level are compacted into one run of the next, which keeps both the
    run count and the write amplification logarithmic in the number of batches.
    """

    def __init__(self, n_buckets: int, fan_in: int):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._n_buckets, self._fan_in = n_buckets, fan_in
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)

    def runs(self) -> list[DataFrame]:
        return [
            run
            for level in sorted(self.levels, reverse=True)
            for run in self.levels[level]
        ]

    def entries(self) -> DataFrame:
        """Return the union of all runs. Requires at least one run."""
        return _union_runs(self.runs())

    def entries_for(self, batch: DataFrame) -> DataFrame:
        """Return the ``entries`` whose hash is in ``batch``."""
        hashes = batch.select(*HASH_COLUMNS).distinct().hint("merge")
        return _union_runs(
            [run.join(hashes, HASH_COLUMNS, "left_semi") for run in self.runs()]
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of ``batch`` whose hash is not in any run."""
        return reduce(
            lambda acc, run: acc.join(run.hint("merge"), HASH_COLUMNS, "left_anti"),
            self.runs(),
            batch,
        )

    def add(self, lines: DataFrame) -> None:
        """Insert each previously unseen hash in ``lines`` with its largest ``_id``, compacting runs as needed."""
        entries = lines.groupBy(*HASH_COLUMNS).agg(F.max("_id").alias("_id"))
        level = 0
        self.levels[level].append(self._write(self.unseen(entries), level))
        while len(self.levels[level]) >= self._fan_in:
            self.levels[level + 1].append(
                self._write(_union_runs(self.levels[level]), level + 1)
            )
            release(*self.levels.pop(level))
            level += 1

    def _write(self, entries: DataFrame, level: int) -> DataFrame:
        return materialise_bucketed(entries, HASH_COLUMNS, self._n_buckets)


class _RunFolder(NamedTuple):
    number: int
    level: int
    n_buckets: int
    path: str


class StoredRuns(SortedRuns):
    """``SortedRuns`` persisted in a folder that later jobs can reopen. Supports one writer at a time.

    Each run is a numbered subfolder that is committed once it has ``_SUCCESS``, and then supersedes all
    earlier runs of lower levels. Nothing is modified or deleted, so a job can safely stop at any point.
    ``n_buckets`` (by default one per shuffle partition) applies only to a new folder, and should
    be sized for the number of lines that it will eventually hold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_buckets: int | None = None,
        fan_in: int = 3,
    ):
        self._spark, self._folder = spark, folder
        live_runs = self._live()
        super().__init__(
            (
                live_runs[0].n_buckets
                if live_runs
                else n_buckets or settings.get_parallelism(spark)
            ),
            fan_in,
        )
        for run in live_runs:
            self.levels[run.level].append(
                read_bucketed(
                    spark, run.path, ENTRY_SCHEMA, HASH_COLUMNS, run.n_buckets
                )
            )

    def superseded(self) -> list[str]:
        """Return the folders of compacted and abandoned runs, for external retention cleanup."""
        live_runs = self._live()
        return [
            run.path
            for run in self._attempts()
            if live_runs and run.number < live_runs[-1].number and run not in live_runs
        ]

    def _write(self, entries: DataFrame, level: int) -> DataFrame:
        run_number = max((run.number + 1 for run in self._attempts()), default=0)
        path = f"{self._folder}/{run_number:010d}-level{level}-buckets{self._n_buckets}-{uuid4().hex}"
        return write_bucketed(entries, path, HASH_COLUMNS, self._n_buckets)

    def _attempts(self) -> list[_RunFolder]:
        matches = filter(
            None,
            map(
                _RUN_NAME_PATTERN.fullmatch,
                files.list_folder(self._spark, self._folder),
            ),
        )
        return sorted(
            _RunFolder(*map(int, match.groups()), f"{self._folder}/{match[0]}")
            for match in matches
        )

    def _live(self) -> list[_RunFolder]:
        """Return the committed runs that have not been superseded, oldest first."""
        live_runs = []
        for run in reversed(self._attempts()):
            if (not live_runs or run.level >= live_runs[0].level) and files.exists(
                self._spark, f"{run.path}/_SUCCESS"
            ):
                live_runs.insert(0, run)
        return live_runs


def _union_runs(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs)
