"""Ingest raw rating lines into a table with the latest rating for each user and recipe."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.ratings import RATING_KEYS, get_latest_records
from tastemesh.sources.lines import assign_line_ids, with_split_metadata
from tastemesh.sources.rating_files import parse_ratings
from tastemesh.storage.stored import ChangeTable
from tastemesh.streaming.live_table import LiveTable

LINE_IDS_PER_BATCH = 2**40

_RATINGS_SCHEMA = "user_id BIGINT, recipe_id BIGINT, line_id BIGINT, rating DOUBLE"


def _deduplicate_lines(rows: DataFrame) -> DataFrame:
    return get_latest_records(rows, RATING_KEYS, "line_id")


class IngestedRatings(LiveTable):
    """Upserts a stream's valid lines into a rating table, keeping the highest ``line_id`` regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ratings = ChangeTable(
            spark, f"{folder}/ratings", _RATINGS_SCHEMA, _deduplicate_lines
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_ratings(stream_df).select(*RATING_KEYS, "line_id", "rating")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ratings.append(batch_id, _deduplicate_lines(batch_df))

    def current(self) -> DataFrame:
        return self._ratings.current()


class IngestedRatingFiles(IngestedRatings):
    """Ingests ratings from ``readStream.text``. Line IDs are assigned on arrival, so later batches take precedence."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_split_metadata(stream_df)

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return super().prepare(
            assign_line_ids(batch_df, first_id=batch_id * LINE_IDS_PER_BATCH + 1)
        )
