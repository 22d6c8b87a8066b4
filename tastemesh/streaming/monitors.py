"""Monitor rating stream activity and prediction quality.

Both monitors deduplicate redelivered events using Spark's state store, which keeps one ID per event on disk.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when

from tastemesh.operators.cell_model import CellModel, fit_cell_model, predict_cells
from tastemesh.operators.changes import is_valid_set_change
from tastemesh.operators.joins import skew_aware_join
from tastemesh.operators.prediction import with_absolute_error
from tastemesh.operators.ratings import (
    RATING_KEYS,
    is_valid_rating,
    get_latest_records,
    build_rating_vectors,
)
from tastemesh.storage.clustered import (
    SMALL_ROW_GROUP_OPTIONS,
    cluster_by_key,
    prune_by_keys,
)
from tastemesh.storage.scratch import materialise_large
from tastemesh.storage.stored import ChangeTable, StoredTable
from tastemesh.streaming.live_table import LiveTable

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_DAILY_ACTIVITY_SCHEMA = "rated_on DATE, n_events BIGINT, n_usable BIGINT, n_late BIGINT, mean_rating DOUBLE, batch_id BIGINT"
_SCORES_SCHEMA = "change_id BIGINT, user_id BIGINT, recipe_id BIGINT, truth DOUBLE, prediction DOUBLE, abs_error DOUBLE"

# Maps each model table to the column of an incoming rating used as its lookup key.
_MODEL_KEYS = {"entries": "user_id", "links": "recipe_id", "dominant": "recipe_id"}


def _deduplicate_events(events_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate events by ID. Duplicates are first dropped map-side, so a burst of one event does not cause skew."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        [id_column]
    )


class DailyActivity(LiveTable):
    """Tracks total, valid and late event counts and the mean rating for each rating date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = ChangeTable(
            spark,
            f"{folder}/days",
            _DAILY_ACTIVITY_SCHEMA,
            lambda df: get_latest_records(df, ["rated_on"], "batch_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(col("rated_at").isNotNull()).select(
            "rating_id",
            col("rated_at").cast("date").alias("rated_on"),
            when(is_valid_rating(), col("rating")).alias("rating"),
            (col("received_at") > col("rated_at") + expr(LATENESS_THRESHOLD)).alias(
                "late"
            ),
        )
        return (
            _deduplicate_events(events_df, "rating_id")
            .groupBy("rated_on")
            .agg(
                count("*").alias("n_events"),
                count("rating").alias("n_usable"),
                count_if("late").alias("n_late"),
                avg("rating").alias("mean_rating"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.append(
            batch_id, batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    def current(self) -> DataFrame:
        return self._days.current().drop("batch_id")


class PredictionMonitor(LiveTable):
    """Scores each incoming rating against the prediction of a fixed model.

    The model is fitted on ``ratings`` on first use and persisted in the folder, so restarts reuse it.
    A batch reads only the row groups for its users and recipes. If it has too many recipes for pruning,
    its links are recomputed from the stored entries, which is cheaper than shuffling all stored links.
    """

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame):
        super().__init__(spark, folder)
        get_model = cache(
            lambda: fit_cell_model(build_rating_vectors(ratings, centred=True))
        )

        def build_model_table(name: str, key: str) -> DataFrame:
            if name == "links" and get_model().dominant.isEmpty():
                return get_model().links.sortWithinPartitions(key)
            return cluster_by_key(getattr(get_model(), name), key)

        def load_model_table(name: str, key: str) -> DataFrame:
            table = StoredTable(
                spark, f"{folder}/model/{name}", SMALL_ROW_GROUP_OPTIONS
            )
            return table.read_or_build(
                lambda: build_model_table(name, key), made_from="first_use"
            )

        self._parts = [
            (load_model_table(name, key), key) for name, key in _MODEL_KEYS.items()
        ]
        self._scores = ChangeTable(spark, f"{folder}/scores", _SCORES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        actuals_df = stream_df.filter(is_valid_set_change()).select(
            "change_id", *RATING_KEYS, col("rating").alias("truth")
        )
        return _deduplicate_events(actuals_df, "change_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_absolute_error(
            skew_aware_join(
                batch_df, self._predict(batch_df), RATING_KEYS, ["change_id"], "left"
            )
        )
        self._scores.append(
            batch_id,
            scored_df.select(
                "change_id", *RATING_KEYS, "truth", "prediction", "abs_error"
            ),
        )

    def current(self) -> DataFrame:
        return self._scores.current()

    def _predict(self, batch_df: DataFrame) -> DataFrame:
        full_model = CellModel(*(df for df, _ in self._parts))
        pruned_model = CellModel(
            *(prune_by_keys(df, batch_df, key) for df, key in self._parts)
        )
        if pruned_model.links is full_model.links and full_model.dominant.isEmpty():
            return predict_cells(full_model.entries.drop("lead"), batch_df)
        return CellModel(*map(materialise_large, pruned_model)).predict(batch_df)
