"""An item-based neighbourhood model that predicts ratings for arbitrary (user, recipe) cells."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tastemesh import settings
from tastemesh.functions.numeric import is_positive
from tastemesh.operators.basket_evidence import sums_for_cells
from tastemesh.operators.dominant_user import find_dominant_user
from tastemesh.operators.heavy_users import heavy_pairs_dominate, find_heavy_baskets
from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.prediction import as_neighbour_ratings, predict
from tastemesh.operators.ratings import (
    RATING_KEYS,
    filter_ratings_by_users,
    with_recipe_columns,
)
from tastemesh.operators.similarity import (
    symmetrise_pairs,
    compute_positive_links,
    drop_zero_vectors,
)
from tastemesh.storage.scratch import materialise
from tastemesh.storage.sizes import is_broadcastable


class CellModel(NamedTuple):
    """A fitted model holding the rating vector ``entries`` and the ``links`` between similar recipes.

    If there is a dominant user, ``dominant`` holds their ``lead`` and ``prediction`` for each recipe
    instead of their entries and links. Otherwise it is empty.
    """

    entries: DataFrame
    links: DataFrame
    dominant: DataFrame

    def predict(self, cells: DataFrame) -> DataFrame:
        """Predict each cell from the user's ratings of other, positively similar recipes, omitting cells with none."""
        leads = self.dominant.select("recipe_id", col("lead").alias("asked_lead"))
        target_cells = materialise(
            with_recipe_columns(cells.select(*RATING_KEYS).distinct(), leads, "left")
        )
        neighbour_ratings = as_neighbour_ratings(
            filter_ratings_by_users(self.entries, target_cells)
        )
        candidates = join_in_tiles(
            neighbour_ratings,
            target_cells,
            ["user_id"],
            ["neighbour_id"],
            ["recipe_id"],
        )
        candidates = candidates.filter(col("recipe_id") != col("neighbour_id"))
        similarity = coalesce("similarity", col("lead") * col("asked_lead"))
        # A link matches at most one row per rating of its neighbour, so only popular neighbours can be hot keys.
        is_popular = col("n_ratings") > settings.get_rows_per_task(cells.sparkSession)
        joined = skew_aware_join(
            candidates,
            self.links,
            ["recipe_id", "neighbour_id"],
            ["user_id"],
            "left",
            may_be_hot=is_popular,
        )
        evidence = joined.withColumn("similarity", similarity)
        precomputed = (
            self.dominant.select(*RATING_KEYS, "prediction")
            .dropna()
            .join(target_cells, RATING_KEYS, "left_semi")
        )
        return (
            predict(evidence.filter(is_positive("similarity")))
            .drop("n_neighbours")
            .unionByName(precomputed)
        )


def fit_cell_model(vectors: DataFrame) -> CellModel:
    vectors = drop_zero_vectors(vectors)
    dominant = find_dominant_user(vectors)
    if dominant is None:
        entries = vectors.withColumn("lead", lit(None).cast("double"))
        empty_dominant = entries.select(
            *RATING_KEYS, "lead", col("rating").alias("prediction")
        ).limit(0)
        return CellModel(entries, compute_positive_links(vectors), empty_dominant)
    dominant_predictions = dominant.predictions().join(
        dominant.basket.select(*RATING_KEYS, "lead"), RATING_KEYS, "full"
    )
    return CellModel(
        dominant.others,
        symmetrise_pairs(dominant.listed_pairs().drop("pooled")),
        materialise(dominant_predictions),
    )


def predict_cells(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Fit the model and predict a batch of cells in one step, consuming each link in the task that computes it."""
    if is_broadcastable(vectors) or heavy_pairs_dominate(
        find_heavy_baskets(vectors)[:1], vectors
    ):
        return fit_cell_model(vectors).predict(cells)
    return predict(sums_for_cells(drop_zero_vectors(vectors), cells)).drop(
        "n_neighbours"
    )
