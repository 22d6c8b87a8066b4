"""Idempotent jobs that build and update stored tables. Each can be interrupted at any point and rerun.

Completed output from an earlier run is reused only if it was built from the same input. Updates
are incremental and write only the changed rows.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tastemesh.operators import changes
from tastemesh.operators.neighbours import nearest, refresh_nearest
from tastemesh.operators.nutrition import filter_valid_nutrition
from tastemesh.operators.ratings import (
    RATING_KEYS,
    build_rating_vectors,
    filter_ratings_by_users,
    with_recipe_columns,
)
from tastemesh.operators.recommendation import (
    N_RECOMMENDATIONS,
    N_STORED_NEIGHBOURS,
    recommend_by_mean,
)
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    symmetrise_pairs,
    compute_positive_pairs,
)
from tastemesh.settings import configured
from tastemesh.sources.recipe_files import latest_nutrition
from tastemesh.storage.keyed import ChangeSet, KeyedTable, compute_diff
from tastemesh.storage.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_large,
)
from tastemesh.storage.stored import StoredTable, compute_fingerprint

# Sentinel ``change_id`` for ratings that have never been changed; lower than any real id.
UNCHANGED = -(2**63)


def init_rating_table(ratings: DataFrame, table_dir: str) -> DataFrame:
    """Initialise the rating table in ``table_dir``, unless it was already initialised from the same ratings."""
    initial_df = materialise_large(ratings.select(*RATING_KEYS, "rating")).select(
        *RATING_KEYS,
        "rating",
        lit(UNCHANGED).cast("bigint").alias("change_id"),
        lit(changes.KEPT).alias("origin"),
    )
    return _rating_table(ratings.sparkSession, table_dir).read_or_build(
        lambda: initial_df, compute_fingerprint(initial_df)
    )


def merge_changes(change_feed: DataFrame, table_dir: str) -> DataFrame:
    """Merge a change feed into the rating table in ``table_dir`` and return its ratings with their ``origin``.

    Stale and already applied changes are ignored, so feeds may overlap or arrive out of order.
    A feed with no new changes leaves the table untouched.
    """
    table = _rating_table(change_feed.sparkSession, table_dir)
    transitions = changes.compute_transitions(
        table.read(), changes.filter_valid_changes(change_feed), "change_id"
    )
    _update_if_nonempty(table, changes.with_origin(transitions))
    return _exclude_tombstones(table).select(*RATING_KEYS, "rating", "origin")


def update_similarities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sync the uncentred similarities in ``table_dir`` with the rating table and return them.

    Dot products and norms are stored separately, so a changed norm does not rewrite its recipe's pairs.
    """
    rating_table = _rating_table(spark, table_dir)

    @cache
    def get_ratings() -> DataFrame:
        return (
            materialise(
                _exclude_tombstones(rating_table).select(*RATING_KEYS, "rating")
            )
            if rating_table.has_large_updates()
            else _exclude_tombstones(rating_table)
        )

    dot_product_table = KeyedTable(spark, f"{table_dir}/similarities", PAIR_KEYS)
    dot_product_table.follow(
        [rating_table],
        lambda: changes.compute_dot_products(get_ratings()),
        lambda _, change_set: changes.compute_dot_product_updates(
            dot_product_table,
            _get_rating_transitions(rating_table, change_set),
            get_ratings(),
        ),
    )
    norms = KeyedTable(spark, f"{table_dir}/norms", ["recipe_id"]).follow(
        [rating_table],
        lambda: changes.compute_norms(get_ratings()),
        lambda stored_df, change_set: changes.compute_norm_updates(
            stored_df, change_set.keys, get_ratings()
        ),
    )
    return changes.with_cosine(dot_product_table, norms)


def update_neighbour_lists(
    spark: SparkSession,
    table_dir: str,
    k: int = N_STORED_NEIGHBOURS,
    n: int = N_RECOMMENDATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Sync each recipe's ``k`` nearest neighbours and each user's top ``n`` recipes with the rating table.

    A user's recommendations are recomputed only if their ratings changed, or if the neighbour list
    of a recipe they rated changed.
    """
    rating_table = _rating_table(spark, table_dir)
    ratings = _exclude_tombstones(rating_table)
    neighbour_table = KeyedTable(
        spark, f"{table_dir}/nearest_{k}_current", ["recipe_id", "place"]
    )
    recommendation_table = KeyedTable(
        spark, f"{table_dir}/best_{n}_of_nearest_{k}", ["user_id", "place"]
    )

    def refresh_neighbours(stored_df: DataFrame, change_set: ChangeSet) -> DataFrame:
        changed_recipes = materialise(
            _get_rating_transitions(rating_table, change_set)
            .select("recipe_id")
            .distinct()
        )
        old_df, new_df = refresh_nearest(
            stored_df, build_rating_vectors(ratings, centred=True), changed_recipes, k
        )
        return compute_diff(old_df, new_df, neighbour_table.keys, noisy="similarity")

    def refresh_recommendations(
        stored_df: DataFrame, rating_changes: ChangeSet, neighbour_changes: ChangeSet
    ) -> DataFrame:
        affected_ratings = with_recipe_columns(
            ratings, neighbour_changes.keys.select("recipe_id").distinct(), "left_semi"
        )
        affected_users = materialise(
            affected_ratings.select("user_id")
            .union(rating_changes.keys.select("user_id"))
            .distinct()
        )
        recommendations = recommend_by_mean(
            filter_ratings_by_users(ratings, affected_users), neighbours, n
        )
        return compute_diff(
            stored_df.join(affected_users, "user_id", "left_semi"),
            recommendations,
            recommendation_table.keys,
        )

    neighbours = neighbour_table.follow(
        [rating_table],
        lambda: nearest(
            build_rating_vectors(ratings, centred=True), k, positive_only=True
        ),
        refresh_neighbours,
    )
    return neighbours, recommendation_table.follow(
        [rating_table, neighbour_table],
        lambda: recommend_by_mean(ratings, neighbours, n),
        refresh_recommendations,
    )


def init_nutrition_table(recipes: DataFrame, table_dir: str) -> DataFrame:
    """Initialise the nutrition table in ``table_dir``, unless it was already initialised from the same catalogue."""
    initial_df = filter_valid_nutrition(recipes).withColumn("origin", lit(changes.KEPT))
    return _nutrition_table(recipes.sparkSession, table_dir).read_or_build(
        lambda: initial_df, compute_fingerprint(initial_df)
    )


def upsert_nutrition(lines: DataFrame, table_dir: str) -> DataFrame:
    """Upsert nutrition parsed from raw recipe file lines and return the table with each row's ``origin``."""
    table = _nutrition_table(lines.sparkSession, table_dir)
    _update_if_nonempty(
        table,
        changes.get_pending_upserts(
            table.read(), materialise(latest_nutrition(lines)), "recipe_id"
        ),
    )
    return table.read()


def store_similarity_links(ratings: DataFrame, table_dir: str) -> DataFrame:
    """Store all positive centred similarities in both directions, unless already stored for these ratings."""
    vectors = build_rating_vectors(ratings, centred=True)
    table = StoredTable(ratings.sparkSession, f"{table_dir}/links")
    return table.read_or_build(
        lambda: symmetrise_pairs(compute_positive_pairs(vectors)),
        compute_fingerprint(vectors.select(*RATING_KEYS, "rating")),
    )


def recommend_from_stored_lists(
    ratings: DataFrame,
    table_dir: str,
    k: int = N_STORED_NEIGHBOURS,
    n: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Store each recipe's ``k`` nearest neighbours, then each user's top ``n`` recipes derived from them."""
    spark = ratings.sparkSession
    vectors = build_rating_vectors(ratings, centred=True)
    fingerprint = compute_fingerprint(vectors.select(*RATING_KEYS, "rating"))
    neighbour_table, recommendation_table = (
        StoredTable(spark, f"{table_dir}/{name}")
        for name in (f"nearest_{k}", "recommendations")
    )
    neighbours = neighbour_table.read_or_build(
        lambda: nearest(vectors, k, positive_only=True), fingerprint
    )
    return recommendation_table.read_or_build(
        lambda: recommend_by_mean(vectors, neighbours, n), f"{fingerprint}_{k}_{n}"
    )


def _rating_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{table_dir}/ratings", RATING_KEYS)


def _nutrition_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{table_dir}/nutrition", ["recipe_id"])


def _exclude_tombstones(rating_table: KeyedTable) -> DataFrame:
    """Filter out tombstones: null-rating rows that stop an older change from restoring a deleted rating."""
    return rating_table.read().filter(col("rating").isNotNull())


def _update_if_nonempty(table: KeyedTable, updates_df: DataFrame) -> None:
    updates_df, metrics = materialise_with_metrics(updates_df, n_rows=count("*"))
    if metrics["n_rows"]:
        table.update(updates_df)


def _get_rating_transitions(
    rating_table: KeyedTable, change_set: ChangeSet
) -> DataFrame:
    """Return the ratings whose value changed, with both the old and new values."""
    old_df, new_df = (
        df.join(change_set.keys, RATING_KEYS, "left_semi")
        for df in (change_set.before, rating_table.read())
    )
    joined_df = new_df.select(*RATING_KEYS, "rating").join(
        old_df.selectExpr(*RATING_KEYS, "rating AS old_rating"), RATING_KEYS, "left"
    )
    # Spark 4.1 can plan this join of two unions without a shuffle and then hit a partition mismatch.
    with configured(rating_table.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        return materialise(
            joined_df.filter(~col("rating").eqNullSafe(col("old_rating")))
        )
