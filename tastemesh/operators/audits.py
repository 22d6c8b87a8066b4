"""Data quality checks and cumulative statistics for the input data."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from tastemesh.functions.numeric import sum_or_zero
from tastemesh.operators.joins import skew_aware_join
from tastemesh.operators.ratings import is_valid_rating
from tastemesh.storage.scratch import materialise, materialise_large

TRAINING_SPLIT = "train"

# Sketches have 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def describe_splits(lines: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Return each split's size metrics and its counts of items unseen in training and ratings leaked from training.

    ``valid_lines`` holds the ``split_name``, ``user_id`` and ``item_id`` of the ``lines`` that parse successfully.
    """
    in_training = col("split_name") == TRAINING_SPLIT
    cell_counts = materialise(
        valid_lines.groupBy("split_name", "user_id", "item_id").count()
    )
    items = cell_counts.select("split_name", "item_id").distinct()
    unseen_items = items.filter(~in_training).join(
        items.filter(in_training), "item_id", "left_anti"
    )
    leaked_ratings = cell_counts.filter(~in_training).join(
        cell_counts.filter(in_training), ["user_id", "item_id"], "left_semi"
    )
    one = lit(1)
    metric_sources = {
        "n_lines": (lines, one),
        "n_accepted": (cell_counts, col("count")),
        "n_users": (cell_counts.select("split_name", "user_id").distinct(), one),
        "n_items": (items, one),
        "n_unseen_items": (unseen_items, one),
        "n_leaked": (leaked_ratings, one),
    }
    metric_dfs = (
        df.select("split_name", weight.alias(name))
        for name, (df, weight) in metric_sources.items()
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("split_name").agg(
        *(sum_or_zero(name).alias(name) for name in metric_sources)
    )


def find_index_conflicts(valid_lines: DataFrame) -> DataFrame:
    """Return the ``recipe_id`` and ``item_id`` pairs that violate a one-to-one mapping."""
    mappings = materialise_large(
        valid_lines.groupBy("recipe_id", "item_id").agg(count("*").alias("n_lines"))
    )

    def find_duplicate_keys(key: str, count_column: str) -> DataFrame:
        return materialise_large(
            mappings.groupBy(key)
            .agg(count("*").alias(count_column))
            .filter(col(count_column) > 1)
        )

    flagged = skew_aware_join(
        mappings,
        find_duplicate_keys("recipe_id", "n_items"),
        ["recipe_id"],
        ["item_id"],
        "left",
    )
    flagged = skew_aware_join(
        flagged,
        find_duplicate_keys("item_id", "n_recipes"),
        ["item_id"],
        ["recipe_id"],
        "left",
    )
    conflicts = flagged.dropna(how="all", subset=["n_items", "n_recipes"]).fillna(
        1, ["n_items", "n_recipes"]
    )
    return conflicts.select("recipe_id", "item_id", "n_lines", "n_items", "n_recipes")


def monthly_reach(rating_log: DataFrame) -> DataFrame:
    """Return ratings per month, with approximate monthly and cumulative counts of distinct users and recipes.

    The cumulative counts merge one HyperLogLog sketch per month, so their window has only one row per month.
    """
    events = rating_log.filter(is_valid_rating() & col("rated_at").isNotNull())
    month = trunc(col("rated_at").cast("date"), "month").alias("month_start")
    monthly_sketches = (
        events.select("rating_id", "user_id", "recipe_id", month)
        .distinct()
        .groupBy("month_start")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            hll_sketch_agg("recipe_id", SKETCH_BITS).alias("recipes"),
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_sketches.select(
        "month_start",
        "n_ratings",
        hll_sketch_estimate("users").alias("n_users"),
        hll_sketch_estimate("recipes").alias("n_recipes"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("recipes").over(cumulative_window)).alias(
            "recipes_so_far"
        ),
    )
