"""Evaluation metrics for predictions and recommendations."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    ceil,
    col,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from tastemesh.functions.numeric import absolute_error, sum_or_zero
from tastemesh.operators.cell_model import predict_cells
from tastemesh.operators.known_ratings import strongest_evidence_for_rated
from tastemesh.operators.prediction import weighted_mean
from tastemesh.operators.ratings import (
    RATING_KEYS,
    is_valid_rating,
    get_latest_records,
    get_latest_ratings,
    build_rating_vectors,
    with_user_columns,
)
from tastemesh.storage.scratch import materialise, temporary_tables

MAX_SPREAD = 5

# Backtest quarters concurrently, since the early ones are too small to saturate a cluster.
MAX_CONCURRENT_BACKTESTS = 4

_BACKTEST_SCHEMA = (
    "quarter_start DATE, n_history BIGINT, n_tests BIGINT, n_predicted BIGINT, "
    "rmse DOUBLE, mae DOUBLE, baseline_rmse DOUBLE"
)


def error_metrics(count_as: str = "n_predicted") -> list[Column]:
    """Return the count, ``rmse`` and ``mae`` aggregates over ``abs_error``. Nulls are ignored."""
    error = col("abs_error")
    return [
        count(error).alias(count_as),
        sqrt(avg(error * error)).alias("rmse"),
        avg(error).alias("mae"),
    ]


def _union_ratings_and_errors(
    ratings: DataFrame, errors: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Union ratings and errors so that a single aggregation covers both without a join."""
    return ratings.select(*group_columns, "rating").unionByName(
        errors.select(*group_columns, "abs_error"), allowMissingColumns=True
    )


def overall_error(ratings: DataFrame, errors: DataFrame) -> DataFrame:
    """Return a single row with the rating count, prediction count, RMSE and MAE."""
    return _union_ratings_and_errors(ratings, errors, []).agg(
        count("rating").alias("n_ratings"), *error_metrics()
    )


def error_per_user(
    ratings: DataFrame, errors: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return counts and error metrics for each user in ``ratings``, including users with no predictions."""
    per_user = _union_ratings_and_errors(ratings, errors, ["user_id"]).groupBy(
        "user_id"
    )
    return per_user.agg(
        count("rating").alias("n_rated"), *error_metrics(), *extra_aggs
    ).filter(col("n_rated") > 0)


def error_by_spread(ratings: DataFrame, errors: DataFrame) -> DataFrame:
    """Return error metrics for users grouped by the difference between their highest and lowest rating."""
    spread = ceil(least(F.max("rating") - F.min("rating"), lit(MAX_SPREAD))).cast("int")
    n_predicted = col("n_predicted")
    return (
        error_per_user(ratings, errors, spread.alias("spread"))
        .groupBy("spread")
        .agg(
            count("*").alias("n_users"),
            F.sum("n_rated").alias("n_ratings"),
            F.sum(n_predicted).alias("n_predicted"),
            sqrt(
                try_divide(F.sum(col("rmse") ** 2 * n_predicted), F.sum(n_predicted))
            ).alias("rmse"),
            try_divide(F.sum(col("mae") * n_predicted), F.sum(n_predicted)).alias(
                "mae"
            ),
        )
    )


def union_with_labels(
    label_column: str, results: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union results that share a schema, recording each result's key in ``label_column``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_column), "*") for name, df in results.items()),
    )


def create_parameter_grid(
    spark: SparkSession, name: str, values: Sequence[int]
) -> DataFrame:
    """Create one row per parameter value, so that a sweep also reports values with no results."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def error_sweep(
    evidence: DataFrame, name: str, conditions: Mapping[int, Column]
) -> DataFrame:
    """Compute the overall error for several parameter values in a single pass over the evidence.

    ``conditions`` maps each value to a predicate that selects the evidence to include.
    """
    errors = [
        struct(
            lit(value).alias(name),
            absolute_error(
                weighted_mean(when(condition, col("similarity"))), F.max("truth")
            ).alias("abs_error"),
        )
        for value, condition in conditions.items()
    ]
    per_rating = (
        evidence.groupBy(*RATING_KEYS)
        .agg(array(*errors).alias("errors"))
        .select(inline("errors"))
    )
    parameter_grid = create_parameter_grid(
        evidence.sparkSession, name, list(conditions)
    )
    return (
        per_rating.unionByName(parameter_grid, allowMissingColumns=True)
        .groupBy(name)
        .agg(*error_metrics())
    )


def error_by_neighbour_count(vectors: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute the overall error using only the ``k`` most similar neighbours, for each ``k`` in ``k_values``."""
    evidence = strongest_evidence_for_rated(vectors, max(k_values))
    return error_sweep(evidence, "k", {k: col("place") <= k for k in k_values})


def held_out_error(training: DataFrame, held_out: DataFrame, by: str) -> DataFrame:
    """Fit centred similarities on ``training`` and return the error on ``held_out``, grouped by the ``by`` column."""
    predictions = predict_cells(build_rating_vectors(training, centred=True), held_out)
    scored = held_out.join(predictions, RATING_KEYS, "left").withColumn(
        "abs_error", absolute_error("prediction", "rating")
    )
    return scored.groupBy(by).agg(count("*").alias("n_ratings"), *error_metrics())


def error_by_quarter(rating_log: DataFrame) -> DataFrame:
    """Backtest each quarter of a rating log by training on earlier quarters, with each user's mean as the baseline."""
    spark = rating_log.sparkSession
    quarter = trunc(col("rated_at").cast("date"), "quarter").alias("quarter")
    quarterly_ratings = rating_log.filter(
        is_valid_rating() & col("rated_at").isNotNull()
    ).select(quarter, *RATING_KEYS, "rating_id", "rating")
    quarterly_ratings = materialise(
        get_latest_records(quarterly_ratings, ["quarter", *RATING_KEYS], "rating_id")
    )

    def backtest_quarter(quarter_start: date) -> tuple:
        with temporary_tables(spark):
            history = build_rating_vectors(
                get_latest_ratings(
                    quarterly_ratings.filter(col("quarter") < quarter_start)
                ),
                centred=True,
            )
            test_ratings = quarterly_ratings.filter(col("quarter") == quarter_start)
            scored = with_user_columns(
                test_ratings,
                history.groupBy("user_id").agg(avg("rating").alias("own_mean")),
                "left",
            )
            scored = scored.join(
                predict_cells(history, test_ratings), RATING_KEYS, "left"
            )
            baseline_error = when(
                col("prediction").isNotNull(), absolute_error("own_mean", "rating")
            )
            metrics = [count("*"), *error_metrics(), sqrt(avg(baseline_error**2))]
            scored = scored.withColumn(
                "abs_error", absolute_error("prediction", "rating")
            )
            return quarter_start, history.count(), *scored.agg(*metrics).first()

    quarter_starts = [
        row.quarter for row in quarterly_ratings.select("quarter").distinct().collect()
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_BACKTESTS) as pool:
        return spark.createDataFrame(
            list(pool.map(backtest_quarter, sorted(quarter_starts))), _BACKTEST_SCHEMA
        )


def recommendations_by_popularity(
    ratings: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Summarise recommendations by popularity ``tier``: a recipe's rating count rounded down to a power of two."""
    recommendation_counts = recommendations.groupBy("recipe_id").agg(
        count("*").alias("n_offers")
    )
    recipes = (
        ratings.groupBy("recipe_id")
        .count()
        .join(recommendation_counts, "recipe_id", "left")
    )
    tier = call_function("shiftleft", lit(1).cast("bigint"), length(F.bin("count")) - 1)
    tiers = recipes.groupBy(tier.alias("tier")).agg(
        count("*").alias("n_recipes"),
        count("n_offers").alias("n_offered"),
        sum_or_zero("n_offers").alias("n_offers"),
    )
    return tiers.withColumn(
        "offer_share",
        try_divide("n_offers", F.sum("n_offers").over(Window.partitionBy())),
    )


def hit_rates(
    recommendations: DataFrame, held_out: DataFrame, list_lengths: Sequence[int]
) -> DataFrame:
    """Compute the number and share of users whose held-out recipe is in their first ``top_n`` recommendations."""
    held_out_ranks = held_out.select(*RATING_KEYS).join(
        recommendations.select(*RATING_KEYS, "place"), RATING_KEYS, "left"
    )
    hits = [
        struct(
            lit(n).alias("top_n"),
            sum_or_zero((col("place") <= n).cast("int")).alias("n_hits"),
        )
        for n in list_lengths
    ]
    totals = held_out_ranks.agg(
        count("*").alias("n_users"), array(*hits).alias("hits")
    ).select("n_users", inline("hits"))
    return totals.select(
        "top_n", "n_users", "n_hits", try_divide("n_hits", "n_users").alias("hit_rate")
    )
