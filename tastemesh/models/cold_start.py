"""Predict a recipe's mean rating from its content, before anyone has rated it."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tastemesh.functions.vectors import entries
from tastemesh.operators.nutrition import (
    N_NUTRIENTS,
    has_valid_nutrition,
    standardise_nutrition,
)
from tastemesh.operators.ratings import compute_recipe_statistics
from tastemesh.storage.scratch import materialise_with_metrics

# Tags and ingredients are hashed into this many features, which fixes the size of the model.
N_HASHED_FEATURES = 2**15

# A recipe with this many ratings gets a sample weight of 0.5. The weight approaches 1 as the count grows.
SHRINKAGE_PRIOR_COUNT = 3


def build_content_features(recipes: DataFrame, ingredient_sets: DataFrame) -> DataFrame:
    """Add ``features`` to each recipe: standardised log nutrition, tags and ingredients. Missing values default to 0."""
    log_nutrition = array(
        *(log1p(F.abs(amount)) for amount in entries("nutrition", N_NUTRIENTS))
    )
    nutrition = standardise_nutrition(
        recipes.filter(has_valid_nutrition()).withColumn("nutrition", log_nutrition)
    )
    tags = recipes.select(
        "recipe_id",
        explode(array_compact("tags")).alias("word"),
        lit("tag").alias("kind"),
    )
    terms = tags.union(
        ingredient_sets.select("recipe_id", "ingredient", lit("ingredient"))
    )
    # Hash before collecting to bound the size of each recipe's set, regardless of its ingredient count.
    term_hashes = terms.groupBy("recipe_id").agg(
        collect_set(F.hash("kind", "word") % 2**18).alias("codes")
    )
    raw_features = (
        recipes.join(nutrition, "recipe_id", "left")
        .join(term_hashes, "recipe_id", "left")
        .withColumn(
            "vector", array_to_vector(coalesce("vector", lit([0.0] * N_NUTRIENTS)))
        )
        .withColumn("codes", coalesce("codes", array()))
    )
    stages = [
        VectorSizeHint(inputCol="vector", size=N_NUTRIENTS, handleInvalid="optimistic"),
        HashingTF(
            inputCol="codes",
            outputCol="words",
            numFeatures=N_HASHED_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["vector", "words"], outputCol="features"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(raw_features)
        .transform(raw_features)
        .select(*recipes.columns, "features")
    )


def predict_from_content(
    ratings: DataFrame,
    recipes: DataFrame,
    ingredient_sets: DataFrame,
    cutoff: date,
    penalty: float = 50.0,
) -> DataFrame:
    """Fit a ridge regression to the recipes submitted before ``cutoff``, and predict those submitted on or after it.

    The held-out recipes' ``n_ratings`` and ``mean_rating`` are returned for evaluation only.
    """
    recipe_stats = compute_recipe_statistics(ratings).select(
        "recipe_id", "n_ratings", "mean_rating"
    )
    n_ratings = col("n_ratings")
    is_train = (col("submitted") < cutoff) & (n_ratings > 0)
    features = build_content_features(
        recipes.filter(col("submitted").isNotNull()), ingredient_sets
    )
    examples, train_metrics = materialise_with_metrics(
        features.select(
            "recipe_id", "submitted", col("features").alias("features", metadata={})
        )
        .join(recipe_stats, "recipe_id", "left")
        .fillna({"n_ratings": 0})
        .withColumn("trust", n_ratings / (n_ratings + SHRINKAGE_PRIOR_COUNT)),
        weight=F.sum(when(is_train, col("trust"))),
        mean=avg(when(is_train, col("mean_rating"))),
        spread=stddev_pop(when(is_train, col("mean_rating"))),
    )
    holdout = examples.filter(col("submitted") >= cutoff)
    if train_metrics["spread"]:
        # MLlib averages the loss and scales the label, so rescale the penalty to the equivalent regParam.
        regression = LinearRegression(
            labelCol="mean_rating",
            weightCol="trust",
            regParam=penalty * train_metrics["spread"] / train_metrics["weight"],
            standardization=False,
            solver="l-bfgs",
            maxIter=40,
            tol=1e-4,
        )
        holdout = regression.fit(examples.filter(is_train)).transform(holdout)
    else:
        holdout = holdout.withColumn("prediction", lit(train_metrics["mean"] or 0.0))
    return holdout.select("recipe_id", "n_ratings", "mean_rating", "prediction")
