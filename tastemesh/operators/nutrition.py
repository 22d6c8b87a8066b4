"""Build recipe feature vectors from nutrition values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    forall,
    lit,
    posexplode,
    size,
    stddev_pop,
    when,
)

from tastemesh.functions.numeric import is_finite
from tastemesh.functions.text import with_pushdown_barrier
from tastemesh.functions.vectors import divide_or_zero, entries, norm

# Calories, then fat, sugar, sodium, protein, saturated fat and carbohydrates as a percentage of daily value.
N_NUTRIENTS = 7


def has_valid_nutrition() -> Column:
    """Return whether ``nutrition`` holds exactly seven values, all finite."""
    return (size("nutrition") == N_NUTRIENTS) & forall("nutrition", is_finite)


def filter_valid_nutrition(recipes: DataFrame) -> DataFrame:
    return recipes.filter(has_valid_nutrition()).select("recipe_id", "nutrition")


def explode_nutrition(df: DataFrame) -> DataFrame:
    """Explode ``nutrition`` into one row per ``feature``, numbered from 1, with its ``amount``."""
    exploded = df.select("*", posexplode("nutrition").alias("feature", "amount"))
    return exploded.withColumn("feature", col("feature") + 1).drop("nutrition")


def standardise_nutrition(recipes: DataFrame) -> DataFrame:
    """Convert valid nutrition to a ``vector`` of z-scores, so that calories do not dominate the other features."""
    valid_recipes = filter_valid_nutrition(recipes)
    amounts = entries("nutrition", N_NUTRIENTS)
    stats = valid_recipes.agg(
        *(
            array(avg(amount), when(F.min(amount) < F.max(amount), stddev_pop(amount)))
            for amount in amounts
        )
    ).first()
    z_scores = (
        (amount - mean) / stddev if stddev else lit(0.0)
        for amount, (mean, stddev) in zip(amounts, stats)
    )
    return valid_recipes.select(
        "recipe_id", with_pushdown_barrier(array(*z_scores)).alias("vector")
    )


def normalise_nutrition(recipes: DataFrame) -> DataFrame:
    """Scale standardised nutrition to unit length, so that dot products are cosines. Zero vectors stay zero."""
    standardised = standardise_nutrition(recipes).withColumn(
        "length", norm("vector", N_NUTRIENTS)
    )
    return standardised.select(
        "recipe_id", divide_or_zero("vector", "length", N_NUTRIENTS).alias("vector")
    )
