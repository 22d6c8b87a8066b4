"""Tables that are small on disk but large in memory are not broadcast."""

from fractions import Fraction

from pyspark.sql.functions import array, explode, lit, sequence

from tastemesh.operators import set_similarity
from tastemesh.operators.lsh import BandingScheme, attach_signatures
from tastemesh.operators.similarity import compute_cosine_pairs
from tastemesh.plans.inputs import load_raw_vectors
from tastemesh.settings import configured
from tastemesh.storage.scratch import materialise
from tastemesh.storage.sizes import is_broadcastable
from tests.support import create_df


def test_size_estimate_includes_generator_rows(spark):
    df = materialise(spark.range(10_000))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        exploded_df = df.select("id", explode(array(*["id"] * 10)))
        assert is_broadcastable(exploded_df) and is_broadcastable(
            df.selectExpr("stack(2, id, -id)")
        )
        assert not is_broadcastable(exploded_df.select("*", explode(lit([1, 2]))))
        assert not is_broadcastable(df.select(explode(sequence(lit(0), "id"))))


def test_large_compressible_table_is_not_broadcastable(spark):
    assert not is_broadcastable(materialise(spark.range(2_000_000).select(lit(7))))


def test_lsh_join_broadcasts_with_two_bands_but_not_forty(spark, data_root):
    vectors_with_signatures = attach_signatures(
        load_raw_vectors(spark, f"{data_root}/sf0.1"), 40
    )

    def get_bucket_join_plan(n_bands):
        plan = (
            compute_cosine_pairs(
                vectors_with_signatures, BandingScheme(40, n_bands).match
            )
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
        )
        (join_line,) = (
            line for line in plan.splitlines() if "Join" in line and "band_key" in line
        )
        return join_line

    assert "BroadcastHashJoin" in get_bucket_join_plan(2)
    assert "SortMergeJoin" in get_bucket_join_plan(40)


def test_exploded_set_join_keys_are_not_broadcastable(spark, monkeypatch):
    join_inputs = []
    original_join = set_similarity.join_in_tiles
    monkeypatch.setattr(
        set_similarity,
        "join_in_tiles",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    rows = [
        (recipe, str(ingredient))
        for recipe in range(9)
        for ingredient in range(recipe, recipe + 12)
    ]
    set_similarity.find_similar_sets(
        create_df(spark, rows, "recipe_id BIGINT, ingredient STRING"), Fraction(4, 5)
    )
    assert "key" in join_inputs[0].columns and not is_broadcastable(join_inputs[0])
