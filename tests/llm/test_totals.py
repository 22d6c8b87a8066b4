from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tastemesh.llm.totals import with_exclusive_prefix_sum
from tastemesh.settings import configured
from tastemesh.storage.scratch import materialise
from tests.support import collect_tuples

SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_prefix_sums_have_no_gaps_and_duplicate_rows_are_spread_across_partitions(
    spark,
):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    columns = {
        "group": skewed_key % 3,
        "draw": xxhash64(skewed_key),
        "size": skewed_key % 5 + 1,
    }
    df = materialise(spark.range(4000).withColumns(columns))
    with configured(spark, SIXTEEN_PARTITIONS_CONF):
        result = with_exclusive_prefix_sum(
            df, "group", "draw", "id", col("size"), "start"
        )
        result = sorted(
            collect_tuples(
                result, "group", "draw", "start", "size", spark_partition_id()
            )
        )

    assert len(result) == 4000
    for group in range(3):
        starts, sizes = zip(
            *(
                (start, size)
                for group_id, _, start, size, _ in result
                if group_id == group
            )
        )
        assert list(starts) == list(accumulate(sizes[:-1], initial=0))
    assert (
        max(Counter(partition_id for *_, partition_id in result).values())
        < 1.5 * 4000 / 16
    )
