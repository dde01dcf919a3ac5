from pyspark.sql import functions as F

from skyledger.llm.skew import salted_join
from tests.comparison import collect_sorted_rows


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 900
    )
