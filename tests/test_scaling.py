"""Tests for cluster scalability: pushdown, bounded broadcasts and hot key salting."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.plans import climate, contents, network
from skyledger.warehouse.layout import cluster_by_keys
from skyledger.workspace import get_shared_folder
from tests.comparison import get_physical_plan, collect_sorted_rows


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def flood(spark):
    """Return a skewed DataFrame in which 90% of rows are duplicates of one hot key."""
    key = F.when(F.col("id") % 10 > 0, "hot").when(
        F.col("id") > 0, F.col("id").cast("string")
    )
    return spark.range(0, 6400, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.sql(
        "VALUES ('hot', 1), ('10', 2), ('unused', 3), (NULL, 4) AS t(key, detail)"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(climate.snowpack_by_year(spark, sample_dir))
    for pushed_filter in (
        "EqualTo(element,SNWD)",
        "IsNull(q_flag)",
        "GreaterThan(elevation,3048.0)",
    ):
        assert pushed_filter in plan
    assert "source_file_path" not in plan
    assert "GreaterThanOrEqual(date,1991" in get_physical_plan(
        climate.monthly_normals(spark, sample_dir)
    )


def test_row_level_views_do_not_shuffle_fact_table(spark, sample_dir):
    for view in (contents.valid_observations, contents.observations_enriched):
        assert "hashpartitioning" not in get_physical_plan(view(spark, sample_dir))


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    for ranking in (climate.vacation_top_by_month, network.most_complete_stations):
        plan = get_physical_plan(ranking(spark, sample_dir))
        assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_over_broadcast_limit_uses_sort_merge_join(flood, dimension, how):
    salted_df = join_dimension(flood, dimension, ["key"], how, broadcast_limit_bytes=10)
    # Only the bounded list of hot keys is broadcast, once to each side of the join.
    assert (
        len(re.findall(r"\(\d+\) BroadcastHashJoin", get_physical_plan(salted_df))) == 2
    )
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    assert "SortMergeJoin" not in get_physical_plan(
        join_dimension(flood, dimension, ["key"], how)
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        flood.join(dimension, "key", how)
    )


def test_joins_and_clustering_spread_hot_key_across_partitions(
    flood, dimension, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = join_dimension(flood, dimension, ["key"], broadcast_limit_bytes=10)
    assert largest_partition_share(joined_df) < 0.3
    assert (
        largest_partition_share(
            cluster_by_keys(flood, ["key"], 6400, rows_per_file=800)
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
