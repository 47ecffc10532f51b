"""Tests that the skew-handling utilities return exact results and distribute work across partitions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthroll.functions.sql import with_columns, over
from hearthroll.queries.index import all_queries
from hearthroll.scale.components import label_components
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.ranking import with_row_numbers_from_slices, sort_into_slices
from hearthroll.scale.scratch import materialize, scratch_scope, get_checkpoint_folder
from hearthroll.storage import Location
from tests.comparing import assert_same_rows, query_expected_rows

QUERIES = all_queries()


@pytest.fixture
def as_on_a_cluster(set_conf):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 3 = 0 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(24_000).selectExpr("id AS src_row", key_expr)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def largest_partition_share(df, column):
    sizes = [row["count"] for row in df.groupBy(column).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_distributes_hot_keys(spark, skewed, as_on_a_cluster):
    lookup_df = spark.range(-2, 3000).selectExpr("nullif(id, -2) AS key", "id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert_same_rows(
        joined_df,
        with_columns(
            skewed, value="CASE WHEN key IS NULL THEN -2 WHEN key < 3000 THEN key END"
        ),
    )
    assert largest_partition_share(joined_df, spark_partition_id()) < 0.25


def test_row_numbers_are_exact_when_groups_span_slices(skewed, as_on_a_cluster):
    scored_df = with_columns(skewed, score="nullif(pmod(hash(src_row), 7), 0)")
    sliced_df = sort_into_slices(scored_df, ["key"], ["score", "src_row"])
    expected_df = with_columns(
        scored_df,
        group_size=f"count(*) {over(['key'])}",
        row_no=f"row_number() {over(['key'], 'score NULLS LAST, src_row')}",
    )
    assert_same_rows(with_row_numbers_from_slices(sliced_df, ["key"]), expected_df)
    assert largest_partition_share(sliced_df, "_slice") < 0.2


@pytest.mark.parametrize("edges_per_chunk", [1, 1000])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, as_on_a_cluster, edges_per_chunk
):
    nodes = random.Random(3).sample(range(10_000), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    isolated = nodes[390:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        (isolated[0], isolated[0]),
    ]
    components_df = label_components(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(edges + edges[:9], "a bigint, b bigint"),
        edges_per_chunk,
    )
    groups = [chain, star, *([node] for node in isolated)]
    assert_same_rows(
        components_df,
        [
            {"node": n, "root": min(group), "size": len(group)}
            for group in groups
            for n in group
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "site_reports",
        "staff_workload",
        "staff_teams",
        "link_duplicate_clients",
        "referral_attribution",
        "dropped_duplicates",
        "program_name_variants",
        "stream_enrollment_report",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, data_dir, as_on_a_cluster, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), query_expected_rows(data_dir, name)
    )


@pytest.mark.parametrize(
    "name",
    ["enrollment_report", "run_audit", "tab_overlap", "mask_rule_impact", "tab_counts"],
)
def test_plans_avoid_python_udfs_and_non_equi_joins(spark, data_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert not [
        operator
        for operator in ("Python", "Arrow", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]


def test_routing_shuffles_once_after_partial_deduplication(spark, data_dir, capsys):
    plan = get_query_plan(QUERIES["route_by_rules"](spark, data_dir), capsys)
    post_shuffle, pre_shuffle = plan.split("Exchange ")
    assert "Partial" in pre_shuffle and "Join" not in post_shuffle
    assert "first_name" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "probe").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_removes_only_its_own_temp_dirs(spark, tmp_path):
    outer_df = materialize(spark.range(3), "probe")
    with scratch_scope():
        file = Location(spark, materialize(outer_df, "probe").inputFiles()[0])
        assert file.exists()
    assert not file.exists() and outer_df.count() == 3
    Location(spark, str(tmp_path)).release_temporary_folder()
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
