"""Test the physical plan properties that determine whether queries scale on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from placefeed import storage
from placefeed.catalog import QUERIES
from placefeed.operators.communities import find_communities
from placefeed.operators.graphs import (
    symmetrize_edges,
    connected_components,
    page_rank,
    propagate_labels,
    find_roots,
)
from placefeed.operators.records import from_offsets
from placefeed.operators.skew import relabel_salted
from placefeed.plans.network.mentions import build_mention_graph
from placefeed.sources.files import read_table
from placefeed.sources.topics import stored_topic
from placefeed.streaming.consume.preview import preview_rows


def plan_of(rows):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def written(monkeypatch):
    """Capture each DataFrame that a query writes through `storage.write_folder`."""
    written_dfs = []
    original_write = storage.write_folder

    def record_and_write(rows, *args):
        written_dfs.append(rows)
        return original_write(rows, *args)

    monkeypatch.setattr(storage, "write_folder", record_and_write)
    return written_dfs


@pytest.fixture
def large_table_limits(spark):
    """Simulate large tables by disabling auto-broadcast and lowering skew thresholds to a few KB."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


def test_payloads_are_parsed_once_and_never_shuffled(spark, data_dir):
    plan = plan_of(preview_rows(stored_topic(data_dir).read(spark)))
    assert plan.count("from_json") == 1
    assert "EqualTo(topic,tweets)" in plan and "Exchange" not in plan


def test_time_range_and_country_filters_are_pushed_down(spark, data_dir):
    interval_plan = plan_of(QUERIES["topic_interval"](spark, data_dir))
    assert (
        "GreaterThanOrEqual(msg_time" in interval_plan
        and "LessThan(msg_time" in interval_plan
    )
    assert "EqualTo(place.country_code,UA)" in plan_of(
        QUERIES["region_posts"](spark, data_dir)
    )


def test_starting_offset_and_id_filters_are_pushed_down(spark, data_dir):
    records_df = stored_topic(data_dir).read(spark).where(from_offsets({0: 17}))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,17\)", plan_of(records_df)
    )
    most_answered_plan = plan_of(QUERIES["most_answered_posts"](spark, data_dir))
    assert re.search(r"PushedFilters: .*In\(id, ", most_answered_plan)


def test_box_fanout_uses_equi_join(spark, data_dir, written):
    QUERIES["box_fanout"](spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", plan_of(written[0])
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_hashtags",
        "daily_sentiment",
        "track_rule_hits",
        "top_link_hosts",
        "volume_spikes",
        "population_flows",
        "border_check",
        "posts_by_nearest_town",
        "approx_country_overlap",
        "consumer_lag",
        "width_sizing",
    ],
)
def test_reports_prune_columns_and_use_only_equi_joins(spark, data_dir, written, name):
    result_df = QUERIES[name](spark, data_dir)
    for plan in map(plan_of, [*written, result_df]):
        assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
        assert not re.search("ReadSchema: .*(place_type|followers_count|symbols)", plan)


def test_mention_graph_prunes_author_struct_to_screen_name(spark, data_dir, written):
    build_mention_graph(read_table(spark, data_dir, "post_archive"))
    assert "author:struct<screen_name:string>," in plan_of(written[0])


def test_top_hashtags_parses_timestamps_once_and_applies_rank_limit_before_shuffle(
    spark, data_dir
):
    plan = plan_of(QUERIES["top_hashtags"](spark, data_dir))
    assert plan.count("gettimestamp") == 1 and "row_number(), 10, Partial" in plan


def test_sentiment_scoring_does_not_shuffle_text(spark, data_dir):
    plan = plan_of(QUERIES["daily_sentiment"](spark, data_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("name", ["approx_frequent_terms", "lexicon_growth"])
def test_text_is_shuffled_only_after_filtering_join(spark, data_dir, written, name):
    result_df = QUERIES[name](spark, data_dir)
    for plan in map(plan_of, [*written, result_df]):
        for plan_after_scan in re.split(r"\) Scan parquet", plan)[1:]:
            assert not re.search(
                r"\) Exchange\nInput .*text#", plan_after_scan.partition("Join")[0]
            )


@pytest.mark.usefixtures("large_table_limits")
@pytest.mark.parametrize("algorithm", ["labels", "communities"])
def test_aqe_splits_skewed_join_on_hub_node(spark, monkeypatch, algorithm):
    class SkewJoinDetected(Exception):
        pass

    def raise_on_skew_join(rows, *args, original_write=storage.write_folder):
        rows.toArrow()
        if "skew=true" in plan_of(rows):
            raise SkewJoinDetected
        return original_write(rows, *args)

    star_df = spark.range(1, 60_000).selectExpr(
        "0L AS source", "id AS target", "1 AS weight"
    )
    edges_df = storage.materialize(symmetrize_edges(star_df))
    monkeypatch.setattr(storage, "write_folder", raise_on_skew_join)
    with pytest.raises(SkewJoinDetected):
        if algorithm == "labels":
            propagate_labels(
                spark.range(1).selectExpr("id AS node", "'x' AS label"), edges_df
            )
        else:
            find_communities(edges_df)


def test_find_communities_does_not_broadcast_graph(spark, written):
    chain_df = spark.range(7).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    members_df = find_communities(storage.materialize(symmetrize_edges(chain_df)))
    for df in [*written, members_df]:
        df.toArrow()
        assert "Broadcast" not in plan_of(df)


@pytest.mark.usefixtures("large_table_limits")
def test_aqe_splits_skewed_join_on_hot_parent_key(spark, written):
    star_df = (
        spark.range(1, 100_000).toDF("node").withColumn("parent", lit(0).cast("long"))
    )
    find_roots(star_df)
    pointer_jump_df = written[-1]
    pointer_jump_df.toArrow()
    assert "skew=true" in plan_of(pointer_jump_df)


@pytest.mark.usefixtures("large_table_limits")
def test_salting_distributes_hot_label_across_tasks_without_aqe(spark):
    rows = spark.range(30_000).selectExpr(
        "id AS node", "if(id < 20000, 0, id) AS label"
    )
    mapping_df = spark.range(2).selectExpr("id * 20000", "-1 - id")
    with storage.settings_where_unset(spark, {"spark.sql.adaptive.enabled": "false"}):
        relabelled_df = relabel_salted(rows, mapping_df, "label")
        result_pdf = relabelled_df.withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf.sort_values("node").label.tolist() == [-1] * 20_000 + [
        -2,
        *range(20_001, 30_000),
    ]
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 4


@pytest.mark.usefixtures("large_table_limits")
def test_giant_component_uses_salted_join_keys(spark, written):
    star_df = spark.range(5000).selectExpr("5000L AS source", "id AS target")
    assert connected_components(star_df).groupBy("component").count().collect() == [
        (0, 5000)
    ]
    plans = "".join(map(plan_of, written))
    join_keys = re.findall(
        r"Left keys .*(?=\nRight keys .*\nJoin type: LeftOuter)", plans
    )
    assert join_keys and all("salt" in key for key in join_keys)


@pytest.mark.parametrize("name_bytes, salted", [(4, False), (400, True)])
def test_connected_components_salts_only_above_broadcast_threshold(
    spark, written, name_bytes, salted
):
    star_df = spark.range(100).selectExpr(
        "'' AS source", f"lpad(id, {name_bytes}, '0') AS target"
    )
    components_df = connected_components(star_df, broadcast_bytes=10_000)
    assert components_df.groupBy("component").count().collect() == [("", 100)]
    assert ("salt#" in "".join(map(plan_of, written))) == salted


@pytest.mark.usefixtures("large_table_limits")
def test_page_rank_does_not_reshuffle_partitioned_edges(spark, monkeypatch):
    plans, original_write = [], storage.write_folder

    def explain_and_write(rows, *args):
        plans.append(plan_of(rows))
        return original_write(rows, *args)

    monkeypatch.setattr(storage, "write_folder", explain_and_write)
    nodes_df = spark.range(100).toDF("node")
    page_rank(
        nodes_df,
        nodes_df.selectExpr("node source", "node div 2 target", "1 weight"),
        iterations=2,
    )
    edge_shuffles = re.findall(
        r"\) Exchange\nInput .*share#.*\nArguments: .*", plans[-1]
    )
    assert edge_shuffles and all(
        "REPARTITION_BY_COL" in shuffle for shuffle in edge_shuffles
    )
