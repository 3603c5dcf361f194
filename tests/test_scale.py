"""Query plan behavior when tables are too large to broadcast or keys are skewed."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id, xxhash64

from starmart.catalog import JOBS
from starmart.maintenance.balls import merge_balls
from starmart.operators import joins
from starmart.operators.id_ranges import (
    compute_covering_ranges,
    build_value_range_filter,
)
from starmart.operators.id_sets import IdSet
from starmart.operators.joins import BulkLookup, salted_join, lookup
from starmart.operators.versions import get_latest_per_id
from starmart.plans import facts
from starmart.sources import feed, uploads
from starmart.storage.batch_tables import AppendTable, KeyedTable
from tests.support.faults import settings
from tests.support.results import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import add_file, make_ball, write_tables


@pytest.fixture
def all_large(spark, monkeypatch):
    """Disable broadcast joins and lower the skew thresholds so a few rows make a hot key."""
    monkeypatch.setattr(joins, "ROWS_OF_A_BUSY_KEY", 50)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def executed_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "name",
    [
        "star_schema_refresh",
        "venue_fallback",
        "delivery_quarantine",
        "delivery_corrections_upsert",
        "late_match_rekey",
        "stream_delivery_dedup",
        "stream_wicket_result_join",
        "runs_against_par",
        "batting_scorecard",
        "partnerships",
        "hat_tricks",
        "chase_state",
        "run_milestones",
        "player_recent_form",
        "team_win_streaks",
        "bowling_attack_sets",
    ],
)
@pytest.mark.side_by_side
def test_results_match_sql_without_broadcast_joins(
    spark, messy_dir, many_partitions, all_large, name
):
    assert_matches_sql_definition(JOBS[name](spark, messy_dir), name, messy_dir)


def test_lookup_uses_skew_join_for_hot_key(spark, all_large, executed_plan):
    df = spark.range(0, 60_000, 1, 12).selectExpr("id", "IF(id % 9 > 0, 0, id) AS key")
    lookup_df = spark.range(500).groupBy(expr("id div 2 AS key")).count()
    assert "skew=true" in executed_plan(lookup(df, lookup_df, "key"))


def test_bulk_lookup_avoids_skew_from_duplicate_and_null_keys(
    spark, many_partitions, all_large
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(0, 60_000, 1, 8).selectExpr(key_expr)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = BulkLookup(lookup_df, ["key"]).attach(df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.count("value")
    )
    assert max(row[1] for row in partition_counts.collect()) < 6_000


def test_salted_join_balances_hot_key_across_partitions(
    spark, many_partitions, all_large
):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 1000) AS key"
    )
    lookup_df = spark.range(1_600).selectExpr("id div 2 AS key", "id AS version")
    conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with settings(spark, conf):
        joined_df = salted_join(df, lookup_df, ["key"], F.hash("id"))
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key")
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 40


@pytest.mark.parametrize(
    ("text_length", "join"), [(1, "BroadcastHash"), (1_000, "SortMerge")]
)
def test_broadcast_depends_on_in_memory_size(spark, executed_plan, text_length, join):
    lookup_df = spark.range(1_000).selectExpr(
        "id", f"repeat('x', {text_length}) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert join in executed_plan(
            BulkLookup(lookup_df, ["id"]).attach(spark.range(5_000))
        )


def test_fact_aggregation_uses_one_pruned_scan_and_one_shuffle(
    spark, messy_dir, executed_plan
):
    plan = executed_plan(
        facts.aggregate_player_match_stats(feed.deliveries(spark, messy_dir))
    )
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert "venue" not in plan


@pytest.fixture
def feed_scans(spark, monkeypatch):
    """Return an accumulator that counts delivery feed rows read by any Spark job."""
    rows_read = spark.sparkContext.accumulator(0)
    read_feed = feed.deliveries

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_instrumented_feed(spark, data_dir):
        df = read_feed(spark, data_dir)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(feed, "deliveries", read_instrumented_feed)
    return rows_read


def test_current_balls_uses_one_shuffle(spark, messy_dir, executed_plan):
    assert (
        executed_plan(feed.current_balls(spark, messy_dir, "striker")).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "name",
    ["innings_totals", "chase_state", "partnerships", "hat_tricks", "run_milestones"],
)
def test_report_scans_feed_at_most_twice(
    spark, messy, messy_dir, feed_scans, name, limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        JOBS[name](spark, messy_dir).collect()
    assert 1 <= feed_scans.value / len(messy["raw_deliveries"]) <= 2


def test_merge_scans_batch_ids_once(spark, messy, messy_dir, tmp_path, feed_scans):
    table = feed.current_ball_table(spark, str(tmp_path), "striker")
    merge_balls(table, "first", feed.read_table(spark, messy_dir, "raw_deliveries"))
    merge_balls(table, "second", feed.deliveries(spark, messy_dir))
    # One scan for the IDs, one for balls with duplicate IDs and one for the remaining balls.
    assert 1 <= feed_scans.value / len(messy["raw_deliveries"]) <= 3


def test_reports_use_materialized_balls_unless_stale(
    spark, messy, tmp_path, feed_scans
):
    data_dir = write_tables(tmp_path, **messy)
    JOBS["delivery_corrections_upsert"](spark, data_dir, output_dir=data_dir)
    assert_matches_sql_definition(
        JOBS["chase_state"](spark, data_dir), "chase_state", data_dir
    )
    assert feed_scans.value == 0
    add_file(data_dir, "raw_deliveries", [make_ball(12_345, match_id=999)])
    assert_matches_sql_definition(
        JOBS["innings_totals"](spark, data_dir), "innings_totals", data_dir
    )


def test_duplicates_are_partially_aggregated_before_shuffle(spark, executed_plan):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 7, id) AS id", "id AS version"
    )
    latest_df = get_latest_per_id(
        df.withColumn("value", col("version")), "id", "version", ["value"]
    )
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*partial_max_by", executed_plan(latest_df)
    )
    assert latest_df.count() == 40_000 and collect_sorted_rows(
        latest_df.filter("id = 7")
    ) == [(7, 59_997)]


def test_keyed_table_read_spreads_hot_key_across_partitions(
    spark, tmp_path, many_partitions, all_large
):
    table = KeyedTable(spark, str(tmp_path), {"key": "bigint"}, ["key"])
    table.commit(
        "first", spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    )
    table.commit("second", spark.range(100, 200).toDF("key"))
    hot_key_counts = (
        table.read().groupBy(spark_partition_id()).agg(count_if(col("key") == 7))
    )
    assert max(count for _, count in hot_key_counts.collect()) < 6_000


@pytest.mark.parametrize("name", ["season_leaderboards", "team_best_eleven"])
def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir, executed_plan, name):
    lines = executed_plan(JOBS[name](spark, messy_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_read_around_skips_data_between_distant_ids(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"}, "id")
    for start in range(0, 1_000_000, 200_000):
        table.commit(str(start), spark.range(start, start + 200_000).repartition(4))
    matched_df = table.read_around(
        spark.createDataFrame([(5,), (None,), (999_990,)], "id bigint")
    )
    assert collect_sorted_rows(matched_df) == [(5,), (999_990,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_split_rescans_only_files_in_duplicate_id_ranges(spark, tmp_path):
    for ids in ([1, 2, 2, None, None], range(5_000, 6_000)):
        add_file(tmp_path, "raw_deliveries", [make_ball(n) for n in ids])
    df = feed.deliveries(spark, str(tmp_path)).select("delivery_id")
    duplicates_df, remaining_df = IdSet.repeated(df, "delivery_id").split(df)
    assert collect_sorted_rows(duplicates_df) == [(2,), (2,)]
    assert collect_sorted_rows(remaining_df) == [
        (n,) for n in (None, None, 1, *range(5_000, 6_000))
    ]
    scan = (
        duplicates_df._jdf.queryExecution()
        .executedPlan()
        .inputPlan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numOutputRows").value() == 5


def test_split_skips_rescan_without_duplicate_ids(spark, tmp_path):
    add_file(tmp_path, "raw_deliveries", [make_ball(1), make_ball(2), make_ball(None)])
    df = feed.deliveries(spark, str(tmp_path))
    duplicates_df, remaining_df = IdSet.repeated(df, "delivery_id").split(df)
    assert duplicates_df.inputFiles() == [] and collect_sorted_rows(
        remaining_df
    ) == collect_sorted_rows(df)


def test_sparse_ids_are_covered_by_bounded_number_of_ranges(spark):
    boundary_ids = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id bigint")
    ids = spark.range(30_000).select(xxhash64("id").alias("id")).union(boundary_ids)
    assert len(compute_covering_ranges(ids.select("id", "id"))) <= 32
    assert ids.filter(build_value_range_filter("id", ids)).count() == 30_002


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_uploaded_text_is_shuffled_once(spark, messy_dir, capsys, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        uploads.read_latest_chunks(spark, messy_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(
            "chunk#" in columns or "file_text#" in columns for columns in shuffle_inputs
        )
        == 1
    )
