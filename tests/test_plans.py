"""Test the physical plan properties that determine whether queries scale to large tables."""

import re
from datetime import date
from itertools import takewhile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tieout.catalog import QUERIES
from tieout.errors import WorkspaceError
from tieout.ledgers import Ledgers
from tieout.operators import joins
from tieout.operators.compare import reconcile
from tieout.rules import DEFAULT_RULES
from tieout.sources.feeds import FEEDS
from tieout.sources.tables import TableFolder
from tieout.workspace import get_checkpoint_dir


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_business_date_filter_is_pushed_down_to_scans(spark, small_dir, plan_of):
    ledgers = Ledgers(TableFolder(spark, small_dir), DEFAULT_RULES, [date(2023, 3, 24)])
    plan = plan_of(ledgers.by_instrument.select("instrument_code", "diff"))
    assert "EqualTo(as_of_date,2023-03-24)" in plan
    assert "StringEndsWith(file_name,_230324_POSITIONS.TXT)" in plan
    assert "description" not in plan and "posted_at" not in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_multi_date_filter_is_pushed_down_to_each_feed_scan(
    spark, small_dir, plan_of, feed
):
    parsed_df = TableFolder(spark, small_dir).parsed(
        feed, [date(2023, 3, 23), date(2023, 3, 24)]
    )
    predicates = (
        f"StringEndsWith(file_name,_2303{day}_{feed.ending})" for day in (23, 24)
    )
    assert f"Or({','.join(predicates)})" in plan_of(parsed_df)


@pytest.mark.parametrize(
    "name", ["fund_breaks", "managed_breaks", "missing_at_custodian", "missing_in_book"]
)
def test_first_terms_aggregation_runs_after_semi_or_anti_join(
    spark, small_dir, plan_of, name
):
    nodes = re.findall(
        r"^(\W*)(\w.*)$", plan_of(QUERIES[name](spark, small_dir)), re.MULTILINE
    )
    min_by_indices = [
        i for i, (_, node) in enumerate(nodes) if "partial_min_by" in node
    ]
    assert min_by_indices
    for i in min_by_indices:
        descendants = takewhile(
            lambda node, root=nodes[i]: len(node[0]) > len(root[0]), nodes[i + 1 :]
        )
        subplan = " ".join(node for _, node in descendants)
        assert re.search("LeftSemi|LeftAnti", subplan)


def test_lookup_matches_join_keys_of_different_types(spark):
    int_keys_df = spark.range(5).selectExpr("CAST(id AS int) AS id")
    assert joins.lookup(spark.range(5), int_keys_df, ["id"], "inner").count() == 5


@pytest.mark.parametrize(
    "name", ["read_holder_positions", "own_account_report", "fund_holdings"]
)
def test_feed_lines_are_split_once_and_never_shuffled(spark, small_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("split(line_text") == 1
    assert "hashpartitioning" not in plan


def test_expensive_cleaning_expressions_are_not_inlined_into_filters(
    spark, small_dir, plan_of
):
    plans = plan_of(QUERIES["holder_name_mismatches"](spark, small_dir), "cost")
    # Use the optimized logical plan because the physical plan does not print all expressions.
    logical_plan = plans.partition("== Physical Plan ==")[0]
    assert logical_plan.count("regexp_replace(cells") == 1
    assert logical_plan.count("translate(") == 2


def test_reconcile_uses_single_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 7 AS code", "id AS quantity")
    assert plan_of(reconcile(df, df, ["code"])).count("Exchange") == 1


def test_daily_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["largest_valued_breaks"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


@pytest.mark.parametrize(
    "name", ["fund_breaks", "managed_breaks", "missing_at_custodian"]
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|FullOuter", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_two_aggregations(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    dimension_df = (
        spark.range(50_000).groupBy((col("id") % 40_000).alias("key")).count()
    )
    result_df = joins.lookup(skewed_df, dimension_df, ["key"], how)
    result_df = result_df.groupBy("key").agg(F.max(xxhash64(*result_df.columns)))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_dimension_is_broadcast_only_when_under_size_limit(
    spark, configure, plan_of, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    for length, expect_broadcast in [(10, True), (1000, False)]:
        dimension_df = spark.range(100).selectExpr(
            "id", f"repeat('x', {length}) AS name"
        )
        joined_df = joins.lookup(
            spark.range(1000), joins.materialize_dimension(dimension_df), ["id"]
        )
        assert ("Broadcast" in plan_of(joined_df)) == expect_broadcast
        assert joined_df.count() == 1000


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WorkspaceError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
