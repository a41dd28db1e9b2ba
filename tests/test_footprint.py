"""Tests for join shuffle width and table compression."""

import re

import pyarrow.parquet as pq

from tieout.operators.joins import lookup
from tieout.sinks.partitions import replace_partitions
from tieout.workspace import staged


def test_lookup_shuffles_only_input_columns(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).selectExpr("id AS amount", "id % 7 AS key")
    joined_df = lookup(
        df, spark.range(7).selectExpr("id AS key", "string(id) AS name"), ["key"]
    )
    joined_df.explain("formatted")
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == [
        "2",
        "2",
    ]
    assert joined_df.columns == ["key", "amount", "name"]


def test_output_and_staged_tables_use_zstd_compression(spark, tmp_path):
    staged_df = staged(spark.range(10, numPartitions=1).selectExpr("id", "1 AS day"))
    replace_partitions(staged_df, str(tmp_path), ["day"])
    files = [*staged_df.inputFiles(), *tmp_path.rglob("part-*")]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}
