"""Tests for assigning and writing balanced, contiguous shards."""

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    run_sql,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm.queries import balanced_shards
from tieout.llm.sharding import assign_shards, line_size_bytes, write_shards
from tieout.specs import build_spec_sql


def shard_documents(docs, num_shards):
    return assign_shards(docs, num_shards, line_size_bytes("text"), ["doc_id"])


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_contiguous_gapless_and_balanced_with_nulls_and_duplicates(spark):
    rng = random.Random(0)
    rows = [(i, "é" * rng.randrange(50)) for i in range(600)] + [(77, "same")] * 300
    rows += [(None, "no id"), (3, None), (4, "")]
    sharded_df = shard_documents(
        add_conflicting_columns(make_documents_df(spark, rows)).repartition(5), 7
    )
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert not uses_python_udf(sharded_df) and conflicting_columns_preserved(actual)
    assert row_multiset(row[:2] for row in actual) == row_multiset(rows)
    assert [row.doc_id for row in actual[1:]] == sorted(
        row.doc_id for row in actual[1:]
    )
    shards = [
        list(shard_rows) for _, shard_rows in groupby(actual, lambda row: row.shard)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    sizes = [
        sum(len((row.text or "").encode()) + 1 for row in shard) for shard in shards
    ]
    assert len(sizes) == 7 and all(abs(size - sum(sizes) / 7) <= 99 for size in sizes)


def test_oversized_text_leaves_empty_shards_and_files_preserve_order(spark, tmp_path):
    docs = make_documents_df(
        spark, [(1, "a"), (0, "b"), (2, "x" * 2_000_000), (3, "c")]
    )
    write_shards(shard_documents(docs, 5), str(tmp_path / "out"))
    shard_dirs = sorted(tmp_path.glob("out/shard=*"))
    ids_by_shard = {
        path.name: [row.doc_id for row in spark.read.parquet(str(path)).collect()]
        for path in shard_dirs
    }
    assert ids_by_shard == {"shard=0": [0, 1], "shard=2": [2], "shard=4": [3]}


@pytest.mark.usefixtures("many_partitions")
def test_file_names_preserve_order_when_multiple_tasks_write_a_shard(spark, tmp_path):
    docs = make_documents_df(spark, [(i * 7 % 500, "text") for i in range(500)])
    write_shards(shard_documents(docs, 2), str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ids_per_file = [pq.read_table(file)["doc_id"].to_pylist() for file in files]
    assert (
        sum(ids_per_file, []) == list(range(500)) and max(map(len, ids_per_file)) < 125
    )


def test_empty_input(spark):
    assert shard_documents(make_documents_df(spark, []), 4).collect() == []


def test_query_matches_sql_spec(spark, sample_dir):
    sharded_df = balanced_shards(spark, sample_dir).select(
        "doc_id", "size", "shard", "slot"
    )
    assert row_multiset(sharded_df) == row_multiset(
        run_sql(sample_dir, build_spec_sql("balanced_shards"))
    )
