"""Test running aggregates across partitions against a sequential reference."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from tests.support import row_multiset, make_df, run_spec_query
from tieout.catalog import QUERIES
from tieout.functions.amounts import QUANTITY_TYPE
from tieout.operators.running import add_row_numbers, running_max, running_sum

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize(
    "operator, step", [(running_sum, Decimal.__add__), (running_max, max)]
)
def test_running_aggregate_carries_state_across_partitions(spark, operator, step):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", f"g{i % 40}"]),
            i,
            Decimal(rng.randint(-999, 999)) / 10**8,
        )
        for i in range(1000)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_values = accumulate((row[2] for row in group_rows), step)
        expected += [
            (*row, value) for row, value in zip(group_rows, running_values, strict=True)
        ]
    df = make_df(spark, rows, name="string", place="int", amount=QUANTITY_TYPE)
    result_df = operator(df, ["name"], [desc("place")], so_far=col("amount"))
    assert row_multiset(result_df.select(*df.columns, "so_far")) == row_multiset(
        expected
    )


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    rows = [("g", "b")] * 500 + [("g", "a"), ("h", "b")]
    df = make_df(spark, rows, name="string", line="string")
    numbered_df = add_row_numbers(df, ["name"], ["line"], "row_no").select(
        "name", "line", "row_no"
    )
    expected = [
        ("g", "a", 1),
        *(("g", "b", row_no) for row_no in range(2, 502)),
        ("h", "b", 1),
    ]
    assert row_multiset(numbered_df) == row_multiset(expected)


@pytest.mark.parametrize("name", ["reallocation_proposals", "confirmation_sample"])
def test_queries_are_independent_of_range_partition_boundaries(
    spark, messy_dir, configure, name
):
    configure({"spark.sql.shuffle.partitions": "61"})
    assert row_multiset(QUERIES[name](spark, messy_dir)) == row_multiset(
        run_spec_query(messy_dir, name)
    )
