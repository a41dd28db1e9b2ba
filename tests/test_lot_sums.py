"""Test the subset-sum search over lots against a brute-force reference."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.support import row_multiset, make_df
from tieout.functions.amounts import QUANTITY_TYPE
from tieout.operators import lot_sums
from tieout.operators.lot_sums import find_min_lot_combination


def run_lot_search(spark, groups, **options):
    rows = [
        (key, target, quantity, copies)
        for key, (target, lots) in enumerate(groups)
        for quantity, copies in Counter(lots).items()
    ]
    lot_sizes_df = make_df(
        spark,
        rows,
        key="int",
        target=QUANTITY_TYPE,
        quantity=QUANTITY_TYPE,
        copies="bigint",
    )
    results = sorted(
        find_min_lot_combination(lot_sizes_df, ["key"], **options).collect()
    )
    assert [row.lot_count for row in results] == [len(lots) for _, lots in groups]
    return row_multiset(
        (row.key, row.lots_needed, row.largest_lot) for row in results if any(row[2:])
    )


def brute_force_lot_sums(groups):
    for key, (target, lots) in enumerate(groups):
        for lots_needed in (1, 2, 3):
            if largest_lots := [
                max(subset)
                for subset in combinations(lots, lots_needed)
                if sum(subset) == target
            ]:
                yield key, lots_needed, max(largest_lots)
                break


@pytest.mark.parametrize("sizes_per_bucket", [1024, 5, 1])
def test_random_groups_match_brute_force(spark, sizes_per_bucket):
    rng = random.Random(sizes_per_bucket)
    groups = []
    for _ in range(400):
        unit, max_units = Decimal(
            rng.choice(["1e-8", "0.37", "1", "1e14"])
        ), rng.choice([6, 40, 400])
        lots = [unit * rng.randint(1, max_units) for _ in range(rng.randint(1, 20))]
        groups.append((unit * rng.randint(1, 3 * max_units), lots))
    expected = row_multiset(brute_force_lot_sums(groups))
    assert {lots_needed for _, lots_needed, _ in expected} == {1, 2, 3}
    assert run_lot_search(spark, groups, sizes_per_bucket=sizes_per_bucket) == expected


def test_each_lot_is_used_at_most_once(spark):
    groups = [(10, [5]), (10, [5, 5]), (15, [5, 5]), (15, [5] * 1000)]
    groups += [(11, [5, 1]), (11, [5, 5, 1])]
    assert run_lot_search(spark, groups) == row_multiset(
        [(1, 2, 5), (3, 3, 5), (5, 3, 5)]
    )


def test_finds_unique_combination_among_thousands_of_lots(spark):
    lots = [*range(1, 4000), Decimal("1000.1"), Decimal("2000.02")]
    assert run_lot_search(spark, [(Decimal("6500.12"), lots)]) == row_multiset(
        [(0, 3, 3500)]
    )


def test_position_with_many_lot_sizes_is_split_across_partitions(spark):
    with patch.object(
        lot_sums, "search_cells", wraps=lot_sums.search_cells
    ) as search_spy:
        assert run_lot_search(spark, [(17_997, range(1, 6001))]) == row_multiset(
            [(0, 3, 6000)]
        )
    cells_df = lot_sums.search_cells(*search_spy.call_args.args)
    assert len(row_multiset(cells_df.selectExpr("spark_partition_id()"))) >= 3
