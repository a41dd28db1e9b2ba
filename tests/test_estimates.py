"""Test approximate aggregations against exact results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import (
    make_feed_file_rows,
    make_feed_line,
    run_sql,
    run_spec_query,
    write_tables,
)
from tieout.plans import estimates
from tieout.sources.feeds import HOLDER_FEED
from tieout.specs import build_spec_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one instrument with far more holders than a sketch retains. Tax ids are synthetic."""
    days = [date(2023, 3, day) for day in (16, 17, 20)]
    files = [
        make_feed_file_rows(
            HOLDER_FEED,
            day,
            [
                make_feed_line(HOLDER_FEED, f"{start_id + n:011}", "", "CDB", "A", "1")
                for n in range(30000)
            ],
        )
        for day, start_id in zip(days, (0, 10000, 25000), strict=True)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        holder_lines=[row for rows in files for row in rows],
        persons=[(n, None, f"{n:011}") for n in range(30000)],
        securities=[(1, "A", None, None, None, None, "1.5")],
        position_history=[
            (day, n, 1, n * n, None, str(day)) for day in days for n in range(30000)
        ],
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_holders_within_tolerance(spark, data_dir):
    tax_ids_by_group = defaultdict(list)
    for code, day, tax_id in run_spec_query(
        data_dir,
        "read_holder_positions",
        "instrument_code, as_of_date, tax_id",
        "quantity > 0",
    ):
        for week in (
            (day - timedelta(days=day.weekday()), None) if code and tax_id else ()
        ):
            tax_ids_by_group[code, week].append(tax_id)
    rows = estimates.approx_distinct_holders(spark, data_dir).collect()
    assert len(rows) == len(tax_ids_by_group)
    for code, week, line_count, holder_count in rows:
        assert line_count == len(tax_ids_by_group[code, week])
        assert holder_count == pytest.approx(
            len(set(tax_ids_by_group[code, week])), rel=0.03
        )


def test_approx_position_quantiles_within_rank_error(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT as_of_date, coalesce(instrument_type, 'NA'),
                   list_sort(list(quantity * unit_price))
            FROM position_history JOIN ({build_spec_sql("typed_securities")}) USING (security_id)
            WHERE quantity * unit_price > 0 GROUP BY ALL""",
    )
    sorted_values = {
        (day, instrument_type): [float(value) for value in values]
        for day, instrument_type, values in groups
    }
    rows = estimates.approx_position_quantiles(spark, data_dir).collect()
    assert len(rows) == len(sorted_values)
    for day, instrument_type, lot_count, *quantiles in rows:
        values = sorted_values[day, instrument_type]
        assert lot_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor(lot_count * (probability - 0.002)), 1)
            max_rank = min(math.ceil(lot_count * (probability + 0.002)) + 1, lot_count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_position_overlap_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT as_of_date, count(*), count(custody_qty), count(book_qty),
                   count(custody_qty + book_qty)
            FROM ({build_spec_sql("holder_sides")}) GROUP BY ALL ORDER BY ALL""",
    )
    rows = sorted(estimates.approx_position_overlap(spark, data_dir).collect())
    for row, (day, union_count, *counts) in zip(rows, exact_rows, strict=True):
        assert row.as_of_date == day
        assert list(row[1:]) == pytest.approx(counts, abs=0.02 * union_count)
        assert 0 <= row.common_count <= min(row.custody_count, row.book_count)
