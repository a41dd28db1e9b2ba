"""Test the models for held-out accuracy and data leakage."""

import random
from collections import Counter
from datetime import date
from statistics import fmean

import pytest

from tests.support import (
    row_multiset,
    make_feed_file_rows,
    make_feed_line,
    run_sql,
    run_spec_query,
    write_tables,
)
from tieout.plans.models import (
    classify_instrument_type,
    predict_break_persistence,
    score_position_anomalies,
)
from tieout.sources.feeds import HOLDER_FEED
from tieout.sources.schemas import TABLE_SCHEMAS


def copy_tables_with_overrides(data_dir, output_dir, **overrides):
    """Copy the tables in reverse row order, replacing overridden ones with their query results."""
    tables = {
        name: run_sql(data_dir, overrides.get(name, f"FROM {name}"))[1]
        for name in TABLE_SCHEMAS
    }
    return write_tables(
        output_dir, **{name: rows[::-1] for name, rows in tables.items()}
    )


@pytest.fixture(scope="module")
def forecasts(spark, sample_dir):
    return predict_break_persistence(spark, sample_dir).collect()


@pytest.fixture(scope="module")
def types(spark, sample_dir):
    return classify_instrument_type(spark, sample_dir).collect()


def get_break_outcomes(data_dir):
    breaks = run_spec_query(
        data_dir, "holder_breaks", "as_of_date, tax_id, instrument_code, next_date"
    )
    break_keys = {row[:3] for row in breaks}
    return [
        (day, *position, (next_date, *position) in break_keys)
        for day, *position, next_date in breaks
    ]


def test_forecasts_beat_base_rate(sample_dir, forecasts):
    outcomes = get_break_outcomes(sample_dir)
    test_date = date(2023, 3, 23)
    assert row_multiset(row[:4] for row in forecasts) == row_multiset(
        row for row in outcomes if row[0] == test_date
    )
    base_rate = fmean(row[3] for row in outcomes if row[0] < test_date)
    brier_score = fmean((row.probability - row.persisted) ** 2 for row in forecasts)
    assert brier_score < 0.7 * fmean(
        (base_rate - row.persisted) ** 2 for row in forecasts
    )


def test_forecasts_do_not_leak_future_data(spark, sample_dir, forecasts, tmp_path):
    tripled_quantity = (
        "if(as_of_date = '2023-03-24', quantity * 3, quantity) AS quantity"
    )
    modified_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        position_history=f"SELECT * REPLACE ({tripled_quantity}) FROM position_history",
    )
    new_forecasts = predict_break_persistence(spark, modified_dir).collect()
    assert row_multiset(new_forecasts) != row_multiset(forecasts)
    assert row_multiset((*row[:3], row[4]) for row in new_forecasts) == row_multiset(
        (*row[:3], row[4]) for row in forecasts
    )


def test_forecasts_on_messy_tables(spark, messy_dir):
    rows = predict_break_persistence(spark, messy_dir).collect()
    expected = [
        row for row in get_break_outcomes(messy_dir) if row[0] == date(2023, 3, 23)
    ]
    assert row_multiset(row[:4] for row in rows) == row_multiset(expected)
    assert all(0 < row.probability < 1 for row in rows)


def test_forecasts_require_three_dates(spark, golden_dir):
    assert predict_break_persistence(spark, golden_dir).isEmpty()


def test_type_classifier_beats_majority_class_baseline(types):
    test_rows = [row for row in types if row.held_out and row.known_type]
    [(_, majority_count)] = Counter(row.known_type for row in test_rows).most_common(1)
    accuracy = fmean(row.predicted_type == row.known_type for row in test_rows)
    assert accuracy > majority_count / len(test_rows) + 0.35
    assert all(row.predicted_type and 0 <= row.confidence <= 1 for row in types)


def test_type_classifier_does_not_leak_held_out_labels(
    spark, sample_dir, types, tmp_path
):
    corrupted_label = "if(security_id % 5 = 0, 13, type_id) AS type_id"
    modified_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        securities=f"SELECT * REPLACE ({corrupted_label}) FROM securities",
    )
    predictions_df = classify_instrument_type(spark, modified_dir).drop("known_type")
    assert row_multiset(predictions_df) == row_multiset(
        (row[0], *row[2:]) for row in types
    )


@pytest.mark.parametrize("type_id, predicted", [(1, "CDB"), (None, None)])
def test_type_classifier_handles_zero_or_one_training_row(
    spark, tmp_path, type_id, predicted
):
    nulls = (None,) * 4
    securities = [
        (1, None, type_id, *nulls),
        (2, None, 7, *nulls),
        (5, None, 2, *nulls),
    ]
    data_dir = write_tables(
        tmp_path, securities=securities, security_types=[(1, " CDB"), (2, "DEB")]
    )
    rows = classify_instrument_type(spark, data_dir).collect()
    assert [row.predicted_type for row in rows] == [predicted] * 3
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_detects_anomalies_when_book_and_custodian_agree(spark, tmp_path):
    rng = random.Random(0)
    days = [date(2023, 3, day) for day in (21, 22, 23)]
    # Synthetic holders of similar size with small daily changes, plus five injected anomalies.
    sizes = {holder: rng.lognormvariate(9, 1) for holder in range(300)}
    positions = {
        (day, holder): int(sizes[holder] * rng.uniform(0.9, 1.1))
        for day in days
        for holder in sizes
    }
    positions.update({(day, 1): 10**12 for day in days})
    positions[days[2], 2] = positions[days[1], 2] * 10
    positions[days[2], 3] = -positions[days[1], 3]
    positions[days[1], 4] = 0
    del positions[days[1], 5]
    lines = {day: [] for day in days}
    for (day, holder), quantity in positions.items():
        lines[day].append(
            make_feed_line(HOLDER_FEED, str(holder), "", "CDB", "A", str(quantity))
        )
    data_dir = write_tables(
        tmp_path,
        persons=[(holder, None, str(holder)) for holder in sizes],
        securities=[(1, "A", None, None, None, None, "10")],
        position_history=[
            (day, holder, 1, units, None, str(day))
            for (day, holder), units in positions.items()
        ],
        holder_lines=[
            row
            for day in days
            for row in make_feed_file_rows(HOLDER_FEED, day, lines[day])
        ],
    )
    rows = score_position_anomalies(spark, data_dir).collect()
    assert len(rows) == len(positions) and all(row.sides_agree for row in rows)
    assert {
        (row.as_of_date, row.tax_id, row.anomaly) for row in rows if row.anomaly
    } == {
        *((day, "1", "size") for day in days),
        (days[2], "2", "change"),
        (days[2], "3", "negative"),
        (days[1], "4", "to_zero"),
        (days[2], "4", "from_zero"),
        (days[2], "5", "gap"),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_every_position_has_finite_anomaly_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = score_position_anomalies(spark, data_dir).collect()
    positions = run_spec_query(
        data_dir, "reconcile_holders", "as_of_date, tax_id, instrument_code"
    )
    assert row_multiset(row[:3] for row in rows) == row_multiset(positions)
    assert all(0 <= row.score < 1000 for row in rows)
