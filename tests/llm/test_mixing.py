"""Tests for proportionate-fair (Pfair) source mixing."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm.mixing import mix_sources, sample_mixture, compute_temperature_weights
from tieout.llm.pfair import SourceWeights, earliest_deadline_first, build_fair_schedule


def make_source_documents_df(spark, rows):
    return table(spark, rows, **DOCUMENT_SCHEMA, source=pa.string())


def max_schedule_lag(order, weights):
    counts, lags = Counter(), [0]
    for total, source in enumerate(order, start=1):
        counts[source] += 1
        lags += [
            abs(counts[s] - total * w / sum(weights.values()))
            for s, w in weights.items()
        ]
    return max(lags)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(weights):
    schedule = earliest_deadline_first(
        SourceWeights(weights), [0] * len(weights), range(2 * sum(weights))
    )
    order = [source_idx for _, source_idx, *_ in schedule]
    assert Counter(order[: sum(weights)]) == dict(enumerate(weights))
    assert max_schedule_lag(order, dict(enumerate(weights))) < 1


def reference_schedule(weights, num_slots):
    exact_weights = [Fraction(str(weight)) for weight in weights]
    periods = [sum(exact_weights) / weight for weight in exact_weights]
    counts = [0] * len(weights)
    for slot in range(num_slots):
        windows = [
            (ceil((counts[i] + 1) * p), i, floor(counts[i] * p))
            for i, p in enumerate(periods)
        ]
        deadline, source_idx, release = min(
            window for window in windows if window[2] <= slot
        )
        yield slot, source_idx, counts[source_idx], release, deadline
        counts[source_idx] += 1


@pytest.mark.parametrize("stretch_slots", [1, 7, 100])
@pytest.mark.parametrize("sources", [1, 5, 40])
def test_chunked_schedule_matches_sequential_reference(spark, sources, stretch_slots):
    rng = random.Random(stretch_slots)
    weights = [rng.choice([1, 3, 1000 ** rng.random()]) for _ in range(sources)]
    schedule_df = build_fair_schedule(
        spark, SourceWeights(weights), 1234, stretch_slots
    )
    assert row_multiset(schedule_df) == row_multiset(reference_schedule(weights, 1234))


def test_large_mixture_meets_all_quotas_including_single_row_quota(spark):
    source_expr = "CASE WHEN id = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'small' ELSE 'large' END AS source"
    docs = spark.range(200_000).selectExpr("id AS doc_id", "'t' AS text", source_expr)
    quotas = {"large": 100_003, "small": 60_001, "rare": 1}
    mixed_df = sample_mixture(docs, quotas, max_rows=sum(quotas.values()))
    order = mixed_df.toArrow()["source"].to_pylist()
    assert Counter(order) == quotas and max_schedule_lag(order, quotas) < 1


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_rows", [1, 4])
def test_mixture_is_fair_until_a_source_is_exhausted(spark, block_rows):
    rows = [(i, "t", "hot") for i in range(500)] + [(1, None, None)] * 83
    rows += [(None, str(i), "small") for i in range(90)] + [(0, "", "unweighted")]
    weights = {"hot": 0.5, None: 0.3, "small": 0.2}
    docs = add_conflicting_columns(make_source_documents_df(spark, rows))
    mixed_rows = mix_sources(docs, weights | {"absent": 9}, block_rows).collect()
    assert row_multiset(row[:3] for row in mixed_rows) == row_multiset(
        rows
    ) and conflicting_columns_preserved(mixed_rows)
    selected_rows = sorted(
        (row for row in mixed_rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert all(
        row.release <= row.position // block_rows < row.deadline
        for row in selected_rows
    )
    assert max_schedule_lag([row.source for row in selected_rows], weights) < block_rows
    assert sum(row.source is None for row in selected_rows) == 83 - 83 % block_rows


def test_order_is_independent_of_partitioning(spark):
    docs = make_source_documents_df(spark, [(i, "t", "ab"[i % 2]) for i in range(200)])
    weights = {"a": 2**0.5, "b": 1}
    ordered_rows = sample_mixture(docs, weights).collect()
    assert ordered_rows == sample_mixture(docs.repartition(7), weights).collect()
    assert (
        len(ordered_rows[0]) == 3
        and max_schedule_lag([row.source for row in ordered_rows], weights) < 1
    )


def test_rows_are_shuffled_only_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mix_sources(
        make_source_documents_df(spark, [(1, "t", "a"), (2, "u", "a")]), {"a": 1}
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("row#" in columns for columns in exchange_inputs) == 1


def test_temperature_weights_are_capped_at_source_size():
    sizes = {"huge": 9000, "large": 4000, "tiny": 1}
    assert compute_temperature_weights(sizes, 0.5, 0.5) == {
        "tiny": 1,
        "large": 2600,
        "huge": 3900,
    }
    assert compute_temperature_weights(sizes, 0.5, 1) == sizes


def test_empty_input_or_empty_weights(spark):
    assert mix_sources(make_source_documents_df(spark, []), {"a": 1}).collect() == []
    assert (
        sample_mixture(make_source_documents_df(spark, [(1, "t", "a")]), {}).collect()
        == []
    )
