"""Test that large tables are prefiltered to exception-related rows before being shuffled."""

import pytest

from tests import golden
from tests.support import row_multiset, run_spec_query, write_tables
from tieout.ledgers import Ledgers
from tieout.operators import joins
from tieout.plans.reports.exceptions import ALL_INPUTS, build_all_reports
from tieout.rules import DEFAULT_RULES

FUND_TAX_ID = "10000000000110"


@pytest.mark.parametrize("words, most_keys", [(joins.SIEVE_WORDS, 505), (1, 5000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_keys
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(15_000).selectExpr("id % 5000 AS key")
    keys_df = spark.range(0, 5000, 10).selectExpr("CAST(id AS int) AS key")
    key_counts = row_multiset(joins.bloom_prefilter(df, keys_df, ["key"]))
    assert (
        set(row_multiset(keys_df)) <= set(key_counts) and len(key_counts) <= most_keys
    )
    assert set(key_counts.values()) == {3}


def test_instrument_terms_lookup_does_not_shuffle_positions(
    spark, golden_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ledgers = (
        Ledgers.open(spark, golden_dir, DEFAULT_RULES)
        .stage(*ALL_INPUTS)
        .stage("one_sided")
    )
    ledgers.instruments_of(ledgers.one_sided).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


@pytest.mark.parametrize("has_portfolio", [False, True])
def test_fund_is_reconciled_as_managed_only_if_it_has_a_portfolio(
    spark, tmp_path, has_portfolio
):
    tables = golden.tables()
    day = DEFAULT_RULES.business_date
    if has_portfolio:
        # Add a synthetic person with no client record.
        tables["persons"] += [(12, "Alfa II", FUND_TAX_ID)]
        tables["position_history"] += [(day, 12, 103, "1", None, str(day))]
    data_dir = write_tables(tmp_path, **tables)
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    assert row_multiset(build_all_reports(ledgers)["managed_breaks"]) == row_multiset(
        run_spec_query(data_dir, "managed_breaks")
    )
    assert (
        (FUND_TAX_ID,) in row_multiset(ledgers.portfolio_differences.select("tax_id"))
    ) == has_portfolio
