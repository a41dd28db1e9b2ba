"""Property and unit tests for the reconciliation, deduplication and first-value operators."""

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import row_multiset, make_df
from tieout.functions.amounts import QUANTITY_TYPE
from tieout.operators.compare import breaks_only, flag_one_sided, reconcile
from tieout.operators.rows import dedupe_first, first_non_null

quantity_strategy = st.none() | st.decimals(-(10**15), 10**15, places=8)
ledger_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "a", "B", None]), quantity_strategy), max_size=12
)
fast_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def run_reconcile(spark, custody, book):
    ledger_dfs = (
        make_df(spark, rows, code="string", quantity=QUANTITY_TYPE)
        for rows in (custody, book)
    )
    return reconcile(*ledger_dfs, ["code"])


def sum_by_key(rows):
    totals = Counter()
    for code, quantity in rows:
        totals[code] += quantity or 0
    return totals


@fast_settings
@given(ledger_strategy, ledger_strategy)
def test_reconcile_matches_python_reference(spark, custody, book):
    custody_totals = sum_by_key(custody)
    book_totals = sum_by_key(book)
    assert row_multiset(run_reconcile(spark, custody, book)) == row_multiset(
        (
            code,
            custody_totals.get(code),
            book_totals.get(code),
            custody_totals[code] - book_totals[code],
        )
        for code in {*custody_totals, *book_totals} - {None}
    )


@fast_settings
@given(ledger_strategy)
def test_splitting_lots_produces_no_breaks(spark, book):
    split_lots = [
        (code, part) for code, quantity in book for part in ((quantity or 0) - 1, 1)
    ]
    assert breaks_only(run_reconcile(spark, split_lots, book)).isEmpty()


@fast_settings
@given(ledger_strategy, ledger_strategy)
def test_swapping_sides_negates_difference(spark, custody, book):
    swapped_df = run_reconcile(spark, book, custody).selectExpr(
        "code", "book_qty", "custody_qty", "-diff"
    )
    assert row_multiset(swapped_df) == row_multiset(run_reconcile(spark, custody, book))


def test_detects_smallest_difference_between_large_totals(spark):
    reconciled_df = run_reconcile(
        spark, [("A", "999999999999999.00000001")], [("A", "999999999999999")]
    )
    assert breaks_only(reconciled_df).first().diff == Decimal("0.00000001")


def test_zero_quantity_is_treated_as_missing(spark):
    custody = [
        ("both_zero", "0"),
        ("zero_custody", "0"),
        ("no_book", "1"),
        ("apart", "1"),
    ]
    book = [("both_zero", None), ("zero_custody", "5"), ("apart", "2")]
    flagged_df = flag_one_sided(run_reconcile(spark, custody, book))
    assert {
        row.code: (row.book_only, row.custody_only) for row in flagged_df.collect()
    } == {
        "both_zero": (True, True),
        "zero_custody": (True, False),
        "no_book": (False, True),
        "apart": (False, False),
    }


def test_first_non_null_combines_rows_while_dedupe_first_keeps_whole_row(spark):
    rows = [("k", 2, "a", "y"), ("k", 1, None, "x"), (None, 0, "n", "n")]
    df = make_df(spark, rows, key="string", place="int", left="string", right="string")
    agg_exprs = (first_non_null(column, ["place"]) for column in ("left", "right"))
    assert df.filter("key = 'k'").agg(*agg_exprs).collect() == [("a", "x")]
    assert dedupe_first(df, ["key"], ["place"]).collect() == [("k", 1, None, "x")]
