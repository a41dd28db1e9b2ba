"""Root cause analysis for reconciliation breaks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lag, lit, struct, when

from tieout.functions.amounts import QUANTITY_TYPE, zero_if_null, total
from tieout.ledgers import Ledgers
from tieout.operators.calendar import Calendar, checkpoint_with_calendar
from tieout.operators.compare import (
    HOLDER_DAY_KEYS,
    INSTRUMENT_DAY_KEYS,
    BREAK_PREDICATE,
    POSITION_KEYS,
    POSITION_DAY_KEYS,
)
from tieout.operators.custody import is_own_account
from tieout.operators.joins import flag_matching_keys, lookup
from tieout.operators.lot_sums import find_min_lot_combination
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import checkpoint_df, staged

# An instrument's difference and its components, as SQL over the `_categorize_quantities` totals.
BREAK_COMPONENT_EXPRS = {
    "diff": "own + pooled + unregistered + funds - fund_books - other_books",
    "own_account_qty": "own",
    "unregistered_fund_qty": "unregistered",
    "fund_diff": "funds - fund_books",
    "feed_gap": "pooled - holders",
    "remaining_diff": "holders - other_books",
}
QUANTITY_CATEGORIES = (
    "own",
    "pooled",
    "unregistered",
    "funds",
    "holders",
    "fund_books",
    "other_books",
)

CAUSE_EXPR = """
    CASE WHEN custody = book_before THEN 'settlement_lag'
         WHEN custody = 0 THEN 'book_only'
         WHEN book = 0 THEN 'custody_only'
         WHEN abs(diff) < 0.01 THEN 'rounding'
         WHEN custody = -book THEN 'sign'
         WHEN custody IN (book * 10, book * 100, book * 1000)
           OR book IN (custody * 10, custody * 100, custody * 1000) THEN 'factor'
         ELSE 'unexplained' END
"""


def break_attribution(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose each instrument's difference into five components that sum to it exactly.

    They are the own account, unregistered funds, fund breaks, the gap between the pooled accounts
    and the holder feed, and the residual between that feed and the rest of the books.
    """
    ledgers = Ledgers.open(spark, data_dir, rules).stage("fund_holdings")
    categorized_df = _categorize_quantities(ledgers).filter(
        "instrument_code IS NOT NULL"
    )
    return (
        categorized_df.groupBy("as_of_date", "instrument_code")
        .agg(
            *(
                total(expr(f"IF(pool = '{category}', quantity, NULL)")).alias(category)
                for category in QUANTITY_CATEGORIES
            )
        )
        .selectExpr(
            "as_of_date",
            "instrument_code",
            *(
                f"CAST({sql} AS {QUANTITY_TYPE}) AS {name}"
                for name, sql in BREAK_COMPONENT_EXPRS.items()
            ),
        )
        .filter(BREAK_PREDICATE)
    )


def _categorize_quantities(ledgers: Ledgers) -> DataFrame:
    """Union the custody and book quantities, with each row's category in ``pool``."""

    def with_category(df: DataFrame, category: Column) -> DataFrame:
        return df.select(*INSTRUMENT_DAY_KEYS, "quantity", category.alias("pool"))

    account_category = when(is_own_account(ledgers.rules), "own").otherwise("pooled")
    book_df = flag_matching_keys(
        ledgers.book_side, ledgers.fund_holdings, HOLDER_DAY_KEYS, "reported"
    )
    return union_all(
        with_category(ledgers.omnibus_positions, account_category),
        with_category(
            ledgers.fund_holdings, expr("IF(tax_id IS NULL, 'unregistered', 'funds')")
        ),
        with_category(ledgers.holder_positions, lit("holders")),
        with_category(book_df, expr("IF(reported, 'fund_books', 'other_books')")),
    )


def with_previous_observation(comparison_df: DataFrame) -> DataFrame:
    """Add ``last_seen``: the date, quantities and difference of the position's previous row."""
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("as_of_date")
    observation = struct("as_of_date", "custody_qty", "book_qty", "diff")
    return comparison_df.withColumn("last_seen", lag(observation).over(position_window))


def label_causes(breaks_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a ``cause`` column to the breaks. Requires the ``last_seen`` column."""
    prev_date = calendar.before("as_of_date")
    prev_book_qty = when(
        col("last_seen.as_of_date") == prev_date, col("last_seen.book_qty")
    )
    temp_cols = {
        "custody": zero_if_null("custody_qty"),
        "book": zero_if_null("book_qty"),
        "book_before": when(prev_date.isNotNull(), zero_if_null(prev_book_qty)),
    }
    return (
        breaks_df.withColumns(temp_cols)
        .withColumn("cause", expr(CAUSE_EXPR))
        .drop(*temp_cols)
    )


def break_causes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify holder breaks by likely cause, so timing and rounding breaks need no investigation.

    In order of precedence: ``settlement_lag`` (the custodian reports the previous day's book
    quantity), ``book_only``, ``custody_only``, ``rounding``, ``sign``, ``factor`` and
    ``unexplained``.
    """
    comparison_df = with_previous_observation(
        Ledgers.open(spark, data_dir, rules).by_holder
    )
    labelled_df = label_causes(
        *checkpoint_with_calendar(comparison_df, keep=BREAK_PREDICATE)
    )
    return labelled_df.select("as_of_date", *POSITION_KEYS, "diff", "cause")


def explain_breaks_by_lots(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each book surplus and whether one, two or three of the position's lots sum to it.

    A match suggests a duplicate or unsettled trade. Every positive lot is a candidate.
    """
    ledgers = Ledgers.open(spark, data_dir, rules)
    surpluses_df = staged(
        ledgers.by_holder.filter("diff < 0").selectExpr(
            *POSITION_DAY_KEYS, "-diff AS target"
        )
    )
    lots_df = ledgers.in_scope(ledgers.history.filter("quantity > 0"))
    lot_sizes_df = checkpoint_df(
        lookup(
            lots_df.select(*POSITION_DAY_KEYS, "quantity"),
            surpluses_df,
            POSITION_DAY_KEYS,
            "inner",
        )
        .groupBy(*POSITION_DAY_KEYS, "target", "quantity")
        .agg(count("*").alias("copies"))
    )
    return surpluses_df.join(
        find_min_lot_combination(lot_sizes_df, POSITION_DAY_KEYS),
        list(POSITION_DAY_KEYS),
        "left",
    ).selectExpr(
        "as_of_date",
        *POSITION_KEYS,
        "target AS surplus",
        "zeroifnull(lot_count) AS lot_count",
        "lots_needed",
        "largest_lot",
    )
