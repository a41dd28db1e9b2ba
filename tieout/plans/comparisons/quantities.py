"""Custody-to-book quantity reconciliation at each grain, including matched rows.

In every comparison, ``diff`` is custody minus book, and a side with no rows has a null quantity.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, equal_null, expr, lag, lead, when

from tieout.functions.amounts import QUANTITY_TYPE, zero_if_null, sum_quantity
from tieout.functions.text import OPERATOR_MARK, clean_code
from tieout.ledgers import Ledgers
from tieout.operators.calendar import checkpoint_with_calendar
from tieout.operators.compare import BREAK_PREDICATE, POSITION_KEYS, with_diff
from tieout.rules import DEFAULT_RULES, Rules

MEASURES = ("custody_qty", "book_qty", "diff")
HOLDER_COLUMNS = ("as_of_date", *POSITION_KEYS, *MEASURES)


def reconcile_instruments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile daily custody and book totals per instrument.

    The custody side includes all omnibus records plus fund records other than fund shares.
    """
    return Ledgers.open(spark, data_dir, rules).by_instrument.select(
        "as_of_date", "instrument_code", *MEASURES, "book_only", "custody_only"
    )


def reconcile_funds(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile quantities per fund and instrument, for funds the custodian reports that day."""
    ledgers = Ledgers.open(spark, data_dir, rules).stage("fund_holdings")
    return ledgers.by_fund.select(*HOLDER_COLUMNS)


def reconcile_managed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the holder feed with the full book, including funds, per holder and instrument."""
    return Ledgers.open(spark, data_dir, rules).by_managed.select(*HOLDER_COLUMNS)


def reconcile_holders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile all fund and managed holders, as the basis for tracking and explaining breaks."""
    return Ledgers.open(spark, data_dir, rules).by_holder.select(*HOLDER_COLUMNS)


def reconcile_without_hash_marks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile instruments whose code contains ``#``, grouping variants by normalised code.

    ``resolved`` is true when the ``#`` marks were the only cause of the differences.
    """
    normalized_totals = (
        Ledgers.open(spark, data_dir, rules)
        .by_instrument.groupBy(
            "as_of_date",
            clean_code("instrument_code", drop_hash=True).alias("clean_code"),
        )
        .agg(
            count("*").alias("spellings"),
            sum_quantity("custody_qty").alias("custody_qty"),
            sum_quantity("book_qty").alias("book_qty"),
            bool_or(col("instrument_code").contains(OPERATOR_MARK)).alias("marked"),
            bool_or(expr(BREAK_PREDICATE)).alias("broken"),
        )
        .filter("marked AND clean_code IS NOT NULL")
    )
    return with_diff(normalized_totals).selectExpr(
        "as_of_date",
        "clean_code",
        "spellings",
        *MEASURES,
        "broken AND diff = 0 AS resolved",
    )


def compute_movements(comparison: DataFrame) -> DataFrame:
    """Return custody and book changes since the previous business date, where either is nonzero."""
    positions, calendar = checkpoint_with_calendar(comparison.drop("diff"))
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("as_of_date")
    previous_date = calendar.before("as_of_date")
    next_date = calendar.after("as_of_date")
    is_consecutive = lag("as_of_date").over(position_window) == previous_date
    daily_positions = positions.select(
        *POSITION_KEYS,
        "as_of_date",
        previous_date.alias("before"),
        when(
            ~equal_null(lead("as_of_date").over(position_window), next_date), next_date
        ).alias("gone_on"),
        zero_if_null("custody_qty").alias("custody"),
        zero_if_null("book_qty").alias("book"),
        zero_if_null(
            when(is_consecutive, lag("custody_qty").over(position_window))
        ).alias("custody_before"),
        zero_if_null(when(is_consecutive, lag("book_qty").over(position_window))).alias(
            "book_before"
        ),
    )
    # Emit each row's movement, plus a movement to zero if the position is absent on the next date.
    movements = daily_positions.selectExpr(
        *POSITION_KEYS,
        f"""stack(2,
            as_of_date, before, CAST(custody - custody_before AS {QUANTITY_TYPE}),
                CAST(book - book_before AS {QUANTITY_TYPE}),
            gone_on, as_of_date, -custody, -book
        ) AS (as_of_date, previous_date, custody_move, book_move)""",
    )
    return (
        movements.filter("as_of_date IS NOT NULL AND previous_date IS NOT NULL")
        .filter("custody_move <> 0 OR book_move <> 0")
        .selectExpr(
            "as_of_date",
            *POSITION_KEYS,
            "previous_date",
            "custody_move",
            "book_move",
            """CASE WHEN custody_move = book_move THEN 'matched'
                    WHEN custody_move = 0 THEN 'book_only'
                    WHEN book_move = 0 THEN 'custody_only'
                    ELSE 'different' END AS status""",
        )
    )


def reconcile_movements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each holder's daily purchases and redemptions between custody and the books."""
    return compute_movements(Ledgers.open(spark, data_dir, rules).by_holder)
