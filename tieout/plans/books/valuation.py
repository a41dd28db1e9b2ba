"""Valuation of book positions at face value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnull,
    when,
)

from tieout.functions.amounts import MONEY_TYPE, notional, zero_if_null
from tieout.ledgers import Ledgers
from tieout.operators.book import holdings_by_security
from tieout.operators.running import running_sum
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import checkpoint_df

# Inclusive upper bound of each bucket, in calendar days to maturity.
MATURITY_BUCKET_DAYS = {"matured": 0, "month": 30, "year": 365, "five_years": 1825}


def client_maturity_ladder(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum each client's daily face value by maturity bucket, including matured holdings."""
    days_to_maturity = datediff("maturity_date", "as_of_date")
    bucket = when(days_to_maturity.isNull(), "unknown")
    for name, max_days in MATURITY_BUCKET_DAYS.items():
        bucket = bucket.when(days_to_maturity <= max_days, name)
    positions_df = Ledgers.open(spark, data_dir, rules).book_positions
    return positions_df.groupBy(
        "as_of_date", "client_id", bucket.otherwise("longer").alias("bucket")
    ).agg(
        count("*").alias("positions"),
        count_if(isnull("unit_price")).alias("unpriced"),
        zero_if_null(F.sum(notional("unit_price", "quantity")))
        .cast(MONEY_TYPE)
        .alias("notional"),
    )


def monetary_unit_sample(holdings_df: DataFrame, points: int) -> DataFrame:
    """Sample holdings at evenly spaced points along each day's cumulative notional.

    Point k lies at ``day_total * (2k - 1) / (2 * points)``, so the number of points up to any
    amount is one exact integer division, and the points are never materialized.
    """
    positive_df = checkpoint_df(holdings_df.filter("notional > 0"))
    cumulative_df = running_sum(
        positive_df, ["as_of_date"], ["client_id", "security_id"], reach=col("notional")
    )
    daily_totals_df = positive_df.groupBy("as_of_date").agg(
        F.sum("notional").alias("day_total")
    )

    def count_points_up_to(amount_sql: str) -> str:
        return f"(({amount_sql}) * {2 * points} + day_total) DIV (2 * day_total)"

    hits_sql = f"int({count_points_up_to('reach')} - {count_points_up_to('reach - notional')}) AS hits"
    return (
        cumulative_df.join(broadcast(daily_totals_df), "as_of_date")
        .selectExpr("as_of_date", "client_id", "security_id", "notional", hits_sql)
        .filter("hits > 0")
    )


def confirmation_sample(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, points: int = 200
) -> DataFrame:
    """Return a deterministic, value-weighted sample of daily holdings for audit confirmation."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    holdings_df = ledgers.in_scope(holdings_by_security(ledgers.history)).select(
        "as_of_date",
        "client_id",
        "security_id",
        notional("unit_price", "quantity").alias("notional"),
    )
    return monetary_unit_sample(holdings_df, points)
