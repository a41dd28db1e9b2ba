"""Fund custody positions, and checks for funds that are silently dropped from the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    count_distinct,
    struct,
)

from tieout.functions.amounts import total
from tieout.ledgers import Ledgers
from tieout.operators.custody import FUND_NAME_DAY_KEYS
from tieout.operators.joins import flag_matching_keys, lookup, materialize_dimension
from tieout.rules import DEFAULT_RULES, Rules


def fund_holdings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return fund custody positions joined to the same day's registry, excluding fund shares."""
    return Ledgers.open(spark, data_dir, rules).fund_holdings.select(
        "file_name",
        "line_no",
        "as_of_date",
        "fund_short_name",
        "tax_id",
        "fund_name",
        "instrument_type",
        "instrument_code",
        "quantity",
    )


def unregistered_funds(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize custody positions omitted from the fund reports for lack of a registry match.

    ``reason`` is ``no_name``, ``not_kept`` (deduplication kept an earlier record) or ``absent``.
    ``last_known_tax_id`` is the tax id that the short name last mapped to before that date.
    """
    ledgers = Ledgers.open(spark, data_dir, rules).stage("registry")
    unmatched = (
        ledgers.fund_holdings.filter("tax_id IS NULL")
        .groupBy(*FUND_NAME_DAY_KEYS)
        .agg(
            count("*").alias("line_count"),
            count_distinct("instrument_code").alias("instruments"),
            total("quantity").alias("quantity"),
        )
    )
    # A short name maps to at most one fund per day, so list size is bounded by the number of dates.
    tax_id_history = ledgers.fund_identities.groupBy("fund_short_name").agg(
        collect_list(struct("as_of_date", "tax_id")).alias("owners")
    )
    flagged = flag_matching_keys(
        unmatched, ledgers.registry, FUND_NAME_DAY_KEYS, "listed"
    )
    return lookup(flagged, tax_id_history, ["fund_short_name"]).selectExpr(
        "as_of_date",
        "fund_short_name",
        """CASE WHEN fund_short_name IS NULL THEN 'no_name'
                WHEN listed THEN 'not_kept'
                ELSE 'absent' END AS reason""",
        "line_count",
        "instruments",
        "quantity",
        "array_max(filter(owners, o -> o.as_of_date < as_of_date)).tax_id AS last_known_tax_id",
    )


def funds_without_custody(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active funds that have book positions but no custody positions on the same date.

    These funds appear in neither break report. ``last_custody_date`` is the most recent earlier
    date on which the fund had custody positions.
    """
    ledgers = Ledgers.open(spark, data_dir, rules)
    funds = materialize_dimension(
        ledgers.directory.filter("is_fund").select("client_id")
    )
    book_totals = (
        lookup(ledgers.book_side, funds, ["client_id"], "left_semi")
        .groupBy("as_of_date", "client_id", "tax_id")
        .agg(
            count_distinct("instrument_code").alias("instruments"),
            total("quantity").alias("book_qty"),
        )
    )
    custody_dates = ledgers.fund_holdings.groupBy("tax_id").agg(
        collect_set("as_of_date").alias("custody_dates")
    )
    return (
        lookup(book_totals, custody_dates, ["tax_id"])
        .filter("array_contains(custody_dates, as_of_date) IS NOT TRUE")
        .selectExpr(
            *book_totals.columns,
            "array_max(filter(custody_dates, day -> day < as_of_date)) AS last_custody_date",
        )
    )
