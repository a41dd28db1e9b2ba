"""Publish reports as sorted, labelled text sheets for the operations desk."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.ledgers import Ledgers
from tieout.operators.reports import REPORT_SCHEMAS
from tieout.plans.reports.daily import get_input_dates
from tieout.plans.reports.exceptions import build_all_reports
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.reports import read_report, build_sheet_rows, write_sheets
from tieout.workspace import make_unique_path, run_in_parallel


def publish_sheets(ledgers: Ledgers, output_dir: str) -> DataFrame:
    """Overwrite all sheets for the ledgers' dates and return the published rows."""
    sheet_df, dates = run_in_parallel(
        ledgers.spark,
        lambda: build_sheet_rows(build_all_reports(ledgers)),
        lambda: ledgers.dates or get_input_dates(ledgers.source),
    )
    write_sheets(sheet_df, output_dir, dates)
    return sheet_df


def publish_stored_reports(
    spark: SparkSession, report_dir: str, output_dir: str, dates: Sequence[date]
) -> None:
    """Rebuild all sheets for ``dates`` from the stored reports, keeping the two consistent."""
    reports = {
        name: read_report(spark, report_dir, name, dates) for name in REPORT_SCHEMAS
    }
    write_sheets(build_sheet_rows(reports), output_dir, dates)


def publish_report_sheets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the five reports for each date as text sheets and return their numbered lines."""
    return publish_sheets(
        Ledgers.open(spark, data_dir, rules), make_unique_path(spark, "sheets")
    )
