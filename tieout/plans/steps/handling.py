"""Steps that read input tables and format, write or export reports."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.display import format_display_value
from tieout.ledgers import Ledgers
from tieout.operators import reports
from tieout.plans.books.storage import get_snapshot_schema
from tieout.plans.comparisons import reconcile_instruments
from tieout.plans.reports import missing_in_book
from tieout.plans.reports.daily import get_input_dates
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks import exports
from tieout.sinks import reports as stored_reports
from tieout.sources import schemas
from tieout.sources.tables import TableFolder
from tieout.workspace import make_unique_path


def read_book_table(
    spark: SparkSession, data_dir: str, table: str = "position_history"
) -> DataFrame:
    """Validate a book table against its declared schema and read it."""
    source = TableFolder(spark, data_dir)
    source.check(table)
    return source.read(table)


def conform_types(
    spark: SparkSession, data_dir: str, table: str = "securities"
) -> DataFrame:
    """Cast a book table to its snapshot schema."""
    return schemas.conform_types(
        TableFolder(spark, data_dir).read(table), get_snapshot_schema(table)
    )


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all omnibus records, including pooled accounts, to the own-account report schema."""
    omnibus_df = Ledgers.open(spark, data_dir, DEFAULT_RULES).omnibus_positions
    return reports.shape_report(omnibus_df, "own_account_report")


def order_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the instruments missing from the books, sorted by date and code."""
    return reports.order_report(missing_in_book(spark, data_dir, rules))


def display_labels(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Format the instrument comparison as display strings, with labels for nulls and flags."""
    comparison_df = reconcile_instruments(spark, data_dir, rules)
    return comparison_df.select(
        *(
            format_display_value(field).alias(field.name)
            for field in comparison_df.schema
        )
    )


def write_reports(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the ``missing_in_book`` report partitioned by date and read it back."""
    root = make_unique_path(spark, "reports")
    name = "missing_in_book"
    report_df = missing_in_book(spark, data_dir, rules)
    dates = get_input_dates(TableFolder(spark, data_dir))
    stored_reports.write_reports(spark, {name: report_df}, root, dates)
    return stored_reports.read_report(spark, root, name)


def export_table(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the instrument comparison for audit and read it back with its date stamps."""
    root = make_unique_path(spark, "exports")
    name = "reconcile_instruments"
    comparison_df = reconcile_instruments(spark, data_dir, rules)
    exports.export_table(comparison_df, root, name)
    return exports.read_exports(spark, root, name, dict(comparison_df.dtypes)).drop(
        "run_id"
    )
