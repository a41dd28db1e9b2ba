"""Typed snapshots and audit exports of the books."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, date_format, lit

from tieout.functions.amounts import total
from tieout.operators.book import holdings_by_security
from tieout.plans.books.positions import book_positions
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.exports import export_table, read_exports
from tieout.sinks.partitions import read_table_or_empty, replace_partitions
from tieout.sources.schemas import TABLE_SCHEMAS, TableSchema, conform_types
from tieout.sources.tables import Source, TableFolder
from tieout.workspace import make_unique_path, run_in_parallel

BOOK_TABLES = (
    "position_history",
    "securities",
    "security_types",
    "persons",
    "book_clients",
)
DATE_COLUMNS = ("issue_date", "maturity_date")


def get_snapshot_schema(table: str) -> TableSchema:
    """Return a book table's declared schema, with the issue and maturity columns typed as dates."""
    return {
        name: "date" if name in DATE_COLUMNS else dtype
        for name, dtype in TABLE_SCHEMAS[table].items()
    }


def load_books(
    source: Source, output_dir: str, dates: Sequence[date] | None = None
) -> None:
    """Validate the schemas of all five book tables, then copy the tables to ``output_dir``.

    The history is partitioned by date. A load overwrites only the partitions in the source data,
    or those in ``dates`` if given. The other four tables are fully overwritten.
    """
    spark = source.spark

    def copy_table(table: str) -> None:
        df = conform_types(source.read(table, dates), get_snapshot_schema(table))
        path = f"{output_dir}/{table}.parquet"
        if "as_of_date" in TABLE_SCHEMAS[table]:
            replace_partitions(
                df, path, ["as_of_date"], [(day,) for day in dates or ()]
            )
        else:
            df.write.mode("overwrite").parquet(path)

    run_in_parallel(spark, *(partial(source.check, table) for table in BOOK_TABLES))
    run_in_parallel(spark, *(partial(copy_table, table) for table in BOOK_TABLES))


def read_snapshot(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Read a table written by `load_books`."""
    return read_table_or_empty(
        spark, f"{snapshot_dir}/{table}.parquet", get_snapshot_schema(table)
    )


def load_book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the books and return control totals of the stored lots per client and security."""
    snapshot_dir = make_unique_path(spark, "books")
    load_books(TableFolder(spark, data_dir), snapshot_dir)
    return holdings_by_security(read_snapshot(spark, snapshot_dir, "position_history"))


def export_book_positions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Export the book positions twice to one directory and return totals per export and date.

    Equal totals for the two run IDs show that an export does not modify the previous one.
    """
    export_dir = make_unique_path(spark, "exports")
    table = "book_positions"
    positions_df = book_positions(spark, data_dir, rules).withColumn(
        "maturity_date", date_format("maturity_date", "yyyy/MM/dd")
    )
    run_ids = [export_table(positions_df, export_dir, table) for _ in range(2)]
    exported_df = read_exports(spark, export_dir, table, dict(positions_df.dtypes))
    # min() on strings needs a sort-based aggregate, so pre-aggregate to distinct maturities.
    maturity_totals_df = exported_df.groupBy(
        "date_stamp", "run_id", "maturity_date"
    ).agg(count("*").alias("row_count"), total("quantity").alias("quantity"))
    export_no = array_position(lit(run_ids), col("run_id")).cast("int")
    return maturity_totals_df.groupBy(
        export_no.alias("export_no"), "date_stamp", "run_id"
    ).agg(
        F.sum("row_count").alias("row_count"),
        total("quantity").alias("total_quantity"),
        F.min("maturity_date").alias("first_maturity"),
        F.max("maturity_date").alias("last_maturity"),
    )
