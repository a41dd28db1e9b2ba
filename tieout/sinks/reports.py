"""Read and write exception reports as typed Parquet tables and as text sheets for the desk."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    create_map,
    expr,
    lit,
    regexp_count,
)

from tieout.files import get_first_entry, escape_glob
from tieout.functions.dates import date_stamp
from tieout.functions.display import SEPARATOR, format_delimited_line
from tieout.operators.reports import REPORT_SCHEMAS
from tieout.operators.rows import union_all
from tieout.operators.running import renumber_across_partitions, add_row_numbers
from tieout.sinks.partitions import read_table_or_empty, replace_partitions
from tieout.sources.schemas import TableSchema, conform_types, empty_table
from tieout.sources.tables import filter_by_dates
from tieout.workspace import run_in_parallel, staged

SHEET_ROWS_SCHEMA: TableSchema = {
    "sheet": "string",
    "as_of_date": "date",
    "row_no": "bigint",
    "line": "string",
}


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    root: str,
    dates: Sequence[date],
) -> None:
    """Overwrite the given date partitions of each report under ``root/report/as_of_date=...``.

    An empty report writes no files but still clears the rows of any previous run.
    """
    partitions = [(day,) for day in dates]
    run_in_parallel(
        spark,
        *(
            partial(
                replace_partitions, df, f"{root}/{name}", ["as_of_date"], partitions
            )
            for name, df in reports.items()
        ),
    )


def read_report(
    spark: SparkSession, root: str, report: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read a stored report, optionally filtered to the given dates."""
    return filter_by_dates(
        read_table_or_empty(spark, f"{root}/{report}", REPORT_SCHEMAS[report]), dates
    )


def build_sheet_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Format each report row as a delimited text ``line``.

    Rows are numbered within each sheet and date, ordered by instrument code and then line text.
    """
    lines_df = union_all(
        *(
            df.select(
                lit(name).alias("sheet"),
                "as_of_date",
                "instrument_code",
                format_delimited_line(
                    [df.schema[column] for column in _sheet_columns(name)]
                ).alias("line"),
            )
            for name, df in reports.items()
        )
    )
    sort_columns = [asc_nulls_last("instrument_code"), "line"]
    numbered_df = add_row_numbers(
        lines_df, ["sheet", "as_of_date"], sort_columns, "row_no"
    )
    return numbered_df.select("sheet", "as_of_date", "row_no", "line")


def write_sheets(df: DataFrame, root: str, dates: Sequence[date]) -> None:
    """Overwrite all sheets for the given dates under ``root/sheet=.../date_stamp=yyyyMMdd``.

    Sheets are UTF-8 text. Read in name order, a sheet's part files contain a header followed by
    the lines in ``row_no`` order. Large sheets span several part files so that no single task has
    to write a whole sheet.
    """
    header_by_sheet = create_map(
        *(
            lit(item)
            for name in REPORT_SCHEMAS
            for item in (name, SEPARATOR.join(_sheet_columns(name)))
        )
    )
    headers_df = df.filter("row_no = 1").withColumns(
        {"row_no": lit(0), "line": header_by_sheet[col("sheet")]}
    )
    sort_columns = ["sheet", "date_stamp", "row_no"]
    output_df = (
        union_all(headers_df, df)
        .withColumn("date_stamp", date_stamp("as_of_date"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("sheet", "date_stamp", "line")
    )
    partitions = [(name, f"{day:%Y%m%d}") for name in REPORT_SCHEMAS for day in dates]
    replace_partitions(output_df, root, ["sheet", "date_stamp"], partitions, "text")


def read_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Read all sheets back in the `build_sheet_rows` format. Quoted fields may span lines."""
    if not get_first_entry(spark, root, "sheet=*/date_stamp=*/part-*"):
        return empty_table(spark, SHEET_ROWS_SCHEMA)
    lines_df = spark.read.text(escape_glob(root), lineSep="\n").selectExpr(
        "sheet",
        "to_date(string(date_stamp), 'yyyyMMdd') AS as_of_date",
        "_metadata.file_name AS part",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value",
    )
    file_keys = ["sheet", "as_of_date", "part"]
    running_window = Window.partitionBy(*file_keys).orderBy("place")
    quote_count = regexp_count("value", lit('"'))
    records_df = (
        lines_df.withColumn(
            "starts_row",
            (F.sum(quote_count).over(running_window) - quote_count) % 2 == 0,
        )
        .withColumn("record", count_if("starts_row").over(running_window))
        .groupBy(*file_keys, "record")
        .agg(expr("listagg(value, '\\n') WITHIN GROUP (ORDER BY place) AS line"))
    )
    numbered_df = renumber_across_partitions(
        staged(records_df), ["sheet", "as_of_date"], "part", "record"
    )
    data_rows_df = numbered_df.withColumn("row_no", col("record") - 1).filter(
        "row_no > 0"
    )
    return conform_types(data_rows_df, SHEET_ROWS_SCHEMA)


def _sheet_columns(report: str) -> list[str]:
    """Return the report's columns except ``as_of_date``, which is already in the sheet's path."""
    return [column for column in REPORT_SCHEMAS[report] if column != "as_of_date"]
