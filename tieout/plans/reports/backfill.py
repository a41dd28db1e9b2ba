"""Resumable report backfill over many business dates, with restatement for late-arriving data."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
)

from tieout.functions.amounts import zero_if_null, total
from tieout.ledgers import Ledgers
from tieout.operators.calendar import Calendar
from tieout.operators.reports import REPORT_SCHEMAS
from tieout.operators.rows import union_all
from tieout.plans.reports.daily import (
    DIGEST_SCHEMA,
    get_complete_dates,
    report_digest,
    write_dates,
)
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.inputs import InputLog, compute_input_versions
from tieout.sinks.keyed import KeyedTable
from tieout.sources.feeds import FEEDS
from tieout.sources.tables import Source, TableFolder
from tieout.workspace import make_unique_path, run_in_parallel, staged

FINISHED, SKIPPED = "finished", "skipped"


def backfill_progress(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the per-date status table: ``finished``, or ``skipped`` if a feed was missing."""
    schema = {"as_of_date": "date", "status": "string"}
    return KeyedTable(spark, f"{output_dir}/backfill_progress", schema, ["as_of_date"])


def run_backfill(
    source: Source,
    output_dir: str,
    rules: Rules,
    first: date = date.min,
    last: date = date.max,
    dates_per_pass: int = 20,
    before_writing: Callable[[Sequence[date]], None] = lambda dates: None,
) -> list[date]:
    """Write the reports for every pending, complete date in the range, and return those dates.

    A date is pending until it is finished, and becomes pending again if a new file or lot arrives.
    Dates are processed in batches that share one pass over the inputs, and are marked finished
    only after all of the batch's reports are written. Skipped dates are retried on the next run.
    """
    progress = backfill_progress(source.spark, output_dir)
    input_log, versions, complete_dates = run_in_parallel(
        source.spark,
        lambda: InputLog(source.spark, f"{output_dir}/backfill_inputs"),
        lambda: compute_input_versions(source, FEEDS, source.read("position_history")),
        lambda: get_complete_dates(source),
    )
    changed_dates = [day for day in input_log.changed(versions) if first <= day <= last]
    status_by_date = dict(progress.read().collect())
    if skipped_dates := [
        day
        for day in changed_dates
        if day not in complete_dates and day not in status_by_date
    ]:
        _record_progress(progress, skipped_dates, SKIPPED)
    pending_dates = [day for day in changed_dates if day in complete_dates]
    before_writing(pending_dates)
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        write_dates(Ledgers(source, rules, batch_dates), output_dir)
        _record_progress(progress, batch_dates, FINISHED)
        input_log.record(versions, batch_dates)
    return pending_dates


def restate(source: Source, output_dir: str, rules: Rules) -> DataFrame:
    """Restate the stored reports for late-arriving data, and return exceptions removed or added.

    Each result row is a `report_digest` row whose count changed from ``rows_before`` to
    ``rows_after``, so a changed quantity appears as one removed row and one added row. Dates
    without new input are neither read nor written.
    """
    spark, previous_digests = source.spark, []

    def snapshot_digest(dates: Sequence[date]) -> None:
        digest = staged(report_digest(spark, output_dir, dates), "digest")
        previous_digests.append(digest.withColumn("is_earlier", lit(True)))

    dates = run_backfill(source, output_dir, rules, before_writing=snapshot_digest)
    return (
        union_all(
            *previous_digests, staged(report_digest(spark, output_dir, dates), "digest")
        )
        .groupBy(*DIGEST_SCHEMA)
        .agg(
            count("is_earlier").alias("rows_before"),
            count_if(isnull("is_earlier")).alias("rows_after"),
        )
        .filter("rows_before <> rows_after")
    )


def summarize_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, instrument count and total quantity per report and finished date."""
    finished = (
        backfill_progress(spark, output_dir).read().filter(col("status") == FINISHED)
    )
    expected = finished.select(
        "as_of_date", explode(lit(list(REPORT_SCHEMAS))).alias("report")
    )
    measures = {
        "row_count": count("*"),
        "instruments": count_distinct("instrument_code"),
        "total_quantity": total("quantity"),
    }
    report_totals = (
        report_digest(spark, output_dir)
        .groupBy("as_of_date", "report")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    summary = expected.join(report_totals, ["as_of_date", "report"], "left")
    return summary.withColumns({name: zero_if_null(name) for name in measures})


def reconciliation_backfill(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the reports for every date that has all four feeds, and return per-report totals."""
    output_dir = make_unique_path(spark, "reports")
    run_backfill(TableFolder(spark, data_dir), output_dir, rules)
    return summarize_backfill(spark, output_dir)


def _record_progress(progress: KeyedTable, dates: Sequence[date], status: str) -> None:
    dates_df = progress.spark.range(1).select(
        explode(Calendar(dates).as_array()).alias("as_of_date")
    )
    progress.upsert(dates_df.withColumn("status", lit(status)))
