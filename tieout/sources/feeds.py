"""Define the file formats of the custodian's four feeds and parse them into typed records.

A feed arrives as lines (``file_name``, ``line_no``, ``line_text``) from files named
``{participant}_{yyMMdd}_{ending}``. Lines are parsed independently, so a file is never collected
into a single task, regardless of its size.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    size,
    split,
    struct,
    substring,
    when,
)

from tieout.errors import RejectedLinesError
from tieout.functions.amounts import (
    QUANTITY_TYPE,
    is_readable_quantity,
    parse_decimal_comma,
)
from tieout.functions.dates import format_compact_date, parse_compact_date
from tieout.functions.text import is_not_blank, normalize_tax_id, trimmed
from tieout.operators.joins import materialize_dimension
from tieout.operators.rows import evaluate_once
from tieout.sources.schemas import TableSchema

FIELD_SEPARATOR = ";"

# Fields not listed here are parsed as trimmed strings.
FIELD_PARSERS = {
    "tax_id": normalize_tax_id,
    "issue_date": parse_compact_date,
    "maturity_date": parse_compact_date,
    "quantity": parse_decimal_comma,
}
FIELD_TYPES = {"issue_date": "date", "maturity_date": "date", "quantity": QUANTITY_TYPE}
# Nearly every job filters on these, so they are parsed up front. Others are parsed only when used.
FILTERED_FIELDS = ("tax_id", "instrument_code", "instrument_type")


@dataclass(frozen=True)
class Feed:
    """A daily file format: name suffix, zero-based positions of the used fields, header and trailer."""

    name: str
    ending: str
    fields: Mapping[str, int]
    width: int
    exact_width: bool = False
    header: bool = False
    trailer: bool = False

    @property
    def table(self) -> str:
        """The name of the input table that holds this feed's lines."""
        return f"{self.name}_lines"


POSITION_FIELDS = {
    "account": 1,
    "instrument_type": 3,
    "instrument_code": 4,
    "issue_date": 8,
    "maturity_date": 9,
    "quantity": 13,
}
HOLDER_FIELDS = {
    "tax_id": 4,
    "holder_name": 5,
    "instrument_type": 7,
    "instrument_code": 8,
    "quantity": 11,
}
REGISTRY_FIELDS = {"account": 0, "fund_name": 1, "tax_id": 2, "fund_short_name": 3}

OMNIBUS_FEED = Feed("omnibus", "POSITIONS.TXT", POSITION_FIELDS, width=14)
FUND_FEED = Feed(
    "fund", "POSITIONS.TXT", {"fund_short_name": 0, **POSITION_FIELDS}, width=14
)
HOLDER_FEED = Feed(
    "holder",
    "HOLDERS.TXT",
    HOLDER_FIELDS,
    width=21,
    exact_width=True,
    header=True,
    trailer=True,
)
REGISTRY_FEED = Feed("registry", "REGISTRY.TXT", REGISTRY_FIELDS, width=4, header=True)
FEEDS = (OMNIBUS_FEED, FUND_FEED, HOLDER_FEED, REGISTRY_FEED)


def extract_file_participant() -> Column:
    """Extract the participant number from a valid ``file_name``."""
    return substring("file_name", 1, 5)


def file_date(feed: Feed) -> Column:
    """Extract the business date from ``file_name``, or null if the name is invalid for the feed."""
    file_name = col("file_name")
    date_str = concat(lit("20"), file_name.substr(7, 6))
    return when(
        file_name.rlike(rf"\A[0-9]{{5}}_[0-9]{{6}}_{re.escape(feed.ending)}\z"),
        format_compact_date(date_str).try_cast("date"),
    )


def filter_lines_by_dates(
    lines_df: DataFrame, feed: Feed, dates: Sequence[date]
) -> DataFrame:
    """Keep the lines from validly named files for the given business dates."""
    # Simple suffix predicates are pushed down to the scan, which can skip other dates' row groups.
    predicates = [
        f"endswith(file_name, '_{day:%y%m%d}_{feed.ending}')" for day in dates
    ]
    return lines_df.filter(" OR ".join(predicates) or "false").filter(
        file_date(feed).isin(list(dates))
    )


def get_record_schema(feed: Feed) -> TableSchema:
    """Return the schema of a feed's records as produced by `select_valid_records`."""
    lineage_columns = {
        "file_name": "string",
        "line_no": "bigint",
        "participant": "string",
    }
    field_types = {name: FIELD_TYPES.get(name, "string") for name in feed.fields}
    return {**lineage_columns, "as_of_date": "date", **field_types}


def summarize_delivered_files(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per validly named file, with its line count and arrival time."""
    files_df = lines_df.groupBy("file_name").agg(
        count("*").alias("line_count"), F.max("received_at").alias("received_at")
    )
    return with_file_metadata(files_df, feed)


def with_file_metadata(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``feed``, ``participant`` and ``as_of_date``, dropping rows with an invalid file name."""
    file_metadata = evaluate_once(
        as_of_date=file_date(feed), participant=extract_file_participant()
    )
    return df.select("*", lit(feed.name).alias("feed"), file_metadata).filter(
        "as_of_date IS NOT NULL"
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate lines into typed columns, skipping blank lines, headers and trailers.

    ``reason`` is null for valid lines, and only rejected lines keep their ``line_text``. Split the
    result with `select_valid_records` and `rejected`. Streaming input is supported for feeds with
    no header or trailer.
    """
    body_df = lines_df.filter(is_not_blank("line_text"))
    if feed.header or feed.trailer:
        body_df = body_df.join(
            _locate_header_and_trailer(body_df, feed),
            ["line_no", "file_name"],
            "left_anti",
        )
    field_exprs = {
        name: FIELD_PARSERS.get(name, trimmed)(get("cells", position))
        for name, position in feed.fields.items()
    }
    eager_fields = {
        name: field_exprs[name] for name in FILTERED_FIELDS if name in field_exprs
    }
    cells = split("line_text", FIELD_SEPARATOR)
    return (
        body_df.select("*", evaluate_once(as_of_date=file_date(feed), cells=cells))
        .select("*", evaluate_once(reason=_rejection_reason(feed), **eager_fields))
        .select(
            "file_name",
            "line_no",
            extract_file_participant().alias("participant"),
            "as_of_date",
            *(
                name if name in eager_fields else expr.alias(name)
                for name, expr in field_exprs.items()
            ),
            "reason",
            F.expr("IF(reason IS NULL, NULL, line_text) AS line_text"),
        )
    )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation, as typed records."""
    return parsed.filter("reason IS NULL").drop("reason", "line_text")


def rejected(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed lines that failed validation, with their source, reason and raw text."""
    return parsed.filter("reason IS NOT NULL").select(
        lit(feed.name).alias("feed"),
        "file_name",
        "line_no",
        "reason",
        "line_text",
        "participant",
        "as_of_date",
    )


def read_records(lines_df: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Return typed records from a feed's validly named files. If ``strict``, raise on rejected lines."""
    parsed = parse_lines(lines_df, feed)
    if strict:
        raise_if_lines_rejected(rejected(parsed, feed))
    return select_valid_records(parsed)


def raise_if_lines_rejected(rejected_df: DataFrame) -> None:
    """Raise if any line was rejected, ignoring misnamed files, which are not part of a delivery."""
    rejected_count, first_rejected = (
        rejected_df.filter("as_of_date IS NOT NULL")
        .agg(count("*"), F.min(struct("feed", "file_name", "line_no", "reason")))
        .first()
    )
    if rejected_count:
        raise RejectedLinesError(
            f"{rejected_count} rejected line(s); the first is line {first_rejected.line_no} of "
            f"{first_rejected.feed} file {first_rejected.file_name}: {first_rejected.reason}"
        )


def _locate_header_and_trailer(body_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each validly named file's header and trailer line numbers, identified by position only."""
    boundary_aggs = [F.min("line_no")] * feed.header + [F.max("line_no")] * feed.trailer
    files_df = with_file_metadata(
        body_df.groupBy("file_name").agg(array(*boundary_aggs).alias("ends")), feed
    )
    return materialize_dimension(
        files_df.select("file_name", explode("ends").alias("line_no"))
    )


def _rejection_reason(feed: Feed) -> Column:
    field_count = size("cells")
    reason = when(isnull("as_of_date"), "bad_file_name").when(
        field_count != feed.width if feed.exact_width else field_count < feed.width,
        "field_count",
    )
    if "quantity" in feed.fields:
        is_valid_quantity = is_readable_quantity(get("cells", feed.fields["quantity"]))
        reason = reason.when(~is_valid_quantity, "bad_quantity")
    return reason
