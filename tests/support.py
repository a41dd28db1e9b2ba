"""Helpers for building small input tables and comparing results."""

from collections import Counter
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tieout.sources.schemas import TABLE_SCHEMAS
from tieout.specs import build_spec_sql

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,8)": pa.decimal128(28, 8),
    "decimal(38,6)": pa.decimal128(38, 6),
}
STRING_PARSERS = {
    "string": str,
    "int": int,
    "bigint": int,
    "boolean": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(28,8)": Decimal,
    "decimal(38,6)": Decimal,
}


def cast_row(schema, row):
    """Cast a row's string values to the types in the schema."""
    pairs = zip(schema.values(), row, strict=True)
    return tuple(
        STRING_PARSERS[dtype](value) if isinstance(value, str) else value
        for dtype, value in pairs
    )


def parse_rows(schema, text):
    """Parse semicolon-delimited rows, one per line, treating empty fields as null."""
    lines = (line.strip() for line in text.strip().splitlines())
    return [
        cast_row(schema, [value or None for value in line.split(";")]) for line in lines
    ]


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    records = [dict(zip(schema, cast_row(schema, row), strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, **schema):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, part=0, **tables):
    """Write one Parquet part file per input table; omitted tables get an empty file."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_dir / f"{part}.parquet",
        )
    return str(folder)


def make_feed_line(feed, *values):
    """Build a delimited line from values in ``feed.fields`` order, leaving unused fields empty."""
    fields = [""] * feed.width
    for position, value in zip(feed.fields.values(), values, strict=True):
        fields[position] = value
    return ";".join(fields)


def make_feed_file_rows(
    feed, day, lines, participant="60001", received_at=None, name=None
):
    """Build the rows of one file, adding any header and trailer lines the feed requires."""
    name = name or f"{participant}_{day:%y%m%d}_{feed.ending}"
    received_at = received_at or datetime.combine(day + timedelta(days=1), time(2))
    file_lines = ["HEADER"] * feed.header + list(lines) + ["TRAILER"] * feed.trailer
    return [
        (name, line_no, text, received_at)
        for line_no, text in enumerate(file_lines, start=1)
    ]


def write_feed_files(folder, feed, rows):
    """Write a feed's rows in the custodian's file format: Latin-1 with CRLF line endings."""
    feed_dir = Path(folder, feed.name)
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name in {row[0] for row in rows}:
        text = "".join(f"{row[2]}\r\n" for row in sorted(rows) if row[0] == name)
        (feed_dir / name).write_bytes(text.encode("latin-1"))
    return str(folder)


def row_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def run_spec_query(data_dir, name, select="*", where="true"):
    """Run the named SQL specification on the input tables in ``data_dir`` and return its rows."""
    return run_sql(
        data_dir, f"SELECT {select} FROM ({build_spec_sql(name)}) WHERE {where}"
    )[1]
