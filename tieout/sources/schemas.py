"""Explicit schemas for every input table. Schema inference is never used."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tieout.errors import SchemaMismatchError
from tieout.functions.amounts import QUANTITY_TYPE

TableSchema = dict[str, str]

FEED_LINES_SCHEMA: TableSchema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "received_at": "timestamp_ntz",
}

TABLE_SCHEMAS: dict[str, TableSchema] = {
    "position_history": {
        "as_of_date": "date",
        "client_id": "bigint",
        "security_id": "bigint",
        "quantity": QUANTITY_TYPE,
        "maturity_date": "timestamp_ntz",
        "posted_at": "timestamp_ntz",
    },
    "securities": {
        "security_id": "bigint",
        "instrument_code": "string",
        "type_id": "bigint",
        "description": "string",
        "issue_date": "timestamp_ntz",
        "maturity_date": "timestamp_ntz",
        "unit_price": QUANTITY_TYPE,
    },
    "security_types": {"type_id": "bigint", "instrument_type": "string"},
    "persons": {"person_id": "bigint", "person_name": "string", "tax_id": "string"},
    "book_clients": {
        "client_id": "bigint",
        "client_name": "string",
        "processing_group": "int",
        "status": "int",
    },
    "excluded_clients": {"client_id": "bigint", "note": "string"},
    "omnibus_lines": FEED_LINES_SCHEMA,
    "fund_lines": FEED_LINES_SCHEMA,
    "holder_lines": FEED_LINES_SCHEMA,
    "registry_lines": FEED_LINES_SCHEMA,
    "fund_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
}


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: TableSchema
) -> DataFrame:
    """Create a typed DataFrame from driver-side rows, such as dates or file names."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    records = from_json(
        lit(rows_json), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def conform_types(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise unless ``df`` has exactly the table's declared columns and types, in any order."""
    expected = TABLE_SCHEMAS[table]
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, expected {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
