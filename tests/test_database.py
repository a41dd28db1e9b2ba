"""Tests for the database source, using a mock JDBC reader. No database is started."""

import json
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from tests.support import make_df
from tieout import cli
from tieout.errors import SchemaMismatchError
from tieout.sources.database import BookDatabase, DatabaseTable
from tieout.sources.schemas import TABLE_SCHEMAS

SOURCE_COLUMN_NAMES = {"as_of_date": "Day", "client_id": "Client", "quantity": "Units"}


@pytest.fixture
def reads(spark, monkeypatch):
    calls = []
    lots_df = make_df(
        spark,
        [("2023-03-24", 7, 1, 5, None, None), ("2023-03-23", 90, 1, 6, None, None)],
        Day="timestamp_ntz",
        Client="int",
        security_id="int",
        Units="int",
        maturity_date="date",
        posted_at="timestamp_ntz",
    )

    def mock_jdbc(_reader, _url, relation, properties, **partition_options):
        calls.append((relation, partition_options))
        return (
            lots_df.selectExpr("min(Client)", "max(Client)")
            if "MIN" in relation
            else lots_df
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    return calls


def make_book_database(spark, column_mapping):
    # The JDBC URL and the password are dummy values.
    tables = {"position_history": DatabaseTable("Lots", column_mapping)}
    return BookDatabase(
        spark, "jdbc:none", tables, {"password": "made-up"}, connections=4
    )


def test_read_partitions_by_id_range_and_conforms_to_schema(spark, reads):
    lots_df = make_book_database(spark, SOURCE_COLUMN_NAMES).read(
        "position_history", [date(2023, 3, 24)]
    )
    assert dict(lots_df.dtypes) == TABLE_SCHEMAS["position_history"]
    assert lots_df.collect() == [(date(2023, 3, 24), 7, 1, 5, None, None)]
    partition_options = {
        "column": "Client",
        "lowerBound": 7,
        "upperBound": 91,
        "numPartitions": 4,
    }
    assert reads[-1] == ("Lots", partition_options)


def test_date_filter_is_pushed_down_to_scan_and_bounds_query(
    spark, reads, tmp_path, monkeypatch, capsys
):
    database = make_book_database(spark, SOURCE_COLUMN_NAMES)
    days = [date(2023, 3, 23), date(2023, 3, 24)]
    database.read("position_history", days)
    assert "WHERE Day >= {d '2023-03-23'} AND Day < {d '2023-03-25'}" in reads[0][0]

    # Substitute a Parquet table for the database so the plan shows the pushed-down filters.
    spark.read.jdbc("", "Lots", {}).write.parquet(str(tmp_path / "lots"))
    monkeypatch.setattr(BookDatabase, "_split", lambda *_: {})
    monkeypatch.setattr(
        BookDatabase, "_load", lambda *_: spark.read.parquet(f"{tmp_path}/lots")
    )
    database.read("position_history", days).explain("formatted")
    assert "GreaterThanOrEqual(Day,2023-03-23" in capsys.readouterr().out


def test_cli_accepts_database_config(spark, tmp_path, monkeypatch):
    settings = {
        "url": "jdbc:none",
        "tables": {"persons": {"name": "People"}},
        "connections": 2,
    }
    (tmp_path / "books.json").write_text(json.dumps(settings))
    sources = []
    monkeypatch.setattr(
        cli, "run_from_files", lambda source, *_: sources.append(source)
    )
    options = f"--books-database {tmp_path}/books.json --feed-files in --output out"
    assert cli.main(f"daily-from-files --run-date 2023-03-27 {options}".split()) == 0
    tables = {"persons": DatabaseTable("People")}
    assert sources[0].books == BookDatabase(spark, "jdbc:none", tables, connections=2)


def test_missing_columns_raise_and_repr_hides_password(spark, reads):
    database = make_book_database(spark, {"as_of_date": "day"})
    with pytest.raises(
        SchemaMismatchError, match="Lots has no column for client_id, quantity$"
    ):
        database.check("position_history")
    assert "made-up" not in repr(database)
