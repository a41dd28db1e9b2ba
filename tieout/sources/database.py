"""Read the book tables from their source database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.errors import SchemaMismatchError
from tieout.sources.schemas import TABLE_SCHEMAS, conform_types
from tieout.sources.tables import Source, filter_table_by_dates

# The ID column used to partition each table's read across JDBC connections.
JDBC_PARTITION_COLUMNS = {
    "position_history": "client_id",
    "securities": "security_id",
    "persons": "person_id",
    "book_clients": "client_id",
}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table name, with a mapping from declared to database column names where they differ."""

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def column(self, declared_name: str) -> str:
        return self.columns.get(declared_name, declared_name)


@dataclass(frozen=True)
class BookDatabase(Source):
    """A JDBC source with partitioned reads for large tables and predicate pushdown.

    ``properties`` are JDBC connection properties such as the user and password. If the feeds are
    not in the database, pass this source to `FeedFolders` as ``books``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    tables: Mapping[str, DatabaseTable] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        db_table = self._remote(table)
        if dates and "as_of_date" in TABLE_SCHEMAS[table]:
            # A range filter on the raw column is pushed down; a filter applied after a cast is not.
            date_column, start, end = (
                db_table.column("as_of_date"),
                min(dates),
                max(dates) + timedelta(1),
            )
            where_clause = f" WHERE {date_column} >= {{d '{start}'}} AND {date_column} < {{d '{end}'}}"
            df = self._load(db_table.name, **self._split(table, where_clause))
            start, end = (
                lit(day).cast(df.select(date_column).dtypes[0][1])
                for day in (start, end)
            )
            df = df.filter((df[date_column] >= start) & (df[date_column] < end))
        else:
            df = self._load(db_table.name, **self._split(table))
        renamed_df = df.select(
            *(df[db_table.column(name)].alias(name) for name in TABLE_SCHEMAS[table])
        )
        return filter_table_by_dates(
            conform_types(renamed_df, TABLE_SCHEMAS[table]), table, dates
        )

    def check(self, table: str) -> None:
        db_table = self._remote(table)
        db_columns = {name.lower() for name in self._load(db_table.name).columns}
        if missing_columns := [
            name
            for name in TABLE_SCHEMAS[table]
            if db_table.column(name).lower() not in db_columns
        ]:
            raise SchemaMismatchError(
                f"{db_table.name} has no column for {', '.join(missing_columns)}"
            )

    def _remote(self, table: str) -> DatabaseTable:
        return self.tables.get(table, DatabaseTable(table))

    def _split(self, table: str, where_clause: str = "") -> dict[str, object]:
        """Return JDBC options that partition the read by ID range, or ``{}`` for a small or empty table."""
        if table not in JDBC_PARTITION_COLUMNS:
            return {}
        db_table = self._remote(table)
        column = db_table.column(JDBC_PARTITION_COLUMNS[table])
        bounds_query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {db_table.name}{where_clause}"
        min_id, max_id = self._load(f"({bounds_query}) bounds").first()
        if min_id is None:
            return {}
        return {
            "column": column,
            "lowerBound": int(min_id),
            "upperBound": int(max_id) + 1,
            "numPartitions": self.connections,
        }

    def _load(self, relation: str, **partition_options: object) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, relation, properties=properties, **partition_options
        )
