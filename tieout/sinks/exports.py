"""Append-only audit exports of intermediate tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.errors import SchemaMismatchError
from tieout.functions.dates import date_stamp
from tieout.sinks.partitions import read_table_or_empty
from tieout.sources.schemas import TableSchema


def export_table(df: DataFrame, root: str, name: str) -> str:
    """Append ``df`` under ``root/name/date_stamp=<stamp>/run_id=<id>`` and return the new run id."""
    if "as_of_date" not in df.columns:
        raise SchemaMismatchError(f"{name} has no as_of_date to be exported under")
    run_id = str(uuid.uuid4())
    export_df = df.withColumns(
        {"date_stamp": date_stamp("as_of_date"), "run_id": lit(run_id)}
    )
    export_df.write.mode("append").partitionBy("date_stamp", "run_id").parquet(
        f"{root}/{name}"
    )
    return run_id


def read_exports(
    spark: SparkSession, root: str, name: str, schema: TableSchema
) -> DataFrame:
    """Read all exports of a table with the ``date_stamp`` and ``run_id`` partition columns."""
    export_schema = {**schema, "date_stamp": "string", "run_id": "string"}
    return read_table_or_empty(spark, f"{root}/{name}", export_schema)
