"""Generic row operators: unions, and deduplication that avoids sorting a group in one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnotnull, lit, min_by, struct, when


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Like `union_all`, adding each input's index as ``source_rank`` for use as a sort key."""
    return union_all(
        *(df.withColumn("source_rank", lit(rank)) for rank, df in enumerate(dfs))
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a one-row generator so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it, and pushes those
    filters below aggregates. It does not push them through a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one row."""
    return df.groupBy(column).count().filter("count > 1").select(column)


def first_non_null(column: str, order_by: Sequence[Column | str]) -> Column:
    """Aggregate to the column's first non-null value, sorted ascending by ``order_by``."""
    return min_by(column, when(isnotnull(column), struct(*order_by)))


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each non-null key, sorted ascending by ``order_by``."""
    columns = df.columns
    other_cols = [name for name in columns if name not in (*keys, *order_by)]
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(struct(*order_by, *other_cols)).alias("first"))
        .selectExpr(*(name if name in keys else f"first.{name}" for name in columns))
    )
