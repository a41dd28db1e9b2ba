"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from tieout.functions.dates import week_start
from tieout.functions.display import MISSING
from tieout.ledgers import Ledgers
from tieout.operators.compare import INSTRUMENT_DAY_KEYS, POSITION_KEYS
from tieout.operators.joins import lookup, materialize_dimension
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.partitions import read_table_or_empty, replace_partitions
from tieout.sources.schemas import TableSchema
from tieout.workspace import make_unique_path

# HyperLogLog precision: the standard error is 0.8% with 2^14 registers and 0.4% with 2^16.
HOLDER_SKETCH_BITS = 14
POSITION_SKETCH_BITS = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HOLDER_SKETCH_SCHEMA: TableSchema = {
    "instrument_code": "string",
    "as_of_date": "date",
    "line_count": "bigint",
    "sketch": "binary",
}


def store_holder_sketches(ledgers: Ledgers, path: str) -> None:
    """Write one holder sketch per date and instrument, overwriting the ledgers' date partitions."""
    sketches = (
        ledgers.holder_positions.dropna(subset=list(POSITION_KEYS))
        .filter("quantity > 0")
        .groupBy(*INSTRUMENT_DAY_KEYS)
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("tax_id", HOLDER_SKETCH_BITS).alias("sketch"),
        )
    )
    replace_partitions(
        sketches, path, ["as_of_date"], [(day,) for day in ledgers.dates or ()]
    )


def estimate_weekly_holders(spark: SparkSession, path: str) -> DataFrame:
    """Merge stored daily sketches into weekly holder counts; a null week covers all dates."""
    periods = array(week_start("as_of_date"), lit(None))
    return (
        read_table_or_empty(spark, path, HOLDER_SKETCH_SCHEMA)
        .withColumn("week_start", explode(periods))
        .groupBy("instrument_code", "week_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("holders"),
        )
    )


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct holders of each instrument, per week and overall."""
    path = make_unique_path(spark, "holder-sketches")
    store_holder_sketches(Ledgers.open(spark, data_dir, DEFAULT_RULES), path)
    return estimate_weekly_holders(spark, path)


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 lot values per date and type, to set materiality thresholds."""
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    security_terms = ledgers.master.select(
        "security_id", "instrument_type", "unit_price"
    )
    lots = lookup(
        ledgers.history, materialize_dimension(security_terms), ["security_id"], "inner"
    )
    percentiles = percentile_approx(
        _lot_value(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lots.filter(
            "quantity > 0 AND unit_price > 0 OR quantity < 0 AND unit_price < 0"
        )
        .fillna({"instrument_type": MISSING})
        .groupBy("as_of_date", "instrument_type")
        .agg(
            count("*").alias("lots"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_position_overlap(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the distinct positions per date in custody, in the books and in both.

    Sketches avoid grouping and joining by position, which makes this a cheap check for an
    incorrect or truncated file before the full reconciliation.
    """
    ledgers = Ledgers.open(spark, data_dir, rules)
    sides = {
        "custody": ledgers.custody_holdings,
        "book": ledgers.in_scope(ledgers.history),
    }
    positions = union_all(
        *(df.withColumn(side, xxhash64(*POSITION_KEYS)) for side, df in sides.items())
    ).dropna(subset=list(POSITION_KEYS))

    def estimate_distinct(position_hash: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(position_hash, POSITION_SKETCH_BITS))

    counts = positions.groupBy("as_of_date").agg(
        estimate_distinct("custody").alias("custody_count"),
        estimate_distinct("book").alias("book_count"),
        estimate_distinct(coalesce("custody", "book")).alias("either"),
    )
    return counts.selectExpr(
        "as_of_date",
        "custody_count",
        "book_count",
        """greatest(0, least(custody_count + book_count - either, custody_count, book_count))
           AS common_count""",
    )


def _lot_value() -> Column:
    """Return quantity times price as a double, using decimal arithmetic where 38 digits suffice."""
    decimal_product = (
        "try_cast(quantity AS decimal(20,8)) * try_cast(unit_price AS decimal(17,8))"
    )
    return expr(
        f"coalesce(double({decimal_product}), double(quantity) * double(unit_price))"
    )
