"""Operations worklists: highest-value breaks, offsetting breaks and groups of related breaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, min_by, row_number

from tieout.functions.amounts import QUANTITY_TYPE, notional
from tieout.ledgers import Ledgers
from tieout.operators.compare import (
    HOLDER_DAY_KEYS,
    INSTRUMENT_DAY_KEYS,
    POSITION_KEYS,
    POSITION_DAY_KEYS,
    breaks_only,
)
from tieout.operators.graphs import find_connected_groups
from tieout.operators.joins import lookup
from tieout.operators.running import running_max, running_sum
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import checkpoint_df

MAX_WORKLIST_ROWS = 100


def largest_valued_breaks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each day's top 100 holder breaks by absolute notional, ranked in ``priority``."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    prices = (
        ledgers.securities.filter("unit_price IS NOT NULL")
        .groupBy("instrument_code")
        .agg(min_by("unit_price", "security_id").alias("unit_price"))
    )
    priced_breaks = lookup(
        breaks_only(ledgers.by_holder), prices, ["instrument_code"], "inner"
    )
    # Spark applies the limit in each task before the shuffle, so no task receives a full day's rows.
    rank_window = Window.partitionBy("as_of_date").orderBy(
        F.abs("notional").desc(), *POSITION_KEYS
    )
    return (
        priced_breaks.withColumn("notional", notional("unit_price", "diff"))
        .withColumn("priority", row_number().over(rank_window))
        .filter(col("priority") <= MAX_WORKLIST_ROWS)
        .select(
            "as_of_date", "priority", *POSITION_KEYS, "diff", "unit_price", "notional"
        )
    )


def offset_breaks(breaks: DataFrame) -> DataFrame:
    """Match each instrument's surpluses with its shortfalls, largest first.

    A running sum turns each side into contiguous intervals starting at zero. In a sweep over the
    interval starts, only the latest surplus (``giver``) and the latest shortfall (``taker``) can
    form a new overlap, which avoids a pairwise join.
    """
    break_amounts = checkpoint_df(
        breaks.selectExpr(
            *POSITION_DAY_KEYS, "diff > 0 AS gives", "abs(diff) AS amount"
        )
    )
    intervals = running_sum(
        break_amounts,
        [*INSTRUMENT_DAY_KEYS, "gives"],
        [desc("amount"), "tax_id"],
        reach=col("amount"),
    ).selectExpr(
        *INSTRUMENT_DAY_KEYS,
        "gives",
        "reach - amount AS start",
        "struct(reach, tax_id, amount) AS stretch",
    )
    candidate_pairs = running_max(
        intervals,
        INSTRUMENT_DAY_KEYS,
        ["start", "gives"],
        giver=expr("IF(gives, stretch, NULL)"),
        taker=expr("IF(gives, NULL, stretch)"),
    )
    return candidate_pairs.filter(
        "giver.reach > start AND taker.reach > start"
    ).selectExpr(
        "as_of_date",
        "instrument_code",
        "giver.tax_id AS from_tax_id",
        "taker.tax_id AS to_tax_id",
        f"CAST(least(giver.reach, taker.reach) - start AS {QUANTITY_TYPE}) AS quantity",
        "giver.amount = taker.amount AS exact_offset",
    )


def reallocation_proposals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Propose custody transfers between holders with offsetting breaks in the same instrument."""
    return offset_breaks(breaks_only(Ledgers.open(spark, data_dir, rules).by_holder))


def break_cases(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each day's breaks into cases: connected components of the holder-instrument graph.

    The case id is the lowest tax id in the component.
    """
    comparison = Ledgers.open(spark, data_dir, rules).by_holder
    breaks = checkpoint_df(breaks_only(comparison).select(*POSITION_DAY_KEYS))
    cases = find_connected_groups(
        breaks, "tax_id", "instrument_code", within=["as_of_date"]
    )
    return lookup(breaks, cases, HOLDER_DAY_KEYS, "inner").selectExpr(
        "as_of_date",
        *POSITION_KEYS,
        "group_id AS case_id",
        "group_links AS case_breaks",
        "group_members AS case_holders",
    )
