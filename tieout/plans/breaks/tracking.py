"""Break trends over time and overall reconciliation match rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from tieout.functions.display import MISSING
from tieout.ledgers import Ledgers
from tieout.operators.calendar import (
    aggregate_consecutive_runs,
    checkpoint_with_calendar,
)
from tieout.operators.compare import (
    INSTRUMENT_DAY_KEYS,
    BREAK_PREDICATE,
    POSITION_KEYS,
    POSITION_DAY_KEYS,
)
from tieout.operators.instruments import attach_master_type
from tieout.operators.rows import union_all
from tieout.rules import DEFAULT_RULES, Rules


def break_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per run of consecutive business dates on which an instrument had a break."""
    differences = Ledgers.open(spark, data_dir, rules).by_instrument.select(
        *INSTRUMENT_DAY_KEYS, "diff"
    )
    breaks, calendar = checkpoint_with_calendar(differences, keep=BREAK_PREDICATE)
    episodes = aggregate_consecutive_runs(
        breaks,
        ["instrument_code"],
        calendar.position("as_of_date"),
        min_by("diff", "as_of_date").alias("first_diff"),
        max_by("diff", "as_of_date").alias("last_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
    )
    return episodes.withColumn("is_open", calendar.after("end_date").isNull())


def break_roll_forward(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll forward the daily count of holder breaks: opening + opened - cleared = closing."""
    differences = Ledgers.open(spark, data_dir, rules).by_holder.select(
        *POSITION_DAY_KEYS, "diff"
    )
    breaks, calendar = checkpoint_with_calendar(differences, keep=BREAK_PREDICATE)
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("as_of_date")
    is_consecutive = lag("as_of_date").over(position_window) == calendar.before(
        "as_of_date"
    )
    with_previous_diff = breaks.select(
        "as_of_date",
        "diff",
        when(is_consecutive, lag("diff").over(position_window)).alias("diff_before"),
    )
    brought_forward = breaks.select(
        calendar.after("as_of_date").alias("as_of_date"),
        lit(True).alias("brought_forward"),
    )
    date_spine = spark.range(1).select(explode(calendar.as_array()).alias("as_of_date"))
    return (
        union_all(
            with_previous_diff,
            brought_forward.filter("as_of_date IS NOT NULL"),
            date_spine,
        )
        .groupBy("as_of_date")
        .agg(
            expr("count(brought_forward) AS opening"),
            expr("count(diff) - count(diff_before) AS opened"),
            expr("count(brought_forward) - count(diff_before) AS cleared"),
            expr("count_if(diff <> diff_before) AS changed"),
            expr("count_if(diff = diff_before) AS unchanged"),
            expr("count(diff) AS closing"),
        )
    )


def match_rate_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the position match rate by date and instrument type.

    A null in either grouping column marks a subtotal row.
    """
    ledgers = Ledgers.open(spark, data_dir, rules)
    # Matched positions need no tax id, so pre-aggregate them before the lookup join and the cube.
    outcome_counts = (
        ledgers.by_holder.groupBy(
            *INSTRUMENT_DAY_KEYS,
            expr(f"IF({BREAK_PREDICATE}, tax_id, NULL)").alias("broken_holder"),
            expr("""
                CASE WHEN diff = 0 THEN 'matched'
                     WHEN zeroifnull(custody_qty) = 0 THEN 'book_only'
                     WHEN zeroifnull(book_qty) = 0 THEN 'custody_only'
                     ELSE 'both_sides' END
            """).alias("outcome"),
        )
        .count()
        .transform(attach_master_type, ledgers.live)
        .fillna({"instrument_type": MISSING})
    )
    return (
        outcome_counts.cube("as_of_date", "instrument_type")
        .agg(
            F.sum("count").alias("positions"),
            *(
                expr(f"sum(IF(outcome = '{outcome}', count, 0)) AS {outcome}")
                for outcome in ("matched", "book_only", "custody_only", "both_sides")
            ),
            count_distinct("broken_holder").alias("holders_with_breaks"),
        )
        .withColumn("match_rate", col("matched") / col("positions"))
    )
