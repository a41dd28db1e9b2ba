"""Anomaly detection on position sizes and changes, whether or not the positions reconcile.

An error present in both custody and book data reconciles perfectly, so it can only be detected
against a baseline. Baselines are fitted per peer group (instrument type and holder kind) as the
median and interquartile range of log values, both of which are robust to outliers. The log change
is undefined for a move to or from zero, and a gap has no quantity, so those events are scored by
their rarity within the peer group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    percentile,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from tieout.functions.display import MISSING
from tieout.ledgers import Ledgers
from tieout.operators.calendar import Calendar
from tieout.operators.compare import POSITION_KEYS
from tieout.operators.joins import lookup, materialize_dimension
from tieout.operators.rows import dedupe_first
from tieout.plans.breaks.causes import with_previous_observation
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import staged

PEER_GROUP_COLUMNS = ("instrument_type", "holder_kind")
SIGNALS = ("size", "change")
EVENTS = ("to_zero", "from_zero", "gap")
PERSON_TAX_ID_DIGITS = 11
# The standard threshold for a robust z-score (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5
# A normal distribution's interquartile range, in standard deviations.
IQR_PER_STDDEV = 1.349
# In log10 units. Keeps a doubling from being flagged even when the peer group has no variance.
MIN_SPREAD = 0.1


def compute_position_signals(
    comparison: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Compute log face value and log growth since the last observation, per position and date.

    If the book and custody quantities differ, the one with the larger absolute value is used.
    """

    def larger_quantity_sql(prefix: str) -> str:
        custody = f"zeroifnull({prefix}custody_qty)"
        book = f"zeroifnull({prefix}book_qty)"
        return f"IF(abs({custody}) > abs({book}), {custody}, {book})"

    priced_securities = security_master.filter("unit_price > 0").select(
        "instrument_code", "security_id", "instrument_type", "unit_price"
    )
    terms = dedupe_first(priced_securities, ["instrument_code"], ["security_id"])
    positions = with_previous_observation(comparison).selectExpr(
        "as_of_date",
        *POSITION_KEYS,
        "diff = 0 AS sides_agree",
        f"{larger_quantity_sql('')} AS quantity",
        f"IF(last_seen IS NULL, NULL, {larger_quantity_sql('last_seen.')}) AS previous_quantity",
        "last_seen.as_of_date AS previous_date",
    )
    return lookup(
        positions, materialize_dimension(terms), ["instrument_code"]
    ).selectExpr(
        *positions.columns,
        f"coalesce(instrument_type, '{MISSING}') AS instrument_type",
        f"IF(length(tax_id) <= {PERSON_TAX_ID_DIGITS}, 'person', 'entity') AS holder_kind",
        "log10(abs(double(quantity)) * double(unit_price)) AS size",
        "nullif(log10(abs(try_divide(double(quantity), double(previous_quantity)))), 0) AS change",
    )


def with_events(signals: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``event`` for positions that moved to or from zero, or reappeared after a date gap."""
    event = (
        when(expr("quantity = 0 AND previous_quantity <> 0"), "to_zero")
        .when(expr("quantity <> 0 AND previous_quantity = 0"), "from_zero")
        .when(col("previous_date") < calendar.before("as_of_date"), "gap")
    )
    return signals.withColumn("event", event)


def fit_peer_baselines(signals: DataFrame) -> DataFrame:
    """Compute the quartiles of each signal and the rate of each event per peer group.

    Rounding the logs to two decimals leaves at most a few thousand distinct values, so the exact
    percentile's histogram stays small regardless of group size.
    """
    return signals.groupBy(*PEER_GROUP_COLUMNS).agg(
        *(
            percentile(rint(col(name) * 100) / 100, [0.25, 0.5, 0.75]).alias(
                f"{name}_norm"
            )
            for name in SIGNALS
        ),
        *(
            expr(
                f"try_divide(count_if(event = '{name}'), count(previous_date)) AS {name}_rate"
            )
            for name in EVENTS
        ),
    )


def score_signals(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add a robust z-score per signal and event, their maximum as ``score``, and ``anomaly``."""
    score_exprs = [f"""zeroifnull(abs({name} - {name}_norm[1]) / greatest(
                ({name}_norm[2] - {name}_norm[0]) / {IQR_PER_STDDEV}, {MIN_SPREAD}
            )) AS {name}_score""" for name in SIGNALS]
    rate = coalesce(
        *(when(col("event") == name, col(f"{name}_rate")) for name in EVENTS)
    )
    return (
        lookup(signals, baselines, PEER_GROUP_COLUMNS)
        .selectExpr("*", *score_exprs)
        .withColumn("event_score", zeroifnull(sqrt((1 - rate) / rate)))
        .selectExpr("*", "greatest(size_score, change_score, event_score) AS score")
        .selectExpr(
            "*",
            f"""CASE WHEN quantity < 0 THEN 'negative'
                     WHEN score < {ANOMALY_THRESHOLD} THEN NULL
                     WHEN score = event_score THEN event
                     WHEN change_score > size_score THEN 'change'
                     ELSE 'size' END AS anomaly""",
        )
    )


def score_position_anomalies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each holder position with its anomaly ``score``, in standard deviations from peers.

    ``anomaly`` is ``size``, ``change``, ``negative``, ``to_zero``, ``from_zero``, ``gap`` or null.
    Anomalies where ``sides_agree`` is true would not be caught by reconciliation.
    """
    ledgers = Ledgers.open(spark, data_dir, rules)
    signals = staged(compute_position_signals(ledgers.by_holder, ledgers.master))
    signals = with_events(signals, Calendar.of(signals))
    return score_signals(
        signals, materialize_dimension(fit_peer_baselines(signals))
    ).select(
        "as_of_date",
        *POSITION_KEYS,
        "quantity",
        "previous_quantity",
        "sides_agree",
        "size_score",
        "change_score",
        "event_score",
        "score",
        "anomaly",
    )
