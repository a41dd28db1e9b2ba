"""Predict which breaks will still be open on the next business day.

The model is a tree of observed rates over three low-cardinality categorical features. Each node's
rate is smoothed towards its parent's, more strongly the fewer observations it has. Fitting is a
single aggregation of integer counts, so it is scalable and deterministic.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lead,
    lit,
    map_from_arrays,
    when,
)

from tieout.ledgers import Ledgers
from tieout.operators.calendar import Calendar, checkpoint_with_calendar
from tieout.operators.compare import BREAK_PREDICATE, POSITION_KEYS
from tieout.plans.breaks.causes import label_causes, with_previous_observation
from tieout.rules import DEFAULT_RULES, Rules

# Ordered from most to least predictive. Each uses only the break's date and the previous date.
FEATURES = ("history", "cause", "moved")
# Pseudo-count for smoothing: the parent's rate counts as this many observed breaks.
PRIOR_WEIGHT = 5


@dataclass(frozen=True)
class PersistenceModel:
    """Persistence probabilities keyed by path of feature values; the empty path is the root."""

    rates: dict[tuple[str, ...], float]

    @classmethod
    def fit(cls, breaks: DataFrame) -> "PersistenceModel":
        """Fit the model on breaks that have the feature columns and the ``persisted`` label."""
        total_counts = Counter()
        persisted_counts = Counter()
        # Safe to collect: at most 112 rows (4 history x 7 cause x 4 moved values).
        leaf_counts = (
            breaks.groupBy(*FEATURES).agg(F.count("*"), count_if("persisted")).collect()
        )
        for *values, count, persisted in leaf_counts:
            for depth in range(len(FEATURES) + 1):
                total_counts[tuple(values[:depth])] += count
                persisted_counts[tuple(values[:depth])] += persisted
        rates = {(): (persisted_counts[()] + 1) / (total_counts[()] + 2)}
        for path in sorted(total_counts.keys() - {()}, key=len):
            prior = PRIOR_WEIGHT * rates[path[:-1]]
            rates[path] = (persisted_counts[path] + prior) / (
                total_counts[path] + PRIOR_WEIGHT
            )
        return cls(rates)

    def probability(self) -> Column:
        """Return the rate of the deepest node on a break's path that was seen in training."""
        rate_map = map_from_arrays(
            lit(["/".join(path) for path in self.rates]), lit(list(self.rates.values()))
        )
        depths = range(len(FEATURES), -1, -1)
        return coalesce(
            *(rate_map[concat_ws("/", *FEATURES[:depth])] for depth in depths)
        )


def build_break_features(breaks: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the features and the ``persisted`` label from breaks with a ``last_seen`` column."""
    previous_date = calendar.before("as_of_date")
    next_break_date = lead("as_of_date").over(
        Window.partitionBy(*POSITION_KEYS).orderBy("as_of_date")
    )
    enriched = label_causes(breaks, calendar).withColumns(
        {
            "is_first_date": previous_date.isNull(),
            "was": when(col("last_seen.as_of_date") == previous_date, col("last_seen")),
            "persisted": (next_break_date == calendar.after("as_of_date")).eqNullSafe(
                True
            ),
        }
    )
    return enriched.selectExpr(
        "as_of_date",
        *POSITION_KEYS,
        "persisted",
        """CASE WHEN is_first_date THEN 'unknown'
                WHEN was.diff = diff THEN 'same'
                WHEN was.diff <> 0 THEN 'changed'
                ELSE 'new' END AS history""",
        "cause",
        """concat(IF(was.custody_qty <=> custody_qty, 'still', 'custody'), ' ',
                  IF(was.book_qty <=> book_qty, 'still', 'book')) AS moved""",
    )


def predict_break_persistence(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the second-latest date's breaks with their predicted and actual persistence.

    The model is trained on all earlier breaks. The result is empty with fewer than three dates.
    """
    comparison = with_previous_observation(
        Ledgers.open(spark, data_dir, rules).by_holder
    )
    breaks, calendar = checkpoint_with_calendar(comparison, keep=BREAK_PREDICATE)
    features = build_break_features(breaks, calendar)
    test_date = lit(calendar.dates[-2] if len(calendar.dates) >= 3 else None)
    model = PersistenceModel.fit(features.filter(col("as_of_date") < test_date))
    return features.filter(col("as_of_date") == test_date).select(
        "as_of_date",
        *POSITION_KEYS,
        "persisted",
        model.probability().alias("probability"),
    )
