"""Fuzzy matching of instruments left unmatched on both sides by a typo in one side's code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.text import fold_code
from tieout.operators.joins import lookup
from tieout.operators.similarity import join_within_one_edit
from tieout.plans.comparisons import reconcile_instruments
from tieout.rules import DEFAULT_RULES, Rules
from tieout.workspace import checkpoint_df


def miscoded_instrument_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return same-date pairs of book-only and custody-only codes within an edit distance of one.

    Codes are compared on letters and digits only, ignoring case. Every qualifying pair is returned.
    """
    reconciled = reconcile_instruments(spark, data_dir, rules)
    one_sided = checkpoint_df(reconciled.filter("book_only OR custody_only"))
    book, custody = (
        one_sided.filter(f"{side}_only").select(
            "as_of_date",
            col("instrument_code").alias(f"{side}_code"),
            fold_code("instrument_code").alias(f"{side}_folded"),
            f"{side}_qty",
        )
        for side in ("book", "custody")
    )
    pairs = join_within_one_edit(
        book, custody, "book_folded", "custody_folded", ["as_of_date"]
    )
    pairs = lookup(book, pairs, ["book_folded", "as_of_date"], "inner")
    pairs = lookup(custody, pairs, ["custody_folded", "as_of_date"], "inner")
    return pairs.filter("book_code <> custody_code").selectExpr(
        "as_of_date",
        "book_code",
        "custody_code",
        "distance",
        "book_qty",
        "custody_qty",
        "book_qty = custody_qty AS same_quantity",
    )
