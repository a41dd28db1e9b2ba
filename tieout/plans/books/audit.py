"""Data quality checks for book errors that drop or double-count positions in the reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, greatest

from tieout.ledgers import Ledgers
from tieout.operators.book import exclude_generic_codes
from tieout.operators.joins import flag_matching_keys, semi_join
from tieout.operators.rows import find_duplicate_values, union_all
from tieout.rules import DEFAULT_RULES, Rules

# Tax IDs have 11 digits for individuals and 14 for companies and funds.
VALID_TAX_ID_PATTERN = r"\A([0-9]{11}|[0-9]{14})\z"


def book_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violated integrity rule and entity, with the number of failing rows.

    Lots are checked for unknown persons and securities, null and negative quantities and exact
    duplicates; securities for blank codes and unknown types; clients for a missing person record;
    and persons for blank, malformed and duplicate tax IDs. Scope rules are not applied.
    """
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    return union_all(
        _audit_lots(ledgers), _audit_securities(ledgers), _audit_persons(ledgers)
    ).filter("row_count > 0")


def ambiguous_instrument_codes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return codes shared by several securities, flagging type, maturity or price conflicts."""
    ledgers = Ledgers.open(spark, data_dir, rules)
    securities_df = exclude_generic_codes(ledgers.securities, rules)
    duplicates_df = semi_join(
        securities_df,
        find_duplicate_values(securities_df, "instrument_code"),
        ["instrument_code"],
    )
    return (
        flag_matching_keys(duplicates_df, ledgers.history, ["security_id"], "held")
        .groupBy("instrument_code")
        .agg(
            count("*").alias("security_count"),
            F.min("security_id").alias("first_security_id"),
            count_if("held").alias("held_count"),
            count_distinct("type_id").alias("type_count"),
            count_distinct("maturity_date").alias("maturity_count"),
            count_distinct("unit_price").alias("price_count"),
        )
        .withColumn(
            "conflicting", greatest("type_count", "maturity_count", "price_count") > 1
        )
    )


def _audit_lots(ledgers: Ledgers) -> DataFrame:
    history_df = ledgers.history
    client_counts_df = (
        history_df.groupBy(*history_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("client_id")
        .agg(
            expr("sum(copies) AS lots"),
            expr("sum(copies) FILTER (WHERE quantity IS NULL) AS nulls"),
            expr("sum(copies) FILTER (WHERE quantity < 0) AS negatives"),
            expr("sum(copies - 1) AS repeats"),
        )
    )
    known_persons_df = ledgers.persons.selectExpr("client_id", "true AS known")
    security_counts_df = history_df.groupBy("security_id").agg(count("*").alias("lots"))
    return union_all(
        _build_findings(
            client_counts_df.join(known_persons_df, "client_id", "left"),
            "client_id",
            unknown_person="IF(known, 0, lots)",
            null_quantity="nulls",
            negative_quantity="negatives",
            repeated_row="repeats",
        ),
        _build_findings(
            security_counts_df.join(ledgers.securities, "security_id", "left_anti"),
            "security_id",
            unknown_security="lots",
        ),
    )


def _audit_securities(ledgers: Ledgers) -> DataFrame:
    types_df = ledgers.table("security_types").selectExpr("type_id", "true AS typed")
    return _build_findings(
        ledgers.securities.join(types_df, "type_id", "left"),
        "security_id",
        blank_code="instrument_code IS NULL",
        unknown_type="typed IS NULL",
    )


def _audit_persons(ledgers: Ledgers) -> DataFrame:
    persons_df = ledgers.persons
    orphan_clients_df = ledgers.table("book_clients").join(
        persons_df, "client_id", "left_anti"
    )
    return union_all(
        _build_findings(orphan_clients_df, "client_id", client_without_person="true"),
        _build_findings(
            flag_matching_keys(
                persons_df,
                find_duplicate_values(persons_df, "tax_id"),
                ["tax_id"],
                "shared",
            ),
            "client_id",
            blank_tax_id="tax_id IS NULL",
            odd_tax_id=f"tax_id NOT RLIKE r'{VALID_TAX_ID_PATTERN}'",
            shared_tax_id="shared",
        ),
    )


def _build_findings(
    entities_df: DataFrame, id_col: str, **rule_exprs: str
) -> DataFrame:
    """Unpivot to one row per entity and rule. A rule is a SQL predicate or a failing row count."""
    stack_args = ", ".join(
        f"'{rule}', CAST({sql} AS bigint)" for rule, sql in rule_exprs.items()
    )
    stack_sql = f"stack({len(rule_exprs)}, {stack_args}) AS (rule, row_count)"
    return entities_df.selectExpr(id_col, stack_sql).selectExpr(
        "rule", f"{id_col} AS entity_id", "row_count"
    )
