"""Fund registry conflicts, identity clusters and SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    equal_null,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tieout.ledgers import Ledgers
from tieout.operators.graphs import find_connected_groups, compute_hops_to_root
from tieout.plans.feeds.readers import read_fund_registry
from tieout.rules import DEFAULT_RULES
from tieout.sinks.daily import (
    get_batch_number,
    prepare_dates_to_merge,
    iter_daily_batches,
)
from tieout.sinks.inputs import compute_input_versions
from tieout.sinks.keyed import KeyedTable
from tieout.sources.feeds import REGISTRY_FEED
from tieout.sources.schemas import TableSchema
from tieout.workspace import checkpoint_df, make_unique_path

TRACKED_COLUMNS = ("account", "fund_name", "fund_short_name")
HISTORY_SCHEMA: TableSchema = {
    "tax_id": "string",
    "version": "bigint",
    **dict.fromkeys(TRACKED_COLUMNS, "string"),
    "valid_from": "date",
    "valid_to": "date",
}


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax ids with multiple short names, and short names with multiple tax ids, per date.

    Deduplicating to the first record can drop a fund or attribute its positions to another.
    ``chosen`` is the counterpart that was kept, if any.
    """
    pairs = (
        read_fund_registry(spark, data_dir)
        .filter("tax_id IS NOT NULL AND fund_short_name IS NOT NULL")
        .groupBy("tax_id", "fund_short_name", "as_of_date")
        .agg(count("*").alias("records"), bool_or("kept").alias("kept"))
    )
    unpivot_sql = """
        stack(2, 'tax_id', tax_id, fund_short_name, 'short_name', fund_short_name, tax_id)
        AS (kind, subject, counterpart)
    """
    return (
        pairs.selectExpr("as_of_date", "records", "kept", unpivot_sql)
        .groupBy("subject", "kind", "as_of_date")
        .agg(
            count("*").alias("alternatives"),
            F.sum("records").alias("records"),
            expr("max(counterpart) FILTER (WHERE kept) AS chosen"),
        )
        .filter("alternatives > 1")
        .select("as_of_date", "kind", "subject", "alternatives", "records", "chosen")
    )


def cluster_fund_identities(registry: DataFrame) -> DataFrame:
    """Cluster the registry's tax ids by shared short names and accounts."""
    # A record with neither gets a key unique to its tax id, so the tax id stays in the output.
    link_keys_sql = """
        IF(account IS NULL AND fund_short_name IS NULL,
           array('tax id ' || tax_id),
           array_compact(array('account ' || account, 'name ' || fund_short_name)))
    """
    records = registry.filter("tax_id IS NOT NULL")
    edges = checkpoint_df(
        records.selectExpr("tax_id", f"explode({link_keys_sql}) AS shared").distinct()
    )
    clusters = find_connected_groups(edges, "tax_id", "shared")
    return compute_hops_to_root(edges, clusters, "tax_id", "shared").selectExpr(
        "tax_id", "group_id AS cluster_id", "group_members AS cluster_size", "hops"
    )


def fund_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of funds that share short names or accounts across all dates.

    ``cluster_id`` is the cluster's lowest tax id; ``hops`` is the shortest path length to it.
    """
    return cluster_fund_identities(
        Ledgers.open(spark, data_dir, DEFAULT_RULES).registry
    )


def get_registry_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the registry history table, which has one row per fund and version."""
    return KeyedTable(spark, path, HISTORY_SCHEMA, keys=["tax_id", "version"])


def merge_registry_snapshot(
    history: KeyedTable, snapshot: DataFrame, day: date
) -> None:
    """Close the versions that were changed or deleted on ``day``, and insert the new versions."""
    latest_versions = (
        history.read()
        .groupBy("tax_id")
        .agg(max_by(struct(*HISTORY_SCHEMA), "version").alias("stored"))
    )
    incoming = snapshot.select("tax_id", struct(*TRACKED_COLUMNS).alias("listed"))
    is_open = expr("stored IS NOT NULL AND stored.valid_to IS NULL")
    current_values = when(
        is_open, struct(*(f"stored.{name}" for name in TRACKED_COLUMNS))
    )
    closed_version = col("stored").withField("valid_to", lit(day))
    new_version = struct(
        "tax_id",
        (zeroifnull("stored.version") + 1).alias("version"),
        *(f"listed.{name}" for name in TRACKED_COLUMNS),
        lit(day).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )
    versions = array(
        when(is_open, closed_version), when(isnotnull("listed"), new_version)
    )
    changes = latest_versions.join(incoming, "tax_id", "full").filter(
        ~equal_null(current_values, "listed")
    )
    history.upsert(
        changes.select(inline(array_compact(versions))), get_batch_number(history, day)
    )


def update_registry_history(ledgers: Ledgers, path: str) -> DataFrame:
    """Merge pending snapshots into the history at ``path`` in date order, and return the history.

    If a file arrives late for an already merged date, that date and all later ones are reprocessed.
    """
    history = get_registry_history_table(ledgers.spark, path)
    if dates := prepare_dates_to_merge(
        history, compute_input_versions(ledgers.source, [REGISTRY_FEED]), ledgers.dates
    ):
        identities = Ledgers(ledgers.source, ledgers.rules, dates).fund_identities
        for day, snapshot in iter_daily_batches(
            identities.select("as_of_date", "tax_id", *TRACKED_COLUMNS)
        ):
            merge_registry_snapshot(history, snapshot, day)
    return history.read()


def fund_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each fund's account and names.

    A fund's version is closed when it leaves the registry, and a new one is opened if it returns.
    """
    ledgers = Ledgers.open(spark, data_dir, DEFAULT_RULES)
    return update_registry_history(ledgers, make_unique_path(spark, "registry-history"))
