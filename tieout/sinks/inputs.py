"""Track the input versions of stored results to detect late-arriving files and lots.

Only dated inputs are tracked. Changes to securities, persons or clients apply only to dates
computed after the change.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tieout.operators.rows import union_all
from tieout.sinks.keyed import KeyedTable
from tieout.sources.feeds import Feed
from tieout.sources.schemas import TableSchema, create_literal_df
from tieout.sources.tables import Source

VERSIONS_SCHEMA: TableSchema = {"as_of_date": "date", "version": "bigint"}


def compute_input_versions(
    source: Source, feeds: Sequence[Feed], lots_df: DataFrame | None = None
) -> dict[date, int]:
    """Return a version hash per input date that changes when a file arrives or a lot is posted.

    The hash uses only names, counts and arrival times; feed lines are never read or parsed.
    """
    version_dfs = [
        source.deliveries(feed).selectExpr(
            "as_of_date", f"xxhash64('{feed.name}', participant, version) AS version"
        )
        for feed in feeds
    ]
    if lots_df is not None:
        lots_version = xxhash64(count("*"), F.max("posted_at")).alias("version")
        version_dfs.append(lots_df.groupBy("as_of_date").agg(lots_version))
    return dict(
        union_all(*version_dfs).groupBy("as_of_date").agg(bit_xor("version")).collect()
    )


class InputLog:
    """A job's recorded `compute_input_versions` results, stored at ``path``, one row per date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, VERSIONS_SCHEMA, ["as_of_date"])
        self.versions: dict[date, int] = dict(self._table.read().collect())

    def changed(self, current_versions: Mapping[date, int]) -> list[date]:
        """Return the sorted dates whose input was added, modified or removed."""
        dates = {*current_versions, *self.versions}
        return sorted(
            day for day in dates if current_versions.get(day) != self.versions.get(day)
        )

    def record(
        self, current_versions: Mapping[date, int], dates: Sequence[date]
    ) -> None:
        """Persist the current versions of ``dates``, dropping any that no longer have input."""
        self.versions = {
            day: version for day, version in self.versions.items() if day not in dates
        }
        self.versions |= {
            day: current_versions[day] for day in dates if day in current_versions
        }
        self._table.replace(
            create_literal_df(self._table.spark, self.versions.items(), VERSIONS_SCHEMA)
        )
