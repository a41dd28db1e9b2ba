"""Parallel proportionate-fair (Pfair) scheduling of blocks (Baruah et al., Algorithmica 1996).

Block j of a source with share w is released at slot floor(j / w) and must be scheduled before its
deadline ceil((j + 1) / w). Each slot takes the released block with the earliest deadline.

This rule is sequential, but a chunk of slots only needs to know which blocks are pending at its
start. The number pending after any slot, the *backlog*, depends only on the shares. Which blocks
are pending follows from the minimum backlog since each was released, computed as a running minimum.
"""

import heapq
from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.frames import apply_per_group

SLOTS_PER_CHUNK = 1 << 16
MAX_SLOT = 2**63 - 1

BACKLOG_SCHEMA = "start long, number long, block long, backlog long"
SCHEDULE_COLUMNS = ["slot", "number", "block", "release", "deadline"]


class SourceWeights:
    """Positive weights by source index, as arbitrary-precision integer ``parts`` of a ``total``."""

    def __init__(self, weights: Sequence[float]):
        exact_weights = [Fraction(str(weight)) for weight in weights]
        scale = lcm(*(weight.denominator for weight in exact_weights))
        self.parts = [int(weight * scale) for weight in exact_weights]
        self.total = sum(self.parts)

    def release(self, source_idx: int, block: int) -> int:
        return block * self.total // self.parts[source_idx]

    def deadline(self, source_idx: int, block: int) -> int:
        return min(-(-(block + 1) * self.total // self.parts[source_idx]), MAX_SLOT)

    def released(self, slot: int) -> list[int]:
        """Return the number of blocks released before ``slot`` for each source."""
        return [-(-slot * part // self.total) for part in self.parts]


def build_fair_schedule(
    spark: SparkSession,
    source_weights: SourceWeights,
    num_slots: int,
    chunk_size: int = SLOTS_PER_CHUNK,
) -> DataFrame:
    """Return a row of `SCHEDULE_COLUMNS` for each of the first ``num_slots`` slots.

    Deadline ties are broken by the lower source index. Each task processes one chunk of slots at a
    time, and the result does not depend on ``chunk_size``.
    """

    def compute_chunk_backlogs(chunk: pa.Table) -> pa.Table:
        start = chunk["start"][0].as_py()
        return _compute_min_backlogs(source_weights, max(start - chunk_size, 0), start)

    def schedule_chunk(latest_blocks: pa.Table) -> pa.Table:
        start = latest_blocks["start"][0].as_py()
        chunk_slots = range(start, min(start + chunk_size, num_slots))
        schedule_rows = earliest_deadline_first(
            source_weights,
            _count_served_blocks(source_weights, latest_blocks),
            chunk_slots,
        )
        return pa.table(
            list(np.array(list(schedule_rows), np.int64).T), SCHEDULE_COLUMNS
        )

    chunk_starts_df = spark.range(0, num_slots, chunk_size).toDF("start")
    since_release_window = Window.partitionBy("number", "block").orderBy("start")
    latest_blocks_df = apply_per_group(
        chunk_starts_df, ["start"], compute_chunk_backlogs, BACKLOG_SCHEMA
    )
    latest_blocks_df = latest_blocks_df.withColumn(
        "backlog", F.min("backlog").over(since_release_window)
    )
    return apply_per_group(
        latest_blocks_df,
        ["start"],
        schedule_chunk,
        ", ".join(f"{name} long" for name in SCHEDULE_COLUMNS),
    )


def earliest_deadline_first(
    source_weights: SourceWeights, served_counts: Sequence[int], slots: range
) -> Iterator[tuple[int, ...]]:
    """Yield a `SCHEDULE_COLUMNS` tuple per slot, given each source's count of served blocks."""
    release_queue = sorted(
        (source_weights.release(*next_block), *next_block)
        for next_block in enumerate(served_counts)
    )
    ready_queue = []
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            release, source_idx, block = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (
                    source_weights.deadline(source_idx, block),
                    source_idx,
                    block,
                    release,
                ),
            )
        deadline, source_idx, block, release = heapq.heappop(ready_queue)
        heapq.heappush(
            release_queue,
            (source_weights.release(source_idx, block + 1), source_idx, block + 1),
        )
        yield slot, source_idx, block, release, deadline


def _compute_min_backlogs(
    source_weights: SourceWeights, prev_start: int, start: int
) -> pa.Table:
    """Return each source's last block released before ``start`` and the minimum backlog since.

    Only slots from ``prev_start`` onwards are scanned; earlier slots are covered by other chunks.
    """
    prev_released = source_weights.released(prev_start)
    released = source_weights.released(start)
    release_offsets = [
        source_weights.release(source_idx, block) - prev_start
        for source_idx, blocks in enumerate(map(range, prev_released, released))
        for block in blocks
    ]
    backlog_deltas = (
        np.bincount(np.array(release_offsets, np.int64), minlength=start - prev_start)
        - 1
    )
    backlogs = np.cumsum(np.r_[sum(prev_released) - prev_start, backlog_deltas])
    suffix_min = np.minimum.accumulate(backlogs[::-1])[::-1]
    source_indices = list(range(len(released)))
    last_blocks = [count - 1 for count in released]
    suffix_starts = [
        max(release + 1 - prev_start, 0)
        for release in map(source_weights.release, source_indices, last_blocks)
    ]
    columns = {
        "number": source_indices,
        "block": last_blocks,
        "backlog": suffix_min[suffix_starts],
    }
    return pa.table({"start": [start] * len(source_indices)} | columns)


def _count_served_blocks(
    source_weights: SourceWeights, latest_blocks: pa.Table
) -> list[int]:
    """Return the number of blocks served per source, given each source's last released block.

    Among blocks whose minimum backlog is n or less, at most n can still be pending. Any excess
    must have been served, earliest deadline first.
    """
    latest_blocks = latest_blocks.sort_by("number")
    served_counts = latest_blocks["block"].to_pylist()
    backlogs = latest_blocks["backlog"].to_numpy()
    ready_queue = []
    for source_idx in np.argsort(backlogs).tolist():
        heapq.heappush(
            ready_queue,
            (
                source_weights.deadline(source_idx, served_counts[source_idx]),
                source_idx,
            ),
        )
        if len(ready_queue) > backlogs[source_idx]:
            served_counts[heapq.heappop(ready_queue)[1]] += 1
    return served_counts
