"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df
from tieout.llm.frames import BATCH_BYTES, BATCH_LIMIT, limit_arrow_batch_size


@pytest.fixture(autouse=True)
def no_batch_limit(spark):
    spark.conf.unset(BATCH_LIMIT)
    yield
    spark.conf.unset(BATCH_LIMIT)


def test_limits_batch_size_without_splitting_oversized_text(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    limit_arrow_batch_size(spark)
    sizes = [BATCH_BYTES // 8] * 20 + [2 * BATCH_BYTES, 1]
    docs = make_documents_df(spark, enumerate("x" * size for size in sizes)).coalesce(1)
    batches = [
        row.lengths
        for row in docs.mapInArrow(get_text_lengths, "lengths array<long>").collect()
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) <= BATCH_BYTES for batch in batches)


def test_preserves_existing_session_limit(spark):
    spark.conf.set(BATCH_LIMIT, "16m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_LIMIT) == "16m"
