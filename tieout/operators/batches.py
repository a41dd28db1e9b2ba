"""Helpers for processing a partition in Arrow batches of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def factorize_rows(*columns: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Assign a zero-based id to each distinct combination of column values.

    Returns the id of each row and the index of the first row with each id.
    """
    ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
        combined = ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        _, first_indices, ids = np.unique(
            combined, return_index=True, return_inverse=True
        )
    return ids, first_indices
