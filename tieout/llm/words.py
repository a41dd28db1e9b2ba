"""Vectorised tokenisation and token hashing for batches of texts."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts:
    """A batch of texts split into tokens on ASCII whitespace (0x20 and 0x09 to 0x0D).

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` contains the tokens from
    ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``. ``translation_table`` is applied with
    `bytes.translate` before tokenising.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes | None = None):
        # Pad the buffer so that `hashes` can read eight bytes from any offset within a token.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.codes = np.frombuffer(self.data, np.uint8)
        is_space = (self.codes == 0x20) | (self.codes - np.uint8(0x09) <= 0x0D - 0x09)
        self.edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = self.edges[0::2], self.edges[1::2]
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        hashes = self._chunk_hashes(self.starts, self.ends)
        long_idx = np.flatnonzero(self.ends - self.starts > 8)
        parent_idx, chunk = ragged_indices(
            (self.ends[long_idx] - self.starts[long_idx] - 1) // 8
        )
        token_idx = long_idx[parent_idx]
        tail_hashes = self._chunk_hashes(
            self.starts[token_idx] + 8 * (chunk + 1), self.ends[token_idx]
        )
        np.add.at(hashes, token_idx, tail_hashes)
        return hashes

    def stems(self, prefix_len: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of tokens with at least ``prefix_len`` bytes.

        ``prefix_len`` must be at most 8.
        """
        idx = np.flatnonzero(self.ends - self.starts >= prefix_len)
        return idx, mix64(
            self._chunk_hashes(self.starts[idx], self.starts[idx] + prefix_len)
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the tokens as zero-based ids. Unlike hashes, these never collide."""
        tokens_and_separators = split_bytes(
            self.data, np.append(self.edges, len(self.data))
        )
        tokens = tokens_and_separators.take(np.arange(0, len(self.edges), 2))
        return pc.dictionary_encode(tokens).indices.to_numpy().astype(np.int64)

    def _chunk_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, along with the remaining length."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        remaining = (ends - starts).view(np.uint64)
        return mix64(
            mix64(uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining
        )


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array of texts into slices of about ``target_bytes``, keeping each text whole."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive tokens."""
    num_ngrams = max(len(token_hashes) - width + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        ngrams *= GOLDEN_GAMMA
        ngrams += token_hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and offset for flattened lists of the given lengths."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - (np.cumsum(lengths) - lengths)[list_idx]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start
