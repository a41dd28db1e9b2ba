"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tieout.llm.frames import limit_arrow_batch_size, to_utf8_bytes
from tieout.llm.words import split_bytes, ragged_indices, iter_text_slices

SLICE_BYTES = 4 << 20
REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL, WORDS_PER_TEXT = 5000, 50
# Words cannot be encoded independently if an added token contains any of these characters.
UNSAFE_CHAR_PATTERN = re.compile("[^!-~]|[.,]")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``tokens``.

    Each document is encoded without adding special tokens, then terminated with ``end_id``.
    ``tokens`` stores the ids as little-endian uint32. Only documents longer than ``max_tokens`` are
    split, and only their first piece can be shorter than that. Null or empty text yields just
    ``end_id``. Every row is a separate document, regardless of its id. The tokenizer's JSON file is
    read on the driver and broadcast to the executors.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(
                Tokenizer.from_str(tokenizer_json.value)
            )
            for chunk in iter_text_slices(batch["text"], SLICE_BYTES):
                ids, counts = encoder.encode(batch["text"][chunk].to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                doc_idx, piece = ragged_indices(counts // max_tokens + 1)
                ends = counts[doc_idx] % max_tokens + 1 + piece * max_tokens
                starts = np.maximum(ends - max_tokens, 0)
                tokens = split_bytes(
                    ids.tobytes(), 4 * np.cumsum(np.r_[0, ends - starts])
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "piece": piece.astype(np.int32),
                    }
                    | {
                        "start": starts,
                        "length": ends - starts,
                        "tokens": tokens.cast(pa.binary()),
                    }
                )
        # Python workers are reused across stages, and their allocators would retain the cache memory.
        del encoder
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    doc_id = col(id_column).cast("long").alias("doc_id")
    text = to_utf8_bytes(make_valid_utf8(text_column)).alias("text")
    return docs.select(doc_id, text).mapInArrow(tokenize_partition, PIECE_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word and produces identical output.

    Caching is safe for byte-level tokenizers, whose tokens never cross a boundary found by
    `_find_word_boundaries`. Other tokenizers fall back to encoding whole texts. Texts must be
    valid UTF-8.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.token_bytes = _get_token_byte_lengths(tokenizer)
        if self.token_bytes is not None:
            # Disable the model's own word cache: it would never hit and is not freed with the model.
            tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.token_bytes is None:
            ids = self._ask(texts)
            return ids.flatten().to_numpy(), np.diff(ids.offsets)
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        num_cached = len(self.words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self.words, split_bytes(data, boundaries)])
        )
        self.words = dict_encoded.dictionary
        batch_starts = range(num_cached, len(self.words), WORDS_PER_CALL)
        new_ids = [
            self._learn(self.words[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        self.ids = pa.concat_arrays([self.ids, *new_ids])
        ids = self.ids.take(dict_encoded.indices[num_cached:])
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return ids.flatten().to_numpy(), np.diff(token_offsets)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, joining words that cannot merge to reduce per-text overhead."""
        data = b"".join(words.to_numpy(zero_copy_only=False))
        offsets = np.cumsum(np.r_[0, pc.binary_length(words).to_numpy()])
        should_split = ~_find_word_boundaries(data)[offsets]
        should_split[::WORDS_PER_TEXT] = True
        ids = self._ask(split_bytes(data, offsets[should_split]).to_pylist()).flatten()
        token_ends = np.cumsum(self.token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _ask(self, texts: list[bytes]) -> pa.Array:
        decoded = [text.decode() for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self.ids.type)

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_list(pa.uint32()))


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless this is plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or UNSAFE_CHAR_PATTERN.search(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_plain_byte_level:
        return None
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets, end included, where the byte-level pre-tokenizer always splits.

    It splits between a visible character and a space or newline, and between an ASCII letter and a
    period or comma. Only ASCII ``!`` to ``~`` and U+00C0 to U+07FF are treated as visible.
    """
    codes = np.frombuffer(b"\0\0" + data + b"\0", np.uint8)
    prev2 = codes[:-2]
    prev = codes[1:-1]
    current = codes[2:]
    is_visible_ascii = (prev >= ord("!")) & (prev <= ord("~"))
    is_two_byte_char = (prev2 >= 0xC3) & (prev2 <= 0xDF)
    is_letter = (prev | 0x20) - np.uint8(ord("a")) < 26
    before_whitespace = (is_visible_ascii | is_two_byte_char) & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    return before_whitespace | is_letter & (
        (current == ord(".")) | (current == ord(","))
    )
