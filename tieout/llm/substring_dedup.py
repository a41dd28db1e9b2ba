"""Deduplicate substrings across a corpus using one FM-index per shard.

A *window* is a fixed number of consecutive words in a document. It is a duplicate if the same
words also start earlier, either in a document with a smaller id or in the same document.

Searching every shard for every document would be quadratic, so shards are partitioned by content.
A window's *anchor* is the minimum hash of its shorter word n-grams (a minimizer, Roberts et al.
2004). Identical windows share an anchor and adjacent windows usually do, so a document splits into
*passages* of windows with the same anchor. Each passage is searched only in its anchor's shard.
Hashes are used only for partitioning; the index compares the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tieout.llm.fm_index import FMIndex
from tieout.llm.frames import (
    DOCUMENT_KEYS,
    with_document_keys,
    repartition_for_compute,
    materialize,
    limit_arrow_batch_size,
    unwrap_with_results,
)
from tieout.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    ragged_indices,
    run_start_mask,
    iter_text_slices,
)
from tieout.operators.batches import factorize_rows, rebatch
from tieout.operators.joins import lookup
from tieout.operators.rows import evaluate_once, union_all

WINDOW_WORDS = 20
PASSAGES_PER_SHARD = 12_000

PASSAGE_KEYS = [*DOCUMENT_KEYS, "start"]
PARTITION_KEYS = ["anchor", "salt"]
ANCHOR_SCHEMA = (
    "doc_key long, text_key long, start int, end int, anchor long, weight int"
)
PASSAGE_SCHEMA = (
    "doc_key long, text_key long, start int, anchor long, salt int, text binary"
)
# Rows with null text are duplicate intervals; the rest are windows to search in the next pass.
MATCH_SCHEMA = (
    "doc_key long, text_key long, start int, end int, anchor long, text binary"
)
DEDUP_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove the words covered by duplicate windows, keeping the first occurrence.

    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word intervals). Duplicates
    are detected on the original input, not on the remaining text. Each removed word also loses its
    trailing whitespace; everything else is preserved. Texts shorter than a window are unchanged,
    null text stays null, and identical rows do not count as duplicates of each other.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keyed = with_document_keys(docs, id_column, text_column)
    intervals = find_duplicate_intervals(
        keyed.select(*DOCUMENT_KEYS, "text"), window, shard_passages
    )
    intervals_by_doc = intervals.groupBy(*DOCUMENT_KEYS).agg(
        collect_list(struct("start", "end")).alias("intervals")
    )
    text = col("row")[text_column]
    joined = lookup(keyed.drop("text"), intervals_by_doc, DOCUMENT_KEYS)
    result = arrow_udf(_remove_intervals, DEDUP_RESULT_SCHEMA)(
        coalesce(text, lit("")).cast("binary"), "intervals"
    )
    return unwrap_with_results(
        joined.select("row", evaluate_once(cut=result)),
        **{text_column: when(text.isNotNull(), col("cut.text").cast("string"))},
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        removed_spans="cut.spans",
    )


def find_duplicate_intervals(
    texts: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return word intervals, possibly overlapping, that cover exactly the duplicate windows.

    A skewed anchor with too many passages for one shard is salted across several. Each shard
    deduplicates locally and sends its remaining windows to the next pass, keyed by a hash of the
    whole window. That leaves one copy of a window per salt, so even a passage that appears in
    every document needs only a few passes.
    """
    if window < 1 or shard_passages < 64:
        raise ValueError("a window needs a word, and a shard room for 64 passages")
    anchored = texts.mapInArrow(
        partial(_find_anchor_passages, window=window), ANCHOR_SCHEMA
    )
    candidates = (
        _salt_repeated_anchors(materialize(anchored, "anchors"), shard_passages)
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_set(struct("start", "end", *PARTITION_KEYS)).alias("passages"))
    )
    candidate_docs = texts.dropDuplicates(DOCUMENT_KEYS).join(
        materialize(candidates, "candidates"), DOCUMENT_KEYS
    )
    passages = candidate_docs.mapInArrow(_extract_passages, PASSAGE_SCHEMA)

    search = partial(_search_partition, window=window, shard_passages=shard_passages)
    pass_results = []
    while True:
        shards = repartition_for_compute(
            passages, *PARTITION_KEYS
        ).sortWithinPartitions(*PARTITION_KEYS)
        pass_results.append(
            materialize(shards.mapInArrow(search, MATCH_SCHEMA), "repeats")
        )
        unresolved = pass_results[-1].filter("text IS NOT NULL")
        if unresolved.isEmpty():
            return (
                union_all(*pass_results)
                .filter("text IS NULL")
                .select(*PASSAGE_KEYS, "end")
            )
        passages = _salt_repeated_anchors(
            unresolved.withColumn("weight", lit(1)), shard_passages
        )


def _salt_repeated_anchors(passages: DataFrame, shard_passages: int) -> DataFrame:
    """Keep passages whose anchor repeats and add a ``salt``, which is 0 unless it is skewed."""
    salt_counts = (
        passages.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .select("anchor", ceil(col("weight") / (shard_passages // 8)).alias("salts"))
    )
    salt = when(col("salts") > 1, pmod(xxhash64(*PASSAGE_KEYS), "salts") + 1).otherwise(
        0
    )
    return lookup(passages, salt_counts, ["anchor"], "inner").withColumn(
        "salt", salt.cast("int")
    )


def _find_anchor_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into passages, with weight 2 if the anchor repeats within one, else 1."""
    anchor_words = max(2 * window // 5, 1)
    ngrams_per_window = window - anchor_words + 1
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk].to_pylist())
            ngrams = ngram_hashes(words.hashes(), anchor_words)
            doc_idx, start = ragged_indices(np.maximum(words.counts - window + 1, 0))
            positions = words.bounds[doc_idx] + start
            anchors = _sliding_minimum(ngrams, ngrams_per_window)[positions]
            is_run_start = run_start_mask(doc_idx, anchors)
            _, run_offset = ragged_indices(
                np.diff(np.flatnonzero(is_run_start), append=len(positions))
            )
            passage_starts = np.flatnonzero(run_offset % ngrams_per_window == 0)
            has_repeat = np.logical_or.reduceat(
                ~is_run_start & (ngrams[positions - 1] == anchors), passage_starts
            )
            ends = (
                start[passage_starts]
                + np.diff(passage_starts, append=len(positions))
                + window
                - 1
            )
            keys = {
                name: batch[name][chunk].take(doc_idx[passage_starts])
                for name in DOCUMENT_KEYS
            }
            yield pa.record_batch(
                keys
                | {
                    "start": start[passage_starts].astype(np.int32),
                    "end": ends.astype(np.int32),
                }
                | {
                    "anchor": anchors[passage_starts].view(np.int64),
                    "weight": has_repeat + np.int32(1),
                }
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each document's ``passages`` into one row per passage, including its text."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            docs = batch[chunk]
            words = TokenizedTexts(docs["text"].to_pylist())
            passages = docs["passages"].flatten()
            doc_idx, _ = ragged_indices(
                pc.list_value_length(docs["passages"]).to_numpy()
            )
            starts = words.bounds[doc_idx] + passages.field("start").to_numpy()
            ends = words.bounds[doc_idx] + passages.field("end").to_numpy()
            yield pa.record_batch(
                {name: docs[name].take(doc_idx) for name in DOCUMENT_KEYS}
                | {name: passages.field(name) for name in ("start", *PARTITION_KEYS)}
                | {"text": _slice_word_ranges(words, starts, ends)}
            )


def _slice_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
    )
    return pa.array(
        [words.data[left:right] for left, right in byte_ranges], pa.binary()
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], window: int, shard_passages: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by (anchor, salt) into shards at key boundaries and search each."""
    pending = []
    for table in rebatch(batches, shard_passages):
        table = pa.concat_tables([*pending, table])
        last_key_start = np.flatnonzero(
            run_start_mask(*(table[name].to_numpy() for name in PARTITION_KEYS))
        )[-1]
        pending = [table.slice(last_key_start)]
        if last_key_start:
            yield from _search_shard(table.slice(0, last_key_start), window)
    for table in pending:
        yield from _search_shard(table, window)


def _search_shard(shard: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Index the shard's distinct passages, search for every passage and yield the matches."""
    shard = (
        shard.sort_by([(name, "ascending") for name in PASSAGE_KEYS])
        .combine_chunks()
        .to_batches()[0]
    )
    text_ids, first_rows = factorize_rows(pa.chunked_array([shard["text"]]))
    words = TokenizedTexts(shard["text"].take(first_rows).to_pylist())
    symbols = words.symbols()
    index = FMIndex(symbols, words.counts)

    # Indexed passages match themselves, so require two matches. The earliest window is kept.
    passage_idx, offset = ragged_indices(words.counts - window + 1)
    positions = words.bounds[passage_idx] + offset
    rows = first_rows[passage_idx]
    lengths, matches = index.matching_statistics(
        symbols, positions + window, np.full(len(positions), window), 2
    )
    is_duplicate = lengths >= window
    matched = np.flatnonzero(is_duplicate)
    is_duplicate[matched[np.unique(matches[matched], return_index=True)[1]]] = False
    run_starts = np.flatnonzero(run_start_mask(passage_idx, is_duplicate))
    dup_sizes = np.diff(run_starts, append=len(positions))[is_duplicate[run_starts]]
    dup_starts = run_starts[is_duplicate[run_starts]]
    yield _build_match_batch(
        shard, rows[dup_starts], offset[dup_starts], dup_sizes + window - 1
    )

    # Exact copies follow the first occurrence, so any match counts and one search per text suffices.
    copy_rows = np.delete(np.arange(len(shard)), first_rows)
    copied_ids, inverse = np.unique(text_ids[copy_rows], return_inverse=True)
    lengths, _ = index.matching_statistics(
        symbols, words.bounds[copied_ids + 1], words.counts[copied_ids]
    )
    yield _build_match_batch(
        shard,
        copy_rows,
        (words.counts[copied_ids] - lengths)[inverse],
        lengths[inverse],
    )

    unresolved = np.flatnonzero(~is_duplicate & (shard["salt"].to_numpy()[rows] > 0))
    if len(unresolved):
        anchors = ngram_hashes(words.hashes(), window)[positions[unresolved]].view(
            np.int64
        )
        texts = _slice_word_ranges(
            words, positions[unresolved], positions[unresolved] + window
        )
        yield _build_match_batch(
            shard,
            rows[unresolved],
            offset[unresolved],
            window,
            anchor=anchors,
            text=texts,
        )


def _build_match_batch(
    shard: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray | int,
    **overrides,
) -> pa.RecordBatch:
    starts = shard["start"].to_numpy()[rows] + offsets
    return pa.record_batch(
        {name: shard[name].take(rows) for name in DOCUMENT_KEYS}
        | {"start": starts.astype(np.int32), "end": (starts + lengths).astype(np.int32)}
        | {
            "anchor": pa.nulls(len(rows), pa.int64()),
            "text": pa.nulls(len(rows), pa.binary()),
        }
        | overrides
    )


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    """Remove each text's word intervals and return the text, word counts and merged intervals."""
    results = [
        _remove_intervals_from_slice(texts[chunk], intervals[chunk])
        for chunk in iter_text_slices(texts)
    ]
    return pa.concat_arrays(results)


def _remove_intervals_from_slice(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts.to_pylist())
    doc_idx, _ = ragged_indices(pc.list_value_length(intervals).fill_null(0).to_numpy())
    starts, ends = (
        words.bounds[doc_idx] + endpoint.to_numpy()
        for endpoint in intervals.flatten().flatten()
    )
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    is_span_start = run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
    doc_idx, starts, ends = (
        doc_idx[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    text_ends = words.offsets[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[doc_idx]
    )
    segment_starts = np.sort(np.r_[words.offsets[:-1], span_byte_ends]).tolist()
    segment_ends = np.sort(np.r_[words.starts[starts], text_ends]).tolist()
    segments = [
        words.data[left:right]
        for left, right in zip(segment_starts, segment_ends, strict=True)
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    cleaned_texts = [
        b"".join(segments[span_offsets[i] + i : span_offsets[i + 1] + i + 1])
        for i in range(len(texts))
    ]

    endpoints = [
        (endpoint - words.bounds[doc_idx]).astype(np.int32)
        for endpoint in (starts, ends)
    ]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )
    removed_counts = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    fields = [pa.array(cleaned_texts, pa.binary()), words.counts, removed_counts, spans]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed", "spans"])
