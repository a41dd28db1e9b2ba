"""Score document quality with ordinal regression on hashed features and flag by tail probability."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tieout.llm.frames import (
    wrap_input_columns,
    limit_arrow_batch_size,
    to_utf8_bytes,
    unwrap_with_results,
)
from tieout.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from tieout.llm.words import TokenizedTexts, run_start_mask, iter_text_slices
from tieout.operators.joins import semi_join
from tieout.operators.rows import evaluate_once

FEATURE_BITS = 20
MAX_EXAMPLES = 12_000
L2_PENALTY = 0.3
MAX_ITERATIONS = 40
STEM_BYTES = (4, 5, 6)

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "\"'()-",
)
WORD_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
# The lowest feature indices are reserved, not hashed: 8 ** 4 word shapes, then repetition buckets.
SHAPES, REPETITION_DEGREES = 4096, 8


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    num_grades: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> OrdinalModel:
    """Fit an ordinal model to ``ratings``, which map ids to a ``grade`` in ``[0, num_grades)``.

    Trains on the full text of at most ``max_examples`` rated documents, sampled by id hash. Only
    their features are collected to the driver. Ratings that are null, out of range or match no
    document are ignored. Duplicate ids resolve to the lowest grade and the first text in byte
    order. With no ratings, the model predicts a uniform distribution over grades.
    """
    if num_grades < 2:
        raise ValueError("an ordinal model needs two grades or more")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    labels = (
        ratings.filter(col("grade").between(0, num_grades - 1))
        .groupBy(col(id_column).alias("id"))
        .agg(F.min("grade").cast("long").alias("grade"))
    )
    sample = (
        semi_join(labels, texts, ["id"])
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    features_udf = arrow_udf(
        _extract_feature_arrays, "columns array<int>, values array<float>"
    )
    examples = (
        texts.join(broadcast(sample), "id")
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
        .select("grade", features_udf("text").alias("features"))
        .select("grade", "features.*")
    )
    batches = [
        (_as_sparse_rows(batch["columns"], batch["values"]), batch["grade"].to_numpy())
        for batch in examples.toArrow().to_batches(max_chunksize=500)
        if len(batch)
    ]
    return fit_ordinal(
        batches, num_grades, 1 << FEATURE_BITS, l2_penalty, max_iterations
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns without a shuffle.

    The tail probability is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Each row is scored independently on its full text. Null text is treated
    as empty.
    """
    if not 0 < min_grade <= len(model.thresholds):
        raise ValueError("min_grade must be one of the model's grades above 0")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_grades(texts: pa.Array) -> pa.Array:
        local_model = OrdinalModel(*broadcast_model.value)
        feature_batches = (
            extract_text_features(texts[chunk].to_pylist())
            for chunk in iter_text_slices(texts)
        )
        tail_probs = np.concatenate(
            [local_model.tails(features) for features in feature_batches]
        )
        fields = [tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]]
        return pa.StructArray.from_arrays(fields, ["mean", "tail"])

    prediction = arrow_udf(predict_grades, "mean double, tail double")("text")
    return unwrap_with_results(
        wrap_input_columns(docs, text=to_utf8_bytes(text_column)).select(
            "row", evaluate_once(grade=prediction)
        ),
        expected_grade="grade.mean",
        tail_probability="grade.tail",
        kept=col("grade.tail") >= min_probability,
    )


def extract_text_features(texts: list[bytes]) -> SparseRows:
    """Extract sparse features per text: normalised words, stems, word shapes and repetition.

    Words, stems and shapes are weighted by the square root of their relative frequency, so text
    length does not affect the score. A stem is a fixed-length byte prefix, which lets the model
    generalise to unseen inflections. A shape encodes the character classes of a word's first two
    and last two bytes.
    """
    normalised = TokenizedTexts(texts, WORD_NORMALISATION_TABLE)
    raw = TokenizedTexts(texts)
    word_keys, word_values = _sqrt_term_frequencies(
        _hashes_to_feature_indices(normalised.hashes()), normalised.counts
    )
    stems = [
        _sqrt_term_frequencies(
            _hashes_to_feature_indices(hashes), normalised.counts, word_indices
        )
        for word_indices, hashes in map(normalised.stems, STEM_BYTES)
    ]

    char_classes = np.frombuffer(
        raw.data.translate(_build_char_class_table()), np.uint8
    )
    shapes = np.zeros(len(raw.starts), np.int64)
    for positions in (raw.starts, raw.starts + 1, raw.ends - 2, raw.ends - 1):
        shapes = shapes << 3 | char_classes[positions]

    distinct_counts = np.bincount(word_keys >> FEATURE_BITS, minlength=len(texts))
    bucket = np.minimum(
        np.log2((normalised.counts + 1) / (distinct_counts + 1)), REPETITION_DEGREES - 1
    )
    base_keys = np.arange(len(texts) + 1) << FEATURE_BITS
    repetition = base_keys[:-1] + SHAPES + bucket.astype(np.int64), np.ones(
        len(texts), np.float32
    )
    feature_groups = (
        (word_keys, word_values),
        *stems,
        _sqrt_term_frequencies(shapes, raw.counts),
        repetition,
    )
    keys, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(keys, kind="stable")
    columns = (keys[order] & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return SparseRows(np.searchsorted(keys[order], base_keys), columns, values[order])


def _hashes_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    reserved = SHAPES + REPETITION_DEGREES
    return ((hashes >> 32) * ((1 << FEATURE_BITS) - reserved) >> 32).view(
        np.int64
    ) + reserved


def _sqrt_term_frequencies(
    features: np.ndarray,
    word_counts: np.ndarray,
    word_indices: np.ndarray | slice = slice(None),
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, packed (text, feature) keys and the square roots of their term frequencies.

    Frequencies are relative to ``word_counts``, the number of words per text. ``word_indices``
    selects the words that ``features`` correspond to.
    """
    keys = np.sort(
        np.repeat(np.arange(len(word_counts)) << FEATURE_BITS, word_counts)[
            word_indices
        ]
        | features
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    frequencies = (
        np.diff(run_starts, append=len(keys))
        / word_counts[keys[run_starts] >> FEATURE_BITS]
    )
    return keys[run_starts], np.sqrt(frequencies, dtype=np.float32)


def _build_char_class_table() -> bytes:
    """Map each byte to its character class, treating non-ASCII bytes as lowercase letters."""
    table = bytearray([len(CHARACTER_CLASSES)] * 128 + [0] * 128)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        for character in characters:
            table[ord(character)] = class_id
    return bytes(table)


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    results = []
    for chunk in iter_text_slices(texts):
        offsets, *flat_arrays = extract_text_features(texts[chunk].to_pylist())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
        ]
        results.append(pa.StructArray.from_arrays(list_arrays, ["columns", "values"]))
    return pa.concat_arrays(results)


def _as_sparse_rows(columns: pa.ListArray, values: pa.ListArray) -> SparseRows:
    offsets = columns.offsets.to_numpy()
    return SparseRows(
        offsets - offsets[0], columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
