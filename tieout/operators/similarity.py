"""Fuzzy text joins, implemented as equi-joins on signatures to avoid comparing all pairs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    col,
    explode,
    length,
    levenshtein,
    size,
    transform,
    xxhash64,
)

from tieout.functions.text import trigrams
from tieout.operators.joins import materialize_dimension

# With 48 bands of 6 hashes, a pair of similarity 0.7 shares a band 99.75% of the time, a pair of
# similarity 0.8 almost always, and a pair of similarity 0.2 only 0.3% of the time.
BANDS = 48
HASHES_PER_BAND = 6
MIN_SIMILARITY = 0.7


def join_within_one_edit(
    left_df: DataFrame,
    right_df: DataFrame,
    left_col: str,
    right_col: str,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Return distinct string pairs with edit ``distance`` 0 or 1 and equal ``blocking_keys``.

    Each string is indexed by every pattern formed by substituting or inserting one wildcard. Two
    strings share a pattern exactly when they are within one edit, so the join yields no others.
    """
    candidates_df = _edit_patterns(left_df, left_col, blocking_keys).join(
        materialize_dimension(_edit_patterns(right_df, right_col, blocking_keys)),
        ["pattern", *blocking_keys],
    )
    return (
        candidates_df.select(*blocking_keys, left_col, right_col)
        .distinct()
        .withColumn("distance", levenshtein(left_col, right_col, 1))
        .filter("distance >= 0")
    )


def join_similar_names(
    left_df: DataFrame, right_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return distinct name pairs whose trigram sets have a Jaccard ``similarity`` of 0.7 or more.

    Candidates come from MinHash LSH and are then scored exactly. There are no false positives,
    identical sets always match, and a pair right at the threshold is missed about once in 400.
    Each distinct name is hashed once, however many rows contain it. Pass the side with fewer
    names as ``left_df``.
    """
    candidates_df = _minhash_bands(right_df, right_col).join(
        materialize_dimension(_minhash_bands(left_df, left_col)), "band"
    )
    trigram_sets = trigrams(left_col), trigrams(right_col)
    similarity = size(array_intersect(*trigram_sets)) / size(array_union(*trigram_sets))
    return (
        candidates_df.select(left_col, right_col, similarity.alias("similarity"))
        .filter(col("similarity") >= MIN_SIMILARITY)
        .distinct()
    )


def _edit_patterns(
    df: DataFrame, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    splits_df = df.select(*blocking_keys, text_col).distinct()
    splits_df = splits_df.selectExpr(
        "*", f"explode(sequence(0, length({text_col}))) AS cut"
    )
    insertion_sql, substitution_sql = (
        f"xxhash64(left({text_col}, cut), substr({text_col}, cut + {offset}))"
        for offset in (1, 2)
    )
    return splits_df.selectExpr(
        *blocking_keys,
        text_col,
        f"explode(array({insertion_sql}, {substitution_sql})) AS pattern",
    )


def _minhash_bands(df: DataFrame, name_col: str) -> DataFrame:
    names_df = df.select(name_col).distinct().filter(length(name_col) >= 3)
    trigram_hashes = transform(trigrams(name_col), lambda trigram: xxhash64(trigram))
    return names_df.select(name_col, explode(_band_keys(trigram_hashes)).alias("band"))


def _band_keys(hashed_sets: Column) -> Column:
    """Compute one LSH key per band for each non-empty array of hashes.

    Spark interprets array lambdas element by element, so NumPy vectorizes the minima per batch.
    """
    shape = (BANDS, HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=shape, dtype=np.uint64) * 2 + 1
    )

    @arrow_udf("array<bigint>")
    def band_keys(batch: pa.Array) -> pa.Array:
        hashes = batch.flatten().to_numpy().view(np.uint64)
        lengths = batch.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        keys = np.zeros((len(multipliers), len(batch)), dtype=np.uint64)
        for key, band in zip(keys, multipliers, strict=True):
            for multiplier in band:
                key *= multiplier
                key += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(multipliers)
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return band_keys(hashed_sets)
