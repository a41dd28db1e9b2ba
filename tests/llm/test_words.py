"""Test vectorised word splitting and the FM-index against pure Python reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tieout.llm.fm_index import FMIndex, WaveletTree

TEXTS = st.lists(
    st.text("aab\0é\x85 \t\n\x0b\x0c\r", max_size=40).map(str.encode), max_size=6
)
SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=30), min_size=1, max_size=6)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words, tokens = split_words(texts)
    assert tokens == [word for text in texts for word in text.split()]
    assert list(words.counts) == [len(text.split()) for text in texts]


@given(TEXTS)
@settings(deadline=None)
def test_hashes_and_symbols_map_one_to_one_to_words(texts):
    words, tokens = split_words([*texts, b"x" * 50 + b"a " + b"x" * 50 + b"b a a\0"])
    for token_ids in (words.hashes(), words.symbols()):
        assert (
            len(set(zip(tokens, token_ids))) == len(set(tokens)) == len(set(token_ids))
        )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=100))
def test_wavelet_tree_ranks_match_stable_sort(values):
    symbols = np.array(values)
    ranks = WaveletTree(symbols).sorted_places(symbols, np.arange(len(values)))
    assert list(np.argsort(ranks)) == list(np.argsort(symbols, kind="stable"))


@given(
    SEQUENCES,
    st.lists(st.integers(0, 9), max_size=30),
    st.integers(1, 3),
    st.integers(0, 12),
)
def test_matching_statistics_equal_brute_force_search(
    sequences, query, min_occurrences, limit
):
    def count_occurrences(pattern):
        return sum(
            s[i : i + len(pattern)] == pattern for s in sequences for i in range(len(s))
        )

    index = FMIndex(
        np.array(sum(sequences, []), int), np.array([len(s) for s in sequences])
    )
    query = query + sequences[0]
    ends = np.arange(len(query) + 1)
    limits = np.minimum(ends, limit)
    lengths, _ = index.matching_statistics(
        np.array(query, int), ends, limits, min_occurrences
    )
    assert list(lengths) == [
        sum(
            count_occurrences(query[end - size : end]) >= min_occurrences
            for size in range(1, max_size + 1)
        )
        for end, max_size in zip(ends, limits)
    ]


def test_index_is_smaller_than_input_text():
    symbols = np.random.default_rng(0).integers(0, 1000, 30_000)
    index = FMIndex(symbols, np.full(1000, 30))
    assert sum(cells.nbytes for cells, _ in index.transform.levels) < 3 * len(symbols)
