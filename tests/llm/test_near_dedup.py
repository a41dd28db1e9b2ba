"""Tests for SuperMinHash and near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np

from tests.llm.support import (
    conflicting_columns_preserved,
    reference_components,
    make_documents_df,
    random_words,
    run_sql,
    add_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tieout.llm.queries import minhash_dedup
from tieout.llm.superminhash import compute_signatures
from tieout.specs import build_spec_sql


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    singleton_signatures = compute_signatures(np.split(elements, len(elements)), 64)
    assert (np.sort(singleton_signatures >> 56, axis=1) == np.arange(64)).all()
    assert (
        compute_signatures([elements], 64)[0] == singleton_signatures.min(axis=0)
    ).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 60), np.uint64)
    matches = compute_signatures(list(unions[:, :45]), 160) == compute_signatures(
        list(unions[:, 15:]), 160
    )
    assert abs(matches.mean() - 0.5) < 0.003
    assert matches.mean(axis=1).var() < 0.65 * 0.25 / 160


def test_groups_near_threshold_match_reference(spark):
    rng = random.Random(2)
    template = random_words(rng, 120)
    chain_words = random_words(rng, 400)
    long_doc = random_words(rng, 100_000)
    # Cover similarities on both sides of 0.8, a chain where only adjacent texts match, and exactly 0.8.
    texts = [
        [w if rng.random() > 0.035 else f"x{n}{w}" for w in template]
        for n in range(150)
    ]
    texts += [chain_words[i : i + 100] for i in range(0, 300, 10)]
    texts += [
        list("abcde"),
        list("ABCDEF"),
        list("ghij"),
        list("ghijk"),
        long_doc,
        long_doc[5000:],
    ]
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        " ",
        "one",
        "ONE\n",
        "É",
        "é",
    ]
    texts += texts[:3]
    rng.shuffle(texts)
    shingle_sets = [reference_shingles(text, 2) for text in texts]
    component_ids = reference_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    )
    groups_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), 2, block_documents=20
    )
    assert row_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id", "kept")
    ) == row_multiset(
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in range(len(texts))
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rng = random.Random(3)
    first, second, third = (" ".join(random_words(rng, 90)) for _ in range(3))
    rows = [(5, first), (5, first), (7, first + " more"), (None, first), (5, second)]
    rows += [(None, third), (8, None), (9, None)]
    deduped_rows = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert conflicting_columns_preserved(deduped_rows)
    assert row_multiset(row[:2] for row in deduped_rows) == row_multiset(
        [(5, first), *rows[4:]]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_spec(spark, small_dir):
    expected = run_sql(small_dir, build_spec_sql("minhash_dedup"))
    assert row_multiset(minhash_dedup(spark, small_dir)) == row_multiset(expected)
