"""Tests for substring deduplication against a reference that tracks every word window seen."""

import random

import pytest

from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    random_words,
    run_sql,
    add_conflicting_columns,
    reference_split_words,
)
from tests.support import row_multiset
from tieout.llm.queries import substring_dedup
from tieout.llm.substring_dedup import remove_duplicate_substrings
from tieout.specs import build_spec_sql


def reference_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_indices = reference_split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results[doc_id] = (
            len(words),
            len(removed_indices),
            remaining_words,
            removed_indices,
        )
    return results


def run_dedup(spark, rows, window, **options):
    return {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            reference_split_words(row.text),
            {i for start, end in row.removed_spans for i in range(start, end)},
        )
        for row in remove_duplicate_substrings(
            make_documents_df(spark, rows), window, **options
        ).collect()
    }


def test_removes_duplicate_passages_and_keeps_unique_text(spark):
    rng = random.Random(0)
    passage = random_words(rng, 60)
    line = random_words(rng, 7)
    texts = [
        random_words(rng, 30) + passage[start : start + size]
        for start in (0, 9)
        for size in (19, 20, 51)
    ]
    texts += [
        line * 12,
        ["echo"] * 21,
        ["again"] * 300,
        random_words(rng, 200_000) + passage,
        passage,
    ]
    rows = [
        (50 - i, rng.choice([" ", "\t \n"]).join(words))
        for i, words in enumerate(texts)
    ]
    rows += [(-1, None), (-2, ""), (-3, " \n"), (-4, " ".join(passage).upper())]
    assert run_dedup(spark, rows, 20) == reference_dedup(rows, 20)


@pytest.mark.parametrize("window", [1, 6])
def test_matches_reference_when_small_vocabulary_overflows_shards(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(random_words(rng, rng.randrange(30), vocabulary=3)))
        for i in range(80)
    ]
    assert run_dedup(spark, rows, window, shard_passages=160) == reference_dedup(
        rows, window
    )


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, " x\ta b c\ny "),
        (2, None),
        (3, "p q"),
        (3, "b c"),
    ]
    deduped_rows = remove_duplicate_substrings(
        add_conflicting_columns(make_documents_df(spark, rows)), window=2
    ).collect()
    assert conflicting_columns_preserved(deduped_rows)
    assert row_multiset((row.doc_id, row.text) for row in deduped_rows) == row_multiset(
        [(1, "a b c"), (1, "a b c"), (None, " x\ty "), (2, None), (3, "p q"), (3, "")]
    )


def test_filter_on_result_evaluates_udf_once(spark):
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, [(1, "a b"), (2, "a b c")]), window=2
    )
    changed_df = deduped_df.filter("n_removed > 0").select("text")
    assert get_physical_plan(changed_df).count("ArrowEvalPython") == 1
    assert changed_df.collect() == [("c",)]


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_spec(spark, small_dir):
    expected = run_sql(small_dir, build_spec_sql("substring_dedup"))
    assert row_multiset(substring_dedup(spark, small_dir)) == row_multiset(expected)
