"""Tests for the ordinal quality model's fit and its accuracy on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    random_words,
    table,
    add_conflicting_columns,
)
from tieout.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from tieout.llm.quality import grade_documents, train_quality_model
from tieout.llm.queries import train_and_grade_documents, read_table


def make_ratings_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), grade=pa.int32())


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    columns = rng.integers(0, 3, 40_000)
    values = rng.uniform(0, 2, 40_000)
    grades = np.searchsorted(
        thresholds, weights[columns] * values + rng.logistic(size=40_000)
    )
    model = fit_ordinal(
        [(SparseRows(np.arange(40_001), columns, values), grades)], 4, 3, 1e-3, 200
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_drops_junk_and_keeps_clean_documents_in_held_out_set(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    graded_df = train_and_grade_documents(docs, labels.filter("doc_id % 3 > 0"))
    held_out = graded_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    junk, toxic, clean = (
        [row for row in held_out if row.quality * (2 - row.toxic) == grade]
        for grade in range(3)
    )
    assert np.mean([row.kept for row in clean]) >= 0.98
    assert np.mean([row.kept for row in junk]) <= 0.1
    mean_grades = [
        np.mean([row.expected_grade for row in rows]) for rows in (junk, toxic, clean)
    ]
    assert mean_grades == sorted(mean_grades)


def test_generalizes_to_unseen_inflections_from_few_ratings(spark):
    rng = random.Random(0)

    def make_text(is_toxic):
        # Synthetic insult with a fixed stem and a different suffix each time.
        insults = [f"grobl{rng.randrange(10**9)}" for _ in range(3 * is_toxic)]
        return " ".join(random_words(rng, rng.randrange(100, 300)) + insults)

    docs = make_documents_df(spark, [(i, make_text(i % 8 == 0)) for i in range(1000)])
    ratings_df = make_ratings_df(spark, [(i, int(i % 8 > 0)) for i in range(200)])
    graded_df = grade_documents(docs, train_quality_model(docs, ratings_df, 2), 1, 0.5)
    assert all(row.kept == (row.doc_id % 8 > 0) for row in graded_df.collect())


def test_handles_edge_case_documents_and_invalid_ratings(spark):
    good_text = "A plain sentence, with words in it."
    bad_text = "BUY!! NOW!! $$$ BUY!! NOW!!"
    rows = [(i, good_text if i % 2 else bad_text) for i in range(40)]
    ratings = [(i, i % 2) for i in range(40)] + [
        (0, 1),
        (1, None),
        (3, 9),
        (None, 0),
        (99, 0),
    ]
    rows += [
        (1, good_text),
        (None, good_text),
        (50, None),
        (51, ""),
        (52, f"{bad_text} " * 100_000),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    model = train_quality_model(
        docs, make_ratings_df(spark, ratings), 2, max_examples=30
    )
    graded_rows = grade_documents(docs, model, 1, 0.5).collect()
    rows_by_id = {row.doc_id: row for row in graded_rows}
    assert len(graded_rows) == len(rows) and conflicting_columns_preserved(graded_rows)
    assert all(row.kept == (row.text == good_text) for row in graded_rows if row.text)
    assert rows_by_id[50].expected_grade == rows_by_id[51].expected_grade


def test_predicts_uniform_grades_without_ratings(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(empty_df, make_ratings_df(spark, []), 4)
    assert grade_documents(empty_df, model, 1, 0.5).collect() == []
    (row,) = grade_documents(
        make_documents_df(spark, [(1, "text")]), model, 3, 0.5
    ).collect()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1.5, 0.25), abs=1e-3
    )


def test_filter_evaluates_udf_once_and_pushes_down_other_predicates(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    graded_df = grade_documents(docs, OrdinalModel(np.zeros(1), np.zeros(1)), 1, 0.5)
    plan = get_physical_plan(graded_df.filter("kept AND lang = 'en'"))
    assert plan.count("ArrowEvalPython") == 1 and "EqualTo(lang,en)" in plan
