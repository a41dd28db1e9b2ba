"""Test fuzzy joins against a brute-force pairwise comparison. All names are synthetic."""

import random
from itertools import product

import duckdb
import pytest

from tests.support import row_multiset, make_df, run_spec_query
from tieout.operators.similarity import join_similar_names, join_within_one_edit
from tieout.plans.identity import match_holders_by_name


def reference_similar_pairs(left, right):
    """Return pairs with trigram Jaccard similarity >= 0.7, given two id-to-folded-name mappings."""

    def build_trigram_sets(names):
        return [
            (key, {name[start : start + 3] for start in range(len(name) - 2)})
            for key, name in names.items()
            if name and len(name) >= 3
        ]

    return {
        (left_key, right_key): len(left_set & right_set) / len(left_set | right_set)
        for (left_key, left_set), (right_key, right_set) in product(
            build_trigram_sets(left), build_trigram_sets(right)
        )
        if 10 * len(left_set & right_set) >= 7 * len(left_set | right_set)
    }


def assert_high_recall(rows, expected):
    actual = {(left, right): similarity for left, right, similarity in rows}
    missed_similarities = [
        similarity for pair, similarity in expected.items() if pair not in actual
    ]
    assert expected and len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert 1 not in missed_similarities
    assert len(missed_similarities) <= 0.01 * len(expected)


def test_finds_all_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product("AB1", repeat=length)
    ]
    texts += ["X" * 300 + "A", "X" * 300, "A" + "X" * 300]
    expected = duckdb.execute(
        """SELECT a, b, levenshtein(a, b) AS distance
           FROM unnest($1) AS ours (a), unnest($1) AS theirs (b) WHERE distance <= 1""",
        [texts],
    ).fetchall()
    df = make_df(spark, [(text,) for text in [*texts, "A", None]], a="string")
    assert row_multiset(
        join_within_one_edit(df, df.toDF("b"), "a", "b")
    ) == row_multiset(expected)


def test_similar_names_have_high_recall_near_threshold(spark):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("ABCDEFGHIJ ", k=rng.randint(3, 60))) for _ in range(1000)
    ]
    misspelled_names = [
        "".join(c if rng.random() > 0.05 else "Z" for c in name) for name in names
    ]
    left_df = make_df(
        spark, [(name,) for name in [*misspelled_names, "AB", None]], typed="string"
    )
    right_df = make_df(
        spark, [(name,) for name in [*names, *names, "AB"]], name="string"
    )
    expected = reference_similar_pairs(
        {name: name for name in misspelled_names}, {name: name for name in names}
    )
    assert sum(similarity < 0.75 for similarity in expected.values()) > 50
    assert_high_recall(
        join_similar_names(left_df, right_df, "typed", "name").collect(), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_match_holders_by_name(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    folded_names = dict(run_spec_query(data_dir, "folded_names"))
    persons = run_spec_query(data_dir, "clean_persons")
    known_tax_ids = {tax_id for _, _, tax_id in persons} | {None}
    sort_keys = "-epoch(as_of_date), file_name, line_no"
    records = run_spec_query(
        data_dir, "read_holder_positions", f"{sort_keys}, tax_id, holder_name"
    )
    unmatched_holders = {}
    for *_, tax_id, name in sorted(records):
        if name and tax_id not in known_tax_ids:
            unmatched_holders.setdefault(tax_id, folded_names.get(name))
    expected = reference_similar_pairs(
        unmatched_holders,
        {person_id: folded_names.get(name) for person_id, name, _ in persons},
    )
    assert_high_recall(match_holders_by_name(spark, data_dir).collect(), expected)
