"""End-to-end tests for the corpus pipeline, with synthetic cases injected into the sample data."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import reference_split_words
from tieout.llm.queries import read_table
from tieout.workspace import staged

CLEAN_PREDICATE = "quality = 1 AND toxic = 0 AND n_chars > 3000"


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    # Synthetic data: reversing the word order gives clean texts that occur nowhere else in the corpus.
    samples = docs.join(labels, "doc_id").filter(CLEAN_PREDICATE).sort("doc_id").take(2)
    original_words, other_words = (
        reference_split_words(row.text)[::-1] for row in samples
    )
    injected_docs = {
        -5: original_words,
        -4: original_words,
        -3: original_words[:-3],
        -2: other_words + original_words[:60],
        -1: [f"{word.upper()}!!" for word in other_words],
    }
    rows = [
        (doc_id, " ".join(words), "en", "planted", 0)
        for doc_id, words in injected_docs.items()
    ]
    rows += [(None,) * 5]
    results = [
        docs.union(spark.createDataFrame(rows, docs.schema)).selectExpr(
            "*", "7 AS kept"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], sample_dir)))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, clean, near_deduped, span_deduped, mixed, packed = (
        {row.doc_id: row for row in result.collect()} for result in results
    )
    assert set(clean) & set(injected_docs) == {-5, -4, -3, -2}
    assert set(near_deduped) & set(injected_docs) == {-5, -2}
    assert (
        reference_split_words(span_deduped[-5].text) == original_words
        and reference_split_words(span_deduped[-2].text) == other_words
    )
    assert (
        span_deduped[-2].n_chars == len(span_deduped[-2].text)
        and span_deduped[-2].kept == 7
    )
    assert (
        set(mixed) < set(span_deduped)
        and abs(len(mixed) - 0.8 * len(span_deduped)) <= 1
    )
    assert set(packed) == set(mixed)


def test_empty_input_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
