"""Pipeline that turns raw documents into packed training sequences using `tieout.llm` operators.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tieout.llm import queries
from tieout.llm.frames import wrap_input_columns, materialize, unwrap_with_results
from tieout.llm.mixing import sample_mixture
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.packing import pack_pieces
from tieout.llm.substring_dedup import remove_duplicate_substrings


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on the labels table."""
    wrapped_df = wrap_input_columns(docs, doc_id=col("doc_id"), text=col("text"))
    graded_df = queries.train_and_grade_documents(
        wrapped_df, queries.read_table(spark, sf_dir, "labels")
    )
    return unwrap_with_results(graded_df.filter("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop documents left empty as a result."""
    row_without_text = struct("*").withField("text", lit(""))
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return unwrap_with_results(
        remaining_df, text="text", n_chars=length("text").cast("long")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source at its target proportion and return the documents in interleaved order."""
    quotas = queries.compute_source_quotas(docs)
    return sample_mixture(docs, quotas, max_rows=sum(quotas.values()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens and position in a training sequence."""
    return pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_clean),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
