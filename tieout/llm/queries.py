"""Named queries that run the operators on ``{table}.parquet`` inputs with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim, xxhash64

from tieout.files import escape_glob
from tieout.llm.embedding_dedup import find_embedding_duplicates
from tieout.llm.frames import to_utf8_bytes
from tieout.llm.mixing import (
    SourceName,
    mix_sources,
    count_rows_by_source,
    compute_temperature_weights,
)
from tieout.llm.near_dedup import find_near_duplicates
from tieout.llm.neighbours import build_index, find_nearest_neighbours
from tieout.llm.packing import pack_pieces
from tieout.llm.quality import grade_documents, train_quality_model
from tieout.llm.sharding import assign_shards, line_size_bytes
from tieout.llm.substring_dedup import remove_duplicate_substrings
from tieout.llm.tokens import tokenize_into_pieces

NUM_SHARDS = 16
JUNK, TOXIC, CLEAN = GRADES = range(3)
MIN_CLEAN_PROBABILITY = 0.5
NEIGHBOURS, QUERY_EVERY = 5, 50
MIX_EXPONENT, MIX_BUDGET = 0.5, 0.8
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def train_and_grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model on the ``quality`` and ``toxic`` labels and use it to grade the documents.

    The labels map to three ordinal grades: junk, well written but toxic, and clean.
    """
    grade_expr = f"CASE WHEN quality = 0 THEN {JUNK} WHEN toxic = 1 THEN {TOXIC} "
    grade_expr += f"WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade"
    model = train_quality_model(
        docs, labels.selectExpr("doc_id", grade_expr), len(GRADES)
    )
    return grade_documents(docs, model, CLEAN, MIN_CLEAN_PROBABILITY)


def compute_source_quotas(docs: DataFrame) -> dict[SourceName, int]:
    """Allocate 80% of the document count to sources in proportion to the square root of size."""
    return compute_temperature_weights(
        count_rows_by_source(docs), MIX_EXPONENT, MIX_BUDGET
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces to pack. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, contiguous in id order."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        line_size_bytes("text").alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(
        docs, NUM_SHARDS, col("size"), ["doc_id", "text_crc32"]
    ).selectExpr(
        *docs.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(to_utf8_bytes(normalised_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it meets ``MIN_CLEAN_PROBABILITY``."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    graded = train_and_grade_documents(docs, labels)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9 and its connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(build_index(vectors), queries, NEIGHBOURS)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, if sampled, in a mixture that rebalances the sources."""
    docs = read_table(spark, data_dir, "documents")
    keyed = docs.select("doc_id", "source", xxhash64("doc_id", "text").alias("key"))
    quotas = compute_source_quotas(docs)
    return mix_sources(
        keyed, quotas, max_rows=sum(quotas.values()), shuffle_by=["key"]
    ).drop("key")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    checksummed = pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingle sets have Jaccard similarity >= 0.8."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")
