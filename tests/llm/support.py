"""Test data builders and simple reference implementations of the operators."""

import re
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa

from tieout.llm.words import TokenizedTexts

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string()}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "part",
    "doc_key",
    "key_hash",
    "item",
    "range",
    "cut",
    "a.b",
]


def table(spark, rows, **column_types):
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, names=list(column_types)))


def make_documents_df(spark, rows):
    return table(spark, list(rows), **DOCUMENT_SCHEMA)


def make_embeddings_df(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_words(rng, num_words, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def reference_split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_words(texts):
    tokenized = TokenizedTexts(texts)
    return tokenized, [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]


def reference_components(items, is_linked):
    """Label each item with the lowest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return re.search("Python|Arrow|Pandas", get_physical_plan(df))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).fetchall()
