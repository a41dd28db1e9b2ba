"""Operators for preparing language model training corpora.

Nothing else in the library imports this package. All operators follow the same conventions:

- Null text is treated as an empty string. Empty input gives an empty result with the usual schema.
- Operators that return their input rows preserve every column, whatever its name. An input column
  is overwritten only if it has the same name as one of the operator's output columns.
- When comparing documents, rows with the same id and text count as one document and get the same
  result. Rows with the same id but different text are distinct documents. Null ids sort last.
- Intermediate tables are written to ``spark.checkpoint.dir``, so executor loss costs only a retry.
- Each task holds a bounded shard of rows in memory, or a single document if that is larger.
- Operators that process text in Python lower ``spark.sql.execution.arrow.maxBytesPerBatch`` to
  4 MB for the session, unless it is already set.
"""
