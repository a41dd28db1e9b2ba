"""Input sources: Parquet folders, the custodian's text files and a JDBC database."""
