"""Table sources: JDBC databases, folders of Parquet extracts, and DataFrames."""
