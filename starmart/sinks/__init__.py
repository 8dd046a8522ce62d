"""Writers: CSV extracts, clustered Parquet layouts, versioned snapshots, JDBC."""
