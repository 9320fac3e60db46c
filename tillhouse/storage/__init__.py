"""Storage for job output: versioned Parquet tables and scratch space."""
