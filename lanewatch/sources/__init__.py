"""Readers and writers: Parquet inputs, CSV exports and the versioned warehouse."""
