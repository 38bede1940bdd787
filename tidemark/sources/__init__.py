"""Readers that turn raw inputs into points: collector rows, bulk uploads,
wide CSV lines, event tables and answers fetched from remote stores; plus the
partitioned Parquet point store."""
