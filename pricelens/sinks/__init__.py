"""Sinks: append-only raw stores, upserted marts and run records, all Parquet."""
