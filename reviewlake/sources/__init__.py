"""Ingest of raw lines and Parquet storage of staging and warehouse tables."""
