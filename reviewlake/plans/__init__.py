"""Whole jobs that write tables: staging, warehouse build, refresh, merge."""
