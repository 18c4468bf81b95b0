"""Reusable column expressions and the per-record literal parser."""
