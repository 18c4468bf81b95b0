"""Unnesting of catalogue records into row-per-element staging tables.

Null or empty collections give no rows; repeated elements are kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_related(meta: DataFrame) -> DataFrame:
    """``related`` map of lists -> ``asin, related_asin, relation_type``."""
    by_type = meta.select("asin", F.explode("related").alias("relation_type", "related_asins"))
    return by_type.select(
        "asin", F.explode("related_asins").alias("related_asin"), "relation_type"
    )


def explode_sales_ranks(meta: DataFrame) -> DataFrame:
    """``salesRank`` map -> ``asin, product_category, sales_rank``."""
    return meta.select("asin", F.explode("salesRank").alias("product_category", "sales_rank"))


def explode_categories(meta: DataFrame) -> DataFrame:
    """Every node of every taxonomy path -> ``asin, product_category``.

    The hierarchy is dropped; a node on two paths gives two rows.
    """
    paths = meta.select("asin", F.explode("categories").alias("path"))
    return paths.select("asin", F.explode("path").alias("product_category"))
