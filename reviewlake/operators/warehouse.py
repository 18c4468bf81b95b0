"""Builders of the star schema: one review fact table and seven dimensions.

Each builder is a DataFrame -> DataFrame function; ``Warehouse`` bundles the
eight tables, built lazily from staging frames or read back from Parquet.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import columns as C
from reviewlake.operators import unnest
from reviewlake.sources import storage


def review_fact(ratings: DataFrame, meta: DataFrame) -> DataFrame:
    """Reviews of accepted products with year, month and day.

    An inner join: an asin on two accepted records doubles its reviews, and
    repeated reviews stay.  Spark's adaptive execution picks a broadcast when
    the measured catalogue side is small and splits the hot product's
    partition otherwise.
    """
    return ratings.join(meta.select("asin"), "asin").select(
        "user", "asin", "rating", "review_date", *C.date_parts(F.col("review_date"))
    )


def product_review_stats(fact: DataFrame) -> DataFrame:
    """Review statistics per product (partial aggregation before the shuffle)."""
    return fact.groupBy("asin").agg(*C.mean_rating_columns(F.col("rating"), F.col("review_date")))


def user_review_stats(fact: DataFrame) -> DataFrame:
    """Review statistics per reviewer; the empty user id is a reviewer."""
    return fact.groupBy("user").agg(*C.mean_rating_columns(F.col("rating"), F.col("review_date")))


def reviewed_asins(fact_or_stats: DataFrame) -> DataFrame:
    """Distinct asins present in a fact or statistics frame."""
    return fact_or_stats.select("asin").distinct()


def product_dimension(meta: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Distinct ``asin, brand, title, price`` of accepted records with a review.

    ``reviewed`` is any frame whose ``asin`` column lists the reviewed
    products (the per-product statistics are the cheapest).  A semi join
    keeps one copy of each record however many reviews it has.
    """
    return (
        meta.select(*schemas.PRODUCT_COLUMNS)
        .join(reviewed.select("asin"), "asin", "left_semi")
        .distinct()
    )


def related_product_dimension(raw_edges: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct edges with either end among the reviewed products.

    Written as two semi joins and a union: an OR join condition would be
    planned as a nested-loop join.
    """
    known = products.select("asin").distinct()
    by_source = raw_edges.join(known, "asin", "left_semi")
    by_target = raw_edges.join(
        known.withColumnRenamed("asin", "related_asin"), "related_asin", "left_semi"
    )
    return by_source.unionByName(by_target).distinct().select("asin", "related_asin", "relation_type")


def category_sales_ranks(raw_ranks: DataFrame, products: DataFrame) -> DataFrame:
    """Rank-category ranks of reviewed products, once per product row."""
    return raw_ranks.join(products.select("asin"), "asin").select("asin", "sales_rank", "product_category")


def best_sales_rank(cat_ranks: DataFrame) -> DataFrame:
    """Lowest (best) sales rank of each ranked product."""
    return cat_ranks.groupBy("asin").agg(F.min("sales_rank").alias("sales_rank"))


def product_categories(raw_cats: DataFrame, products: DataFrame) -> DataFrame:
    """Taxonomy memberships of reviewed products, duplicates kept."""
    return raw_cats.join(products.select("asin"), "asin").select("asin", "product_category")


@dataclass
class Warehouse:
    """The eight warehouse tables."""

    fact: DataFrame
    pstats: DataFrame
    products: DataFrame
    edges: DataFrame
    cat_ranks: DataFrame
    best_rank: DataFrame
    cats: DataFrame
    ustats: DataFrame

    TABLE_NAMES = {
        "fact": "product_review_record_fact",
        "pstats": "product_review_dimension",
        "products": "product_dimension",
        "edges": "product_related_product_dimension",
        "cat_ranks": "product_sales_rank_by_category_dimension",
        "best_rank": "product_sales_rank_dimension",
        "cats": "product_category_dimension",
        "ustats": "user_review_dimension",
    }

    @classmethod
    def build(cls, ratings: DataFrame, meta: DataFrame) -> "Warehouse":
        """Lazily build every table from the two staging frames."""
        fact = review_fact(ratings, meta)
        pstats = product_review_stats(fact)
        products = product_dimension(meta, pstats)
        edges = related_product_dimension(unnest.explode_related(meta), products)
        cat_ranks = category_sales_ranks(unnest.explode_sales_ranks(meta), products)
        best_rank = best_sales_rank(cat_ranks)
        cats = product_categories(unnest.explode_categories(meta), products)
        ustats = user_review_stats(fact)
        return cls(fact, pstats, products, edges, cat_ranks, best_rank, cats, ustats)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The eight tables stored as Parquet under ``root``.

        Each table is opened (and its files listed) on first use only.
        """
        return StoredWarehouse(spark, root)

    def tables(self) -> dict:
        """Table name -> DataFrame."""
        return {self.TABLE_NAMES[f.name]: getattr(self, f.name) for f in fields(self)}


class StoredWarehouse(Warehouse):
    """A warehouse whose tables are read from Parquet on first access."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._opened = {}

    def __getattribute__(self, attr):
        names = object.__getattribute__(self, "TABLE_NAMES")
        if attr in names:
            opened = object.__getattribute__(self, "_opened")
            if attr not in opened:
                spark = object.__getattribute__(self, "_spark")
                root = object.__getattribute__(self, "_root")
                opened[attr] = storage.read_table(spark, root, names[attr])
            return opened[attr]
        return object.__getattribute__(self, attr)


def check_not_empty(tables: dict) -> DataFrame:
    """Count every table in one job; raise naming the first empty table.

    Returns ``table_name, row_count`` rows (already computed).
    """
    names = list(tables)
    counts = None
    for name in names:
        part = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    rows = {row["table_name"]: row["row_count"] for row in counts.collect()}
    for name in names:
        if not rows.get(name):
            raise ValueError(f"data quality check failed: table '{name}' is empty (0 rows)")
    spark = counts.sparkSession
    return spark.createDataFrame([(name, rows[name]) for name in names], "table_name string, row_count bigint")
