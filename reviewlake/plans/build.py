"""The batch job: raw rating and catalogue lines -> checked Parquet star schema.

Steps: parse both inputs (rejected lines go to quarantine tables), write the
two staging tables, read them back, build and write the fact table
partitioned by review day, build and write the seven dimensions (the two
category tables partitioned by category), read all eight back with their
declared schemas and fail, naming the table, if one is empty.  Every write
overwrites, so a rerun replaces the outputs.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators import unnest
from reviewlake.operators import warehouse as W
from reviewlake.sources import catalogue, ratings, storage

RATINGS_STAGING = "product_review_record_staging"
METADATA_STAGING = "metadata_staging"
REJECTED_RATINGS = "rejected_rating_lines"
REJECTED_CATALOGUE = "rejected_catalogue_lines"
SUMMARY = "_build_summary"


def stage_ratings(rating_lines: DataFrame, root: str) -> DataFrame:
    """Write accepted ratings to the staging table and rejected lines aside.

    Returns the staging table read back (``user, asin, rating, review_date``).
    """
    spark = rating_lines.sparkSession
    classified = ratings.classify_rating_lines(rating_lines)
    accepted = classified.where(F.col("reason").isNull()).select(*schemas.RATINGS.fieldNames())
    storage.write_named(accepted, root, RATINGS_STAGING)
    rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "source", "value", "reason")
    storage.write_table(rejected, storage.table_location(root, REJECTED_RATINGS))
    return storage.read_table(spark, root, RATINGS_STAGING)


def stage_catalogue(catalog_lines: DataFrame, root: str) -> DataFrame:
    """Write accepted catalogue records to staging and rejected lines aside.

    Lines are parsed once; the parsed frame is persisted for the two writes.
    Returns the staging table read back (the seven kept keys).
    """
    spark = catalog_lines.sparkSession
    parsed = catalogue.classify_catalogue_lines(catalog_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = parsed.where(F.col("status") == catalogue.ACCEPTED).select(*schemas.REQUIRED_KEYS)
        storage.write_named(accepted, root, METADATA_STAGING)
        rejected = parsed.where(F.col("status") != catalogue.ACCEPTED).select(
            "line_id", F.col("rejected_value").alias("value"), F.col("status").alias("reason")
        )
        storage.write_table(rejected, storage.table_location(root, REJECTED_CATALOGUE))
    finally:
        parsed.unpersist()
    return storage.read_table(spark, root, METADATA_STAGING)


def build_tables(spark: SparkSession, staged_ratings: DataFrame, meta: DataFrame, root: str) -> W.Warehouse:
    """Build and write the eight warehouse tables from staging frames.

    The fact table is persisted while it is written and summarized, so its
    day partitions are not listed and scanned again for the statistics.
    The other tables are written and read back before the tables that
    depend on them, which cuts lineage and lets later joins use real file
    statistics.
    """
    def read(name):
        return storage.read_table(spark, root, name)

    fact = W.review_fact(staged_ratings, meta).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.write_named(fact, root, "product_review_record_fact")
        storage.write_named(W.product_review_stats(fact), root, "product_review_dimension")
        storage.write_named(W.user_review_stats(fact), root, "user_review_dimension")
    finally:
        fact.unpersist()
    pstats = read("product_review_dimension")

    storage.write_named(W.product_dimension(meta, pstats), root, "product_dimension")
    products = read("product_dimension")

    edges = W.related_product_dimension(unnest.explode_related(meta), products)
    storage.write_named(edges, root, "product_related_product_dimension")
    cat_ranks = W.category_sales_ranks(unnest.explode_sales_ranks(meta), products)
    storage.write_named(cat_ranks, root, "product_sales_rank_by_category_dimension")
    storage.write_named(W.best_sales_rank(read("product_sales_rank_by_category_dimension")), root,
                        "product_sales_rank_dimension")
    cats = W.product_categories(unnest.explode_categories(meta), products)
    storage.write_named(cats, root, "product_category_dimension")
    return W.Warehouse.read(spark, root)


def build_review_warehouse(rating_lines: DataFrame, catalog_lines: DataFrame, root: str) -> DataFrame:
    """Run the whole job under ``root``; return ``table_name, row_count``.

    Raises naming the first empty table.  The summary is also written under
    ``root`` as the marker of a finished build.
    """
    spark = rating_lines.sparkSession
    staged = stage_ratings(rating_lines, root)
    meta = stage_catalogue(catalog_lines, root)
    wh = build_tables(spark, staged, meta, root)
    summary = W.check_not_empty(wh.tables())
    summary.write.mode("overwrite").parquet(storage.table_location(root, SUMMARY))
    return spark.read.parquet(storage.table_location(root, SUMMARY))


def build_warehouse(spark: SparkSession, ratings_path: str, metadata_path: str, root: str) -> DataFrame:
    """The whole job from raw text files: headerless ratings files and
    catalogue files with one Python dict literal per line."""
    return build_review_warehouse(
        ratings.lines_from_text(spark, ratings_path), catalogue.catalogue_lines_from_text(spark, metadata_path), root
    )
