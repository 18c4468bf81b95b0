"""Jobs that apply catalogue changes to stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.operators import changes as CH
from reviewlake.sources import catalogue, storage

PRODUCTS = "catalogue_products"
REJECTED_CHANGES = "rejected_catalogue_changes"
HISTORY = "product_history"


def upsert_catalogue_changes(catalog_lines: DataFrame, catalog_changes: DataFrame, root: str) -> DataFrame:
    """Merge changes into the product table stored under ``root``.

    The first run seeds the table from the snapshot.  Each run merges the
    changes into the table's current version and replaces it by the result as a whole: a run that
    is stopped at any point changes nothing.  Changes that cannot be used are
    written aside with a reason.  Returns the visible products.
    """
    spark = catalog_lines.sparkSession
    path = f"{root}/{PRODUCTS}"
    current = storage.current_table(spark, path)
    if current is None:
        current = CH.initial_table(catalogue.parse_catalogue_lines(catalog_lines))
    classified = workspace.materialize(CH.classify_changes(catalog_changes))
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "change_id", "asin", "changed_at", "op", F.col("rejected_value").alias("value"), "reason")
    storage.replace_table(rejected, f"{root}/{REJECTED_CHANGES}")
    return CH.present_products(storage.replace_table(CH.merge_changes(current, classified), path))


def write_product_history(catalog_lines: DataFrame, catalog_changes: DataFrame, root: str) -> DataFrame:
    """Write the version history under ``root``; rerunning with more changes
    rewrites it from all changes, so old versions are never duplicated and
    the versions they close get their end time."""
    history = CH.product_history(
        catalogue.parse_catalogue_lines(catalog_lines), CH.classify_changes(catalog_changes)
    )
    return storage.replace_table(history, f"{root}/{HISTORY}")
