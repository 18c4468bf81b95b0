"""Product, category and reviewer rankings over the warehouse.

Every ranked result numbers its rows with ``position`` in a total order:
the documented sort keys, then ``asin``, ``brand``, ``title`` (``user`` for
reviewers) so ties resolve the same way on every run.  ``limit`` keeps only
the first rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions import columns as C
from reviewlake.operators.ordering import asc, desc, first_per_group, with_positions
from reviewlake.operators.warehouse import Warehouse

PRODUCT_WITH_STATS = schemas.PRODUCT_COLUMNS + schemas.STATS_COLUMNS
TIE_BREAK = [asc("asin"), asc("brand"), asc("title")]


def _products_with_stats(wh: Warehouse) -> DataFrame:
    return wh.products.join(wh.pstats, "asin").select(*PRODUCT_WITH_STATS)


def best_rated_products(wh: Warehouse, limit: int = None) -> DataFrame:
    """Reviewed products, best average first; more reviews break ties."""
    order = [desc("avg_rating"), desc("review_count"), asc("price")] + TIE_BREAK
    return with_positions(_products_with_stats(wh), order, limit)


def worst_rated_products(wh: Warehouse, limit: int = None) -> DataFrame:
    """Reviewed products, worst average first; more reviews still come first."""
    order = [asc("avg_rating"), desc("review_count"), asc("price")] + TIE_BREAK
    return with_positions(_products_with_stats(wh), order, limit)


def most_reviewed_products(wh: Warehouse, limit: int = None) -> DataFrame:
    """Reviewed products by number of reviews, most first."""
    order = [desc("review_count"), desc("avg_rating"), asc("price")] + TIE_BREAK
    return with_positions(_products_with_stats(wh), order, limit)


def best_rated_per_category(wh: Warehouse) -> DataFrame:
    """The best-rated product of each taxonomy node (price is no tie-break)."""
    joined = wh.cats.join(wh.products, "asin").join(wh.pstats, "asin")
    order = [-F.col("avg_rating"), -F.col("review_count"), F.col("asin"), F.col("brand"), F.col("title")]
    payload = PRODUCT_WITH_STATS
    return first_per_group(joined, ["product_category"], order, payload).select(
        "product_category", *payload
    )


def _ranked_products(wh: Warehouse) -> DataFrame:
    return wh.best_rank.join(wh.products, "asin").select("sales_rank", *schemas.PRODUCT_COLUMNS)


def best_selling_products(wh: Warehouse, limit: int = None) -> DataFrame:
    """Ranked reviewed products, best (lowest) rank first."""
    order = [asc("sales_rank"), asc("price")] + TIE_BREAK
    return with_positions(_ranked_products(wh), order, limit)


def worst_selling_products(wh: Warehouse, limit: int = None) -> DataFrame:
    """Ranked reviewed products, worst best-rank first."""
    order = [desc("sales_rank"), asc("price")] + TIE_BREAK
    return with_positions(_ranked_products(wh), order, limit)


def best_selling_per_category(wh: Warehouse) -> DataFrame:
    """The best-selling product of each taxonomy node by its overall best rank."""
    joined = wh.cats.join(wh.products, "asin").join(wh.best_rank, "asin")
    order = [F.col("sales_rank"), F.col("price"), F.col("asin"), F.col("brand"), F.col("title")]
    payload = ["sales_rank"] + schemas.PRODUCT_COLUMNS
    return first_per_group(joined, ["product_category"], order, payload).select("product_category", *payload)


def most_active_users(wh: Warehouse, limit: int = None) -> DataFrame:
    """Reviewers by number of reviews, then most recent activity."""
    order = [desc("review_count"), desc("last_review_date"), desc("first_review_date"), asc("user")]
    return with_positions(wh.ustats, order, limit)


def best_rated_in_interval(
    wh: Warehouse, year: int, month: int, contiguous: bool = False, limit: int = None
) -> DataFrame:
    """Products ranked by rating over reviews from a given year and month.

    By default the year and the month are tested separately (May of a later
    year counts, January does not), as the original report did.  With
    ``contiguous=True`` every month from the given one onward counts.  Both
    filters prune the fact table's year/month partitions.
    """
    fact = wh.fact
    if contiguous:
        cond = F.col("review_year") * 12 + F.col("review_month") >= F.lit(year * 12 + month)
    else:
        cond = (F.col("review_year") >= F.lit(year)) & (F.col("review_month") >= F.lit(month))
    counts = fact.where(cond).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_total")
    )
    scored = counts.select(
        "asin", "review_count", C.rounded_mean(F.col("_total"), F.col("review_count")).alias("avg_rating")
    )
    joined = scored.join(wh.products, "asin").select(
        "asin", "review_count", "avg_rating", "brand", "title", "price"
    )
    order = [desc("avg_rating"), desc("review_count"), asc("price")] + TIE_BREAK
    return with_positions(joined, order, limit)
