"""What catalogue changes did: the effect of new prices and moves in the sales ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators import unnest
from reviewlake.operators.changes import current_records
from reviewlake.operators.ordering import asc, desc, top_per_group

MICROS_PER_DAY = 86_400_000_000


def price_changes(history: DataFrame) -> DataFrame:
    """Changes of a product's price from one version to the next, without a gap between them."""
    lasting = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    before = Window.partitionBy("asin").orderBy("version")
    with_last = lasting.withColumn("old_price", F.lag("price").over(before)).withColumn("_ended", F.lag("valid_to").over(before))
    return with_last.where((F.col("_ended") == F.col("valid_from")) & (F.col("old_price") != F.col("price"))).select(
        "change_id", "asin", F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"))


def price_change_effect(history: DataFrame, events: DataFrame, days: int = 14) -> DataFrame:
    """Number and mean rating of a product's reviews in the ``days`` before and after each price change.

    Changes too near the first or last review to have both periods in full are left out.
    Reviews and changes meet in periods of ``days``, so a change is only
    compared with reviews near it, and a product with very many reviews is spread by time.
    """
    span = days * MICROS_PER_DAY
    at = F.unix_micros("changed_at")
    ends = events.agg(F.min(F.unix_micros("review_ts")).alias("_least"), F.max(F.unix_micros("review_ts")).alias("_greatest"))
    changes = price_changes(history).join(F.broadcast(ends), (at - F.col("_least") >= span) & (F.col("_greatest") - at >= span))
    changes = changes.drop("_least", "_greatest")
    period = lambda micros: F.floor(micros / F.lit(span))
    near = changes.select("change_id", "asin", at.alias("_at"), F.explode(F.sequence(period(at) - 1, period(at) + 1)).alias("_period"))
    reviews = events.select("asin", "rating", F.unix_micros("review_ts").alias("_ts"), period(F.unix_micros("review_ts")).alias("_period"))
    met = near.join(reviews, ["asin", "_period"]).where((F.col("_ts") >= F.col("_at") - span) & (F.col("_ts") < F.col("_at") + span))
    earlier = F.col("_ts") < F.col("_at")
    counted = met.groupBy("change_id").agg(
        F.count_if(earlier).alias("reviews_before"), F.count_if(~earlier).alias("reviews_after"),
        F.avg(F.when(earlier, F.col("rating"))).alias("rating_before"), F.avg(F.when(~earlier, F.col("rating"))).alias("rating_after"))
    return changes.join(counted, "change_id", "left").fillna(0, ["reviews_before", "reviews_after"]).select(
        "change_id", "asin", "changed_at", "old_price", "new_price", "reviews_before", "reviews_after", "rating_before", "rating_after")


def sales_rank_movers(accepted_records: DataFrame, classified: DataFrame, most: int = 100) -> DataFrame:
    """In each sales-rank category, the products that rose and fell most from the snapshot to the latest record."""
    first = accepted_records.groupBy("asin").agg(F.max_by("salesRank", "line_id").alias("salesRank"))
    ranks = lambda records, name: unnest.explode_sales_ranks(records).where("sales_rank >= 1").withColumnRenamed("sales_rank", name)
    moved = ranks(first, "old_rank").join(ranks(current_records(accepted_records, classified), "new_rank"), ["asin", "product_category"])
    moved = moved.where("old_rank <> new_rank").select(
        "product_category", F.when(F.col("new_rank") < F.col("old_rank"), "up").otherwise("down").alias("direction"), "asin",
        F.col("old_rank").cast("bigint"), F.col("new_rank").cast("bigint"),
        (F.greatest("old_rank", "new_rank") / F.least("old_rank", "new_rank")).alias("factor"))
    return top_per_group(moved, ["product_category", "direction"], [desc("factor"), asc("asin")], most).select(
        "product_category", "direction", "position", "asin", "old_rank", "new_rank", "factor")
