"""Approximate and sampled answers with bounded memory per task.

* distinct reviewers per category: HyperLogLog sketches built per product,
  then unioned per category (no user x category shuffle);
* heavy-hitter products: Misra-Gries summaries per partition, merged by key;
* rating quartiles per category: an exact rating histogram per category
  (ratings are integers, so the histogram is tiny);
* stratified sample: a random order per rating with a per-group limit;
* similar products: MinHash signatures as plain aggregates, banded LSH
  for candidates, exact Jaccard for the candidates found.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.operators.warehouse import Warehouse


def _memberships(wh: Warehouse) -> DataFrame:
    return wh.cats.select("asin", "product_category").distinct()


def approx_distinct_reviewers_per_category(wh: Warehouse, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per taxonomy node (about 0.8% error at lgK 14).

    Hashes are sketched because the sketch ignores an empty string, which is a
    reviewer like any other.
    """
    per_product = wh.fact.groupBy("asin").agg(F.hll_sketch_agg(F.when(F.col("user").isNotNull(), F.xxhash64("user")), lg_config_k).alias("_sketch"))
    per_category = per_product.join(_memberships(wh), "asin").groupBy("product_category").agg(
        F.hll_union_agg("_sketch", True).alias("_sketch")
    )
    return per_category.select(
        "product_category", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_reviewers")
    )


def _misra_gries(batches, capacity):
    """Per-partition Misra-Gries summary over Arrow batches of ``asin``.

    Keeps at most ``capacity`` counters; each count is low by at most
    (rows of this partition) / (capacity + 1).
    """
    counts = {}
    seen = 0
    for frame in batches:
        seen += len(frame)
        for key, n in frame["asin"].value_counts(dropna=True).items():
            counts[key] = counts.get(key, 0) + int(n)
        if len(counts) > capacity:
            cut = sorted(counts.values(), reverse=True)[capacity]
            counts = {k: c - cut for k, c in counts.items() if c > cut}
    yield pd.DataFrame({"asin": list(counts.keys()), "count": list(counts.values())}, columns=["asin", "count"])


def approx_heavy_hitter_products(wh: Warehouse, share: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all reviews, with estimated counts.

    Every product at or above the share is returned; none below half of it
    is; estimates are within a quarter of the share of the true count.
    """
    capacity = math.ceil(4.0 / share) - 1
    total = wh.fact.count()
    summary_schema = T.StructType([T.StructField("asin", T.StringType()), T.StructField("count", T.LongType())])

    def summarize(batches):
        return _misra_gries(batches, capacity)

    partial = wh.fact.select("asin").mapInPandas(summarize, summary_schema)
    merged = partial.groupBy("asin").agg(F.sum("count").alias("estimated_count"))
    cutoff = share * total - total / (capacity + 1)
    return merged.where(F.col("estimated_count") >= F.lit(cutoff)).select(
        "asin", F.col("estimated_count").cast("double").alias("estimated_count")
    )


def rating_quartiles_per_category(wh: Warehouse) -> DataFrame:
    """Quartiles of the ratings of each taxonomy node's reviews.

    Reviews are reduced to (product, rating) counts, joined to memberships
    and summed to a per-category histogram; quartile X is the smallest
    rating whose cumulative count reaches ceil(X/100 * n).
    """
    per_product = wh.fact.groupBy("asin", "rating").agg(F.count(F.lit(1)).alias("_n"))
    hist = per_product.join(_memberships(wh), "asin").groupBy("product_category", "rating").agg(
        F.sum("_n").alias("_n")
    )
    running = Window.partitionBy("product_category").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("product_category")
    cum = hist.select(
        "product_category", "rating",
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    out = cum.groupBy("product_category").agg(
        *[
            F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * q / 100), F.col("rating"))).cast("double").alias(f"q{q}")
            for q in (25, 50, 75)
        ]
    )
    return out


def stratified_review_sample(wh: Warehouse, per_rating: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(per_rating, n_r)`` uniformly drawn reviews of each rating r."""
    keyed = wh.fact.withColumn("_key", F.rand(seed))
    window = Window.partitionBy("rating").orderBy("_key")
    return keyed.withColumn("_pos", F.row_number().over(window)).where(F.col("_pos") <= per_rating).drop("_key", "_pos")


def similar_products_minhash(
    wh: Warehouse, threshold: float = 0.3, bands: int = 25, rows_per_band: int = 4, seed: int = 17,
    min_reviewers: int = 5,
) -> DataFrame:
    """Product pairs whose reviewer sets have Jaccard index >= ``threshold``.

    Candidates come from banded MinHash (``bands * rows_per_band`` hash
    functions, each a plain ``min`` aggregate per product); a pair with
    Jaccard 0.7 shares a band with probability above 0.999.  Only products
    with at least ``min_reviewers`` reviewers are bucketed: products with one
    or two reviewers (often the same prolific one) would otherwise fill one
    bucket with near-arbitrary pairs.  Each candidate is then scored exactly
    by joining the smaller reviewer set to the other.
    """
    pairs = wh.fact.select("user", "asin").distinct()
    n_hashes = bands * rows_per_band
    signature = pairs.groupBy("asin").agg(
        *[F.min(F.xxhash64(F.col("user"), F.lit(seed + i))).alias(f"_h{i}") for i in range(n_hashes)],
        F.count(F.lit(1)).alias("_size"),
    ).where(F.col("_size") >= min_reviewers)
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"_h{b * rows_per_band + j}") for j in range(rows_per_band)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    buckets = signature.select("asin", "_size", F.explode(band_keys).alias("_b")).select(
        "asin", "_size", "_b.band", "_b.bucket"
    )
    other = buckets.select(
        F.col("asin").alias("asin_b"), F.col("_size").alias("_size_b"), "band", "bucket"
    )
    candidates = (
        buckets.join(other, ["band", "bucket"])
        .where(F.col("asin") < F.col("asin_b"))
        .select(F.col("asin").alias("asin_a"), "asin_b", F.col("_size").alias("_size_a"), "_size_b")
        .distinct()
    )
    # Walk the smaller reviewer set of each candidate pair.
    oriented = candidates.select(
        "asin_a", "asin_b", "_size_a", "_size_b",
        F.when(F.col("_size_a") <= F.col("_size_b"), F.col("asin_a")).otherwise(F.col("asin_b")).alias("_small"),
        F.when(F.col("_size_a") <= F.col("_size_b"), F.col("asin_b")).otherwise(F.col("asin_a")).alias("_large"),
    )
    small_users = oriented.join(pairs.withColumnRenamed("asin", "_small"), "_small")
    shared = small_users.join(
        pairs.select("user", F.col("asin").alias("_large")), ["user", "_large"], "left_semi"
    ).groupBy("asin_a", "asin_b", "_size_a", "_size_b").agg(F.count(F.lit(1)).alias("_common"))
    scored = shared.select(
        "asin_a", "asin_b",
        (F.col("_common") / (F.col("_size_a") + F.col("_size_b") - F.col("_common"))).alias("est_jaccard"),
    )
    return scored.where(F.col("est_jaccard") >= F.lit(threshold))
