"""Frequent also-bought itemsets and association rules (Spark ML FP-growth).

Baskets are the distinct also-bought targets listed by each reviewed
product.  Spark's parallel FP-growth mines them; this module only fixes the
support threshold as a count and reshapes the output.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.warehouse import Warehouse


def also_bought_baskets(wh: Warehouse) -> DataFrame:
    """One basket per reviewed product with also-bought edges."""
    reviewed = wh.products.select("asin").distinct()
    return (
        wh.edges.where(F.col("relation_type") == "also_bought")
        .where(F.col("related_asin").isNotNull())
        .join(reviewed, "asin", "left_semi")
        .groupBy("asin")
        .agg(F.array_sort(F.collect_set("related_asin")).alias("items"))
    )


def _fit(baskets: DataFrame, share: float, min_confidence: float = 0.0):
    n = baskets.count()
    min_count = max(2, math.ceil(share * n)) if n else 2
    # FP-growth keeps itemsets with count >= ceil(minSupport * n); half a
    # basket below the wanted count rounds up to exactly that count.
    support = (min_count - 0.5) / n if n else 1.0
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=min_confidence).fit(baskets)
    return model, n, min_count


def frequent_itemsets(wh: Warehouse, share: float = 0.001) -> DataFrame:
    """Itemsets in at least max(2, ceil(share * baskets)) baskets."""
    model, _, min_count = _fit(also_bought_baskets(wh), share)
    return model.freqItemsets.where(F.col("freq") >= min_count).select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").alias("support")
    )


def association_rules(wh: Warehouse, share: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent -> one consequent among frequent itemsets, with
    confidence >= ``min_confidence``; support is the union's basket count."""
    model, n, min_count = _fit(also_bought_baskets(wh), share, min_confidence)
    rules = model.associationRules.where(F.col("confidence") >= min_confidence)
    out = rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * F.lit(n)).cast("bigint").alias("support"),
        "confidence",
        "lift",
    )
    return out.where(F.col("support") >= min_count)
