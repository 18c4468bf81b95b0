"""Data-quality reports: what the ingest or the warehouse leaves dangling.

Each report is an anti or semi join against a de-duplicated key set,
followed by a grouped aggregate, so the hot product never meets a
quadratic step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.warehouse import Warehouse


def orphan_reviews(parsed_ratings: DataFrame, accepted_records: DataFrame) -> DataFrame:
    """Rated products without an accepted catalogue record: how often, when."""
    known = accepted_records.select("asin").distinct()
    return (
        parsed_ratings.join(known, "asin", "left_anti")
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.min("review_date").alias("first_review_date"),
            F.max("review_date").alias("last_review_date"),
        )
    )


def duplicate_reviews(parsed_ratings: DataFrame) -> DataFrame:
    """(user, asin, day) recorded on two or more accepted lines."""
    return (
        parsed_ratings.groupBy("user", "asin", "review_date")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("rating").alias("distinct_ratings"))
        .where(F.col("copies") >= 2)
    )


def dangling_related_edges(edges: DataFrame, accepted_records: DataFrame) -> DataFrame:
    """Warehouse edges whose target has no accepted catalogue record."""
    known = accepted_records.select(F.col("asin").alias("related_asin")).distinct()
    return edges.join(known, "related_asin", "left_anti").select("asin", "related_asin", "relation_type").distinct()


def unreviewed_products(accepted_records: DataFrame, parsed_ratings: DataFrame) -> DataFrame:
    """Accepted catalogue products that no accepted rating line reviews."""
    rated = parsed_ratings.select("asin").distinct()
    return (
        accepted_records.groupBy("asin")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .join(rated, "asin", "left_anti")
    )


def warehouse_reconciliation(wh: Warehouse) -> DataFrame:
    """Cross-table consistency checks, one pass/fail row each.

    All counts are computed in one job from one-row aggregates.
    """
    products = wh.products.select("asin").distinct()
    fact_rows = wh.fact.agg(F.count(F.lit(1)).alias("n"))
    checks = [
        ("product_counts", fact_rows, wh.pstats.agg(F.sum("review_count").alias("n"))),
        ("user_counts", fact_rows, wh.ustats.agg(F.sum("review_count").alias("n"))),
        (
            "ranked_products_known",
            wh.best_rank.select("asin").distinct().agg(F.count(F.lit(1)).alias("n")),
            wh.best_rank.select("asin").distinct().join(products, "asin", "left_semi").agg(F.count(F.lit(1)).alias("n")),
        ),
        (
            "edges_touch_products",
            wh.edges.agg(F.count(F.lit(1)).alias("n")),
            wh.edges.join(products, "asin", "left_semi")
            .unionByName(
                wh.edges.join(products, "asin", "left_anti").join(
                    products.withColumnRenamed("asin", "related_asin"), "related_asin", "left_semi"
                )
            )
            .agg(F.count(F.lit(1)).alias("n")),
        ),
        ("fact_products_known", fact_rows, wh.fact.join(products, "asin", "left_semi").agg(F.count(F.lit(1)).alias("n"))),
    ]
    parts = []
    for name, expected, actual in checks:
        parts.append(expected.select(F.lit(name).alias("check_name"), F.col("n").alias("expected"),
                                     F.lit(None).cast("bigint").alias("actual")))
        parts.append(actual.select(F.lit(name).alias("check_name"), F.lit(None).cast("bigint").alias("expected"),
                                   F.coalesce(F.col("n"), F.lit(0)).alias("actual")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    out = stacked.groupBy("check_name").agg(
        F.max("expected").cast("bigint").alias("expected"), F.max("actual").cast("bigint").alias("actual")
    )
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


# DuckDB cross-check of ``duplicate_reviews`` over the raw ``rating_lines`` table.
def _duplicate_reviews_sql():
    from reviewlake.sources.ratings import PARSED_RATING_LINES_SQL

    return (
        "WITH parsed AS (" + PARSED_RATING_LINES_SQL + ")\n"
        'SELECT "user", asin, review_date, count(*) AS copies, count(DISTINCT rating) AS distinct_ratings\n'
        'FROM parsed GROUP BY "user", asin, review_date HAVING count(*) >= 2'
    )


DUPLICATE_REVIEWS_SQL = _duplicate_reviews_sql()


def review_volume_by_source(classified_lines: DataFrame, accepted_records: DataFrame) -> DataFrame:
    """Per ratings source file: lines, accepted and rejected lines, accepted
    lines whose product has an accepted catalogue record, and distinct
    products among accepted lines.

    ``classified_lines`` is the output of ``classify_rating_lines`` (a null
    ``reason`` marks an accepted line).  The catalogue side is reduced to
    distinct asins and marked with a flag, so each line is counted once.
    """
    known = accepted_records.select("asin").distinct().withColumn("_known", F.lit(1))
    accepted = F.col("reason").isNull()
    joined = classified_lines.join(known, "asin", "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted_lines"),
        F.count(F.when(~accepted, 1)).alias("rejected_lines"),
        F.count(F.when(accepted & F.col("_known").isNotNull(), 1)).alias("catalogued_lines"),
        F.countDistinct(F.when(accepted, F.col("asin"))).alias("distinct_products"),
    )


RELATION_TYPES = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")

RULE_VIOLATIONS_SQL = """
SELECT 'rating_range' AS rule, CAST(rating AS VARCHAR) AS value, count(*) AS row_count
FROM fact WHERE (rating BETWEEN 1 AND 5) IS NOT TRUE GROUP BY ALL
UNION ALL SELECT 'user_present', "user", count(*) FROM fact WHERE coalesce("user", '') = '' GROUP BY ALL
UNION ALL SELECT 'asin_unique', asin, count(*) FROM products GROUP BY asin HAVING count(*) > 1 OR asin IS NULL
UNION ALL SELECT 'asin_format', asin, count(*) FROM products
    WHERE regexp_full_match(asin, '[A-Za-z0-9]{10}') IS NOT TRUE GROUP BY ALL
UNION ALL SELECT 'related_asin_format', related_asin, count(*) FROM edges
    WHERE regexp_full_match(related_asin, '[A-Za-z0-9]{10}') IS NOT TRUE GROUP BY ALL
UNION ALL SELECT 'relation_known', relation_type, count(*) FROM edges
    WHERE (relation_type IN ('also_bought', 'also_viewed', 'bought_together', 'buy_after_viewing')) IS NOT TRUE GROUP BY ALL
"""


def rule_violations(wh: Warehouse) -> DataFrame:
    """Values in the warehouse that break a rule of its data dictionary, and how many rows hold them.

    A null breaks every rule.  Nothing is changed or dropped.
    """
    well_formed = lambda c: F.col(c).rlike(r"\A[A-Za-z0-9]{10}\z")
    rules = [
        ("rating_range", wh.fact, "rating", F.col("rating").between(1, 5)),
        ("user_present", wh.fact, "user", F.col("user") != ""),
        ("asin_unique", wh.products, "asin", None),
        ("asin_format", wh.products, "asin", well_formed("asin")),
        ("related_asin_format", wh.edges, "related_asin", well_formed("related_asin")),
        ("relation_known", wh.edges, "relation_type", F.col("relation_type").isin(*RELATION_TYPES)),
    ]
    found = None
    for rule, table, column, holds in rules:
        broken = table if holds is None else table.where(~F.coalesce(holds, F.lit(False)))
        part = broken.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        if holds is None:
            part = part.where("row_count > 1 OR value IS NULL")
        part = part.select(F.lit(rule).alias("rule"), "value", "row_count")
        found = part if found is None else found.unionByName(part)
    return found
