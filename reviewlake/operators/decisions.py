"""Reports behind decisions on range, brands and recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.operators.ordering import asc, desc, top_per_group, with_positions
from reviewlake.operators.warehouse import Warehouse

#: Products that liked ones lead to, counted for each reviewer and link, that one task handles on average.
CANDIDATES_PER_TASK = 1_000_000

BRAND_SWITCHING_SQL = """
WITH links AS (
    SELECT DISTINCT asin, related_asin FROM edges WHERE relation_type = 'buy_after_viewing' AND asin <> related_asin
), pairs AS (
    SELECT v.brand AS viewed_brand, b.brand AS bought_brand, count(DISTINCT (l.asin, l.related_asin)) AS links
    FROM links l JOIN products v ON v.asin = l.asin JOIN products b ON b.asin = l.related_asin GROUP BY ALL
)
SELECT *, links / sum(links) OVER (PARTITION BY viewed_brand) AS share FROM pairs
"""

UNDERPERFORMING_SQL = """
WITH members AS (
    SELECT product_category, asin, min(sales_rank) AS sales_rank FROM cat_ranks WHERE sales_rank IS NOT NULL GROUP BY ALL
), medians AS (
    SELECT m.*, s.avg_rating, s.review_count, median(m.sales_rank) OVER c AS median_rank, median(s.avg_rating) OVER c AS median_rating
    FROM members m JOIN pstats s USING (asin) WINDOW c AS (PARTITION BY product_category)
)
SELECT product_category, asin, sales_rank, avg_rating, review_count, median_rank, median_rating
FROM medians WHERE sales_rank > median_rank AND avg_rating < median_rating
"""

DASHBOARD_SQL = """
WITH users AS (SELECT "user", min(review_date) AS d FROM fact GROUP BY ALL),
products AS (SELECT asin, min(review_date) AS d FROM fact GROUP BY ALL)
SELECT review_date, count(*), count(DISTINCT "user"), count(DISTINCT asin),
    (SELECT count(*) FROM users WHERE d = review_date), (SELECT count(*) FROM products WHERE d = review_date),
    avg(rating), sum(count(*)) OVER (ORDER BY review_date)
FROM fact GROUP BY review_date
"""

BACKTEST_SQL = """
WITH pairs AS (SELECT "user", asin, min(review_date) AS first FROM fact GROUP BY ALL),
users AS (SELECT "user", max(review_date) AS last FROM fact GROUP BY ALL HAVING min(review_date) < max(review_date)),
history AS (SELECT "user", asin FROM pairs JOIN users USING ("user") WHERE first < last),
test AS (SELECT "user", asin FROM pairs JOIN users USING ("user") WHERE first = last),
offers AS (
    SELECT DISTINCT e.relation_type, h."user", e.related_asin AS asin FROM history h JOIN edges e USING (asin)
    WHERE e.related_asin IN (SELECT asin FROM products)
), fresh AS (SELECT * FROM offers ANTI JOIN history USING ("user", asin)),
counts AS (
    SELECT t.relation_type, (SELECT count(*) FROM test) AS test_pairs, count(f.asin) AS offers, count(x.asin) AS hits
    FROM (SELECT DISTINCT relation_type FROM edges) t LEFT JOIN fresh f USING (relation_type)
    LEFT JOIN test x ON x."user" = f."user" AND x.asin = f.asin GROUP BY ALL
)
SELECT *, hits / nullif(test_pairs, 0), hits / nullif(offers, 0) FROM counts
"""

RECOMMENDATIONS_SQL = """
WITH likes AS (SELECT DISTINCT "user", asin FROM fact WHERE rating >= 4),
found AS (
    SELECT l."user", e.related_asin AS asin, count(DISTINCT l.asin) AS liked_links FROM likes l JOIN edges e USING (asin)
    WHERE e.related_asin IN (SELECT asin FROM products) GROUP BY ALL
), ranked AS (
    SELECT f."user", row_number() OVER (PARTITION BY f."user" ORDER BY liked_links DESC, avg_rating DESC, review_count DESC, asin) AS position,
        asin, liked_links, avg_rating, review_count
    FROM (SELECT * FROM found ANTI JOIN fact USING ("user", asin)) f JOIN pstats USING (asin)
)
SELECT * FROM ranked WHERE position <= 10
"""


def brand_switching(wh: Warehouse) -> DataFrame:
    """Which brands are bought after viewing a brand, with each one's share."""
    links = wh.edges.where("relation_type = 'buy_after_viewing' AND asin <> related_asin").select("asin", "related_asin").distinct()
    brands = wh.products.select("asin", "brand").distinct()
    counts = (
        links.join(brands.withColumnRenamed("brand", "viewed_brand"), "asin")
        .join(brands.toDF("related_asin", "bought_brand"), "related_asin")
        .groupBy("viewed_brand", "bought_brand").agg(F.count("*").alias("links"))
    )
    totals = counts.groupBy("viewed_brand").agg(F.sum("links").alias("_all"))
    return counts.join(totals, "viewed_brand").select("viewed_brand", "bought_brand", "links", (F.col("links") / F.col("_all")).alias("share"))


def underperforming_products(wh: Warehouse) -> DataFrame:
    """Products that sell and rate worse than the median of their rank category.

    The median rank comes from positions in one sort over all categories, so
    no task holds a whole category.  Average ratings have two decimals, hence
    few different values, and their exact percentile keeps one counter each.
    """
    members = wh.cat_ranks.where("sales_rank IS NOT NULL").groupBy("product_category", "asin").agg(F.min("sales_rank").alias("sales_rank"))
    members = members.join(wh.pstats.select("asin", "avg_rating", "review_count"), "asin")
    placed = workspace.materialize(with_positions(members, [asc("product_category"), asc("sales_rank"), asc("asin")]))
    centres = placed.groupBy("product_category").agg(
        (F.min("position") + F.max("position")).alias("_ends"), F.percentile("avg_rating", F.lit(0.5)).alias("median_rating"))
    middle = F.col("position").isin(F.floor(F.col("_ends") / 2), F.ceil(F.col("_ends") / 2))
    same = F.col("c.product_category").eqNullSafe(F.col("m.product_category"))
    medians = placed.alias("m").join(centres.alias("c"), same).where(middle).groupBy("c.product_category", "median_rating").agg(
        F.avg("sales_rank").alias("median_rank"))
    found = placed.alias("m").join(medians.alias("c"), same).where("sales_rank > median_rank AND avg_rating < median_rating")
    return found.select("m.product_category", "asin", "sales_rank", "avg_rating", "review_count", "median_rank", "median_rating")


def daily_dashboard(reviews: DataFrame) -> DataFrame:
    """Volume, active and new reviewers and products, and mean rating of each day with reviews.

    Distinct users and products are reduced per day before they are counted.
    The running total goes over one row per day, which the calendar bounds.
    """
    days = reviews.groupBy("review_date").agg(F.count("*").alias("review_count"), F.avg("rating").alias("avg_rating"))
    for who, what in (("user", "reviewer"), ("asin", "product")):
        active = reviews.select(who, "review_date").distinct()
        new = active.groupBy(who).agg(F.min("review_date").alias("review_date")).groupBy("review_date").agg(F.count("*").alias(f"new_{what}s"))
        days = days.join(active.groupBy("review_date").agg(F.count("*").alias(f"{what}_count")), "review_date").join(new, "review_date", "left")
    to_date = F.sum("review_count").over(Window.orderBy("review_date").rowsBetween(Window.unboundedPreceding, 0))
    return days.fillna(0, ["new_reviewers", "new_products"]).select(
        "review_date", "review_count", "reviewer_count", "product_count", "new_reviewers", "new_products", "avg_rating", to_date.alias("reviews_to_date"))


def related_list_backtest(wh: Warehouse) -> DataFrame:
    """How well each relation type foretells what reviewers turn to on their last day.

    Everything a reviewer rated before that day is history; products offered by
    its related lists hit when the reviewer first rates them on the last day.
    """
    pairs = wh.fact.groupBy("user", "asin").agg(F.min("review_date").alias("first"))
    users = wh.fact.groupBy("user").agg(F.min("review_date").alias("start"), F.max("review_date").alias("last")).where("start < last")
    seen = workspace.materialize(pairs.join(users, "user").select("user", "asin", (F.col("first") == F.col("last")).alias("new")))
    tests = seen.where("new").count()
    known = wh.products.select(F.col("asin").alias("related_asin")).distinct()
    edges = wh.edges.join(known, "related_asin", "left_semi").distinct()
    offers = seen.where("NOT new").join(edges, "asin").select("relation_type", "user", F.col("related_asin").alias("asin")).distinct()
    counts = offers.join(seen, ["user", "asin"], "left").where("new IS NULL OR new").groupBy("relation_type").agg(
        F.count("*").alias("offers"), F.count("new").alias("hits"))
    every = wh.edges.select("relation_type").distinct().join(counts, "relation_type", "left").fillna(0, ["offers", "hits"])
    ratio = lambda total: F.when(total > 0, F.col("hits") / total)
    return every.select("relation_type", F.lit(tests).cast("bigint").alias("test_pairs"), "offers", "hits",
                        ratio(F.lit(tests)).alias("recall"), ratio(F.col("offers")).alias("precision"))


def reviewer_recommendations(wh: Warehouse, k: int = 10, liked: int = 4) -> DataFrame:
    """For every reviewer, the ``k`` products that most of their liked products lead to and they have not reviewed.

    The candidates are dealt out to more tasks as they grow in number, so that none has to hold more of them.
    """
    stats = wh.pstats.select(F.col("asin").alias("related_asin"), "avg_rating", "review_count")
    known = stats.join(wh.products.select(F.col("asin").alias("related_asin")), "related_asin", "left_semi")
    links = workspace.materialize(wh.edges.select("asin", "related_asin").distinct().join(known, "related_asin"))
    reviewed = workspace.materialize(wh.fact.groupBy("user", "asin").agg(F.max("rating").alias("best")))
    likes = reviewed.where(F.col("best") >= liked).select("user", "asin")
    met = likes.groupBy("asin").agg(F.count("*").alias("likes")).join(links.groupBy("asin").agg(F.count("*").alias("links")), "asin")
    candidates = met.agg(F.sum(F.col("likes") * F.col("links"))).first()[0] or 0
    tasks = max(wh.fact.sparkSession.sparkContext.defaultParallelism, -(-candidates // CANDIDATES_PER_TASK))
    found = likes.join(links, "asin").select("user", F.col("related_asin").alias("asin"), "avg_rating", "review_count")
    fresh = found.repartition(tasks, "user", "asin").join(
        reviewed.select("user", "asin").repartition(tasks, "user", "asin"), ["user", "asin"], "left_anti")
    scored = fresh.groupBy("user", "asin", "avg_rating", "review_count").agg(F.count("*").alias("liked_links"))
    best = top_per_group(scored, ["user"], [desc("liked_links"), desc("avg_rating"), desc("review_count"), asc("asin")], k)
    return best.select("user", "position", "asin", "liked_links", "avg_rating", "review_count")


def taxonomy_path_summary(wh: Warehouse, records: DataFrame) -> DataFrame:
    """Products, reviews and mean rating under every node of the category tree.

    A node is its whole path from the top, so equal names under different parents stay apart.
    """
    every = F.explode(F.flatten(F.transform(
        F.filter("categories", lambda p: p.isNotNull()), lambda p: F.transform(p, lambda _, i: F.slice(p, F.lit(1), i + 1)))))
    paths = records.join(wh.products, "asin", "left_semi").select("asin", every.alias("path")).distinct()
    rated = wh.fact.groupBy("asin").agg(F.count("*").alias("_n"), F.sum("rating").alias("_total"))
    return paths.join(rated, "asin").groupBy("path").agg(
        F.count("*").alias("product_count"), F.sum("_n").alias("review_count"), (F.sum("_total") / F.sum("_n")).alias("avg_rating")
    ).select("path", F.size("path").alias("depth"), "product_count", "review_count", "avg_rating")
