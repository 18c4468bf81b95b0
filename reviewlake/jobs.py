"""Named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the raw tables as Parquet
(``rating_lines``, ``catalog_lines``, ``review_stream``,
``catalog_changes``).  Jobs that answer questions about the warehouse first
make sure it is built for exactly those input files (built once, under the
shared folder, then reused) and read its tables from Parquet, as a
reporting user would.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import analytics, catalogue_reports, changes, decisions, graph, listings, mining, quality, rating_model, recommend, reports, shared_reviewers, sketches, unnest
from reviewlake.operators.warehouse import Warehouse, check_not_empty
from reviewlake import workspace
from reviewlake.plans import build, catalogue_changes, indexes, refresh
from reviewlake.sources import catalogue, ratings, raw, storage
from reviewlake.streaming import rating_alerts
from reviewlake.streaming import reviews as reviews_stream

DEFAULT_ANCHOR = "B00RVEZKEO"
DEFAULT_YEAR = 2014
DEFAULT_MONTH = 4
INDEX_K = 20


_opened = {}


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the warehouse built from ``data_dir``; builds it if needed.

    Replaced input files lead to a new warehouse, also within a session.
    """
    key = workspace.input_key(
        spark, raw.table_path(data_dir, "rating_lines"), raw.table_path(data_dir, "catalog_lines")
    )
    root = workspace.job_folder(spark, "warehouse", key)
    if not workspace.table_exists(spark, storage.table_location(root, build.SUMMARY)):
        build.build_review_warehouse(raw.rating_lines(spark, data_dir), raw.catalog_lines(spark, data_dir), root)
    return root


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse built from ``data_dir``; table handles are reused within a session."""
    root = warehouse_root(spark, data_dir)
    memo = (id(spark), root)
    if memo not in _opened:
        _opened[memo] = Warehouse.read(spark, root)
    return _opened[memo]


def staged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.read_table(spark, warehouse_root(spark, data_dir), build.RATINGS_STAGING)


def staged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.read_table(spark, warehouse_root(spark, data_dir), build.METADATA_STAGING)


# Ingest -------------------------------------------------------------------


def parse_rating_lines(spark, data_dir):
    """Accepted rating lines with a typed review and its UTC review day."""
    return ratings.parse_rating_lines(raw.rating_lines(spark, data_dir))


def _quarantine(spark, name, rejected):
    """Write rejected lines to a table of their own and read it back."""
    path = workspace.fresh_folder(spark, name)
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def rejected_rating_lines(spark, data_dir):
    """Quarantine table of rating lines that do not parse, with the first failing rule."""
    return _quarantine(spark, "rejected_rating_lines", ratings.rejected_rating_lines(raw.rating_lines(spark, data_dir)))


def parse_catalogue_lines(spark, data_dir):
    """Complete, branded catalogue records decoded from Python literals."""
    return catalogue.parse_catalogue_lines(raw.catalog_lines(spark, data_dir))


def rejected_catalogue_lines(spark, data_dir):
    """Quarantine table of catalogue lines that are not accepted, with the first failing rule."""
    return _quarantine(spark, "rejected_catalogue_lines", catalogue.rejected_catalogue_lines(raw.catalog_lines(spark, data_dir)))


def build_review_warehouse(spark, data_dir):
    """Build the whole warehouse into a fresh folder; one row per table."""
    root = workspace.fresh_folder(spark, "build_review_warehouse")
    return build.build_review_warehouse(raw.rating_lines(spark, data_dir), raw.catalog_lines(spark, data_dir), root)


# Warehouse tables -----------------------------------------------------------


def review_fact(spark, data_dir):
    return warehouse(spark, data_dir).fact


def product_review_stats(spark, data_dir):
    return warehouse(spark, data_dir).pstats


def product_dimension(spark, data_dir):
    return warehouse(spark, data_dir).products


def related_product_edges(spark, data_dir):
    return warehouse(spark, data_dir).edges


def category_sales_ranks(spark, data_dir):
    return warehouse(spark, data_dir).cat_ranks


def best_sales_rank(spark, data_dir):
    return warehouse(spark, data_dir).best_rank


def product_categories(spark, data_dir):
    return warehouse(spark, data_dir).cats


def user_review_stats(spark, data_dir):
    return warehouse(spark, data_dir).ustats


# Analytics ------------------------------------------------------------------


def best_rated_products(spark, data_dir):
    return analytics.best_rated_products(warehouse(spark, data_dir))


def worst_rated_products(spark, data_dir):
    return analytics.worst_rated_products(warehouse(spark, data_dir))


def most_reviewed_products(spark, data_dir):
    return analytics.most_reviewed_products(warehouse(spark, data_dir))


def best_rated_per_category(spark, data_dir):
    return analytics.best_rated_per_category(warehouse(spark, data_dir))


def best_selling_products(spark, data_dir):
    return analytics.best_selling_products(warehouse(spark, data_dir))


def worst_selling_products(spark, data_dir):
    return analytics.worst_selling_products(warehouse(spark, data_dir))


def best_selling_per_category(spark, data_dir):
    return analytics.best_selling_per_category(warehouse(spark, data_dir))


def most_active_users(spark, data_dir):
    return analytics.most_active_users(warehouse(spark, data_dir))


def best_rated_in_interval(spark, data_dir):
    return analytics.best_rated_in_interval(warehouse(spark, data_dir), DEFAULT_YEAR, DEFAULT_MONTH)


def best_rated_since_month(spark, data_dir):
    return analytics.best_rated_in_interval(
        warehouse(spark, data_dir), DEFAULT_YEAR, DEFAULT_MONTH, contiguous=True
    )


# Recommendations --------------------------------------------------------------


def better_selling_related(spark, data_dir):
    return recommend.better_selling_related(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def better_selling_same_category(spark, data_dir):
    return recommend.better_selling_same_category(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def better_rated_related(spark, data_dir):
    return recommend.better_rated_related(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def better_rated_same_category(spark, data_dir):
    return recommend.better_rated_same_category(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def cheaper_related(spark, data_dir):
    return recommend.cheaper_related(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def cheaper_same_category(spark, data_dir):
    return recommend.cheaper_same_category(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def product_page_recommendations(spark, data_dir):
    return recommend.product_page(warehouse(spark, data_dir), DEFAULT_ANCHOR)


def _write_index(spark, data_dir, kind):
    """Build the serving index of ``kind``, write it range-partitioned and
    sorted by anchor (so lookups by anchor prune files), and read it back."""
    index = recommend.recommendation_index(warehouse(spark, data_dir), kind, INDEX_K)
    path = workspace.fresh_folder(spark, f"recommendation_index_{kind}")
    index.repartitionByRange("anchor_asin").sortWithinPartitions("anchor_asin", "position").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def recommendation_index_better_selling_related(spark, data_dir):
    return _write_index(spark, data_dir, "better_selling_related")


def recommendation_index_better_selling_same_category(spark, data_dir):
    return _write_index(spark, data_dir, "better_selling_same_category")


def recommendation_index_better_rated_related(spark, data_dir):
    return _write_index(spark, data_dir, "better_rated_related")


def recommendation_index_better_rated_same_category(spark, data_dir):
    return _write_index(spark, data_dir, "better_rated_same_category")


def recommendation_index_cheaper_related(spark, data_dir):
    return _write_index(spark, data_dir, "cheaper_related")


def recommendation_index_cheaper_same_category(spark, data_dir):
    return _write_index(spark, data_dir, "cheaper_same_category")


# Staging and quality gates ------------------------------------------------------


def stage_ratings(spark, data_dir):
    """Write the ratings staging table (and rejected lines aside); return it."""
    root = workspace.fresh_folder(spark, "stage_ratings")
    return build.stage_ratings(raw.rating_lines(spark, data_dir), root)


def stage_catalogue(spark, data_dir):
    """Write the catalogue staging table (and rejected lines aside); return it."""
    root = workspace.fresh_folder(spark, "stage_catalogue")
    return build.stage_catalogue(raw.catalog_lines(spark, data_dir), root)


def check_warehouse_not_empty(spark, data_dir):
    """Row counts of the eight warehouse tables; raises naming an empty one."""
    return check_not_empty(warehouse(spark, data_dir).tables())


def warehouse_reconciliation(spark, data_dir):
    return quality.warehouse_reconciliation(warehouse(spark, data_dir))


def explode_related_products(spark, data_dir):
    """One row per listed related product of every accepted record."""
    return unnest.explode_related(parse_catalogue_lines(spark, data_dir))


def explode_sales_ranks(spark, data_dir):
    """One row per sales-rank entry of every accepted record."""
    return unnest.explode_sales_ranks(parse_catalogue_lines(spark, data_dir))


def explode_categories(spark, data_dir):
    """One row per taxonomy node of every accepted record."""
    return unnest.explode_categories(parse_catalogue_lines(spark, data_dir))


def orphan_reviews(spark, data_dir):
    return quality.orphan_reviews(parse_rating_lines(spark, data_dir), parse_catalogue_lines(spark, data_dir))


def duplicate_reviews(spark, data_dir):
    return quality.duplicate_reviews(parse_rating_lines(spark, data_dir))


def dangling_related_edges(spark, data_dir):
    return quality.dangling_related_edges(warehouse(spark, data_dir).edges, staged_catalogue(spark, data_dir))


def unreviewed_products(spark, data_dir):
    return quality.unreviewed_products(parse_catalogue_lines(spark, data_dir), parse_rating_lines(spark, data_dir))


# Reports ------------------------------------------------------------------------


def rating_distribution_per_product(spark, data_dir):
    return reports.rating_distribution_per_product(warehouse(spark, data_dir))


def monthly_reviews_per_category(spark, data_dir):
    return reports.monthly_reviews_per_category(warehouse(spark, data_dir))


def brand_rating_summary(spark, data_dir):
    return reports.brand_rating_summary(warehouse(spark, data_dir))


def category_price_summary(spark, data_dir):
    return reports.category_price_summary(warehouse(spark, data_dir))


def product_monthly_trend(spark, data_dir):
    return reports.product_monthly_trend(warehouse(spark, data_dir))


def rolling_90_day_product_rating(spark, data_dir):
    return reports.rolling_product_rating(warehouse(spark, data_dir), days=90)


def top_products_per_month(spark, data_dir):
    return reports.top_products_per_month(warehouse(spark, data_dir), k=10)


def reviewer_cohort_activity(spark, data_dir):
    return reports.reviewer_cohort_activity(warehouse(spark, data_dir))


def reviewer_rating_bias(spark, data_dir):
    return reports.reviewer_rating_bias(warehouse(spark, data_dir))


def rank_vs_rating_by_category(spark, data_dir):
    return reports.rank_vs_rating_by_category(warehouse(spark, data_dir))


def category_cooccurrence(spark, data_dir):
    return reports.category_cooccurrence(warehouse(spark, data_dir))


def mutual_related_pairs(spark, data_dir):
    return reports.mutual_related_pairs(warehouse(spark, data_dir))


def brand_switching(spark, data_dir):
    return decisions.brand_switching(warehouse(spark, data_dir))


def underperforming_products(spark, data_dir):
    return decisions.underperforming_products(warehouse(spark, data_dir))


def related_list_backtest(spark, data_dir):
    return decisions.related_list_backtest(warehouse(spark, data_dir))


def taxonomy_path_summary(spark, data_dir):
    return decisions.taxonomy_path_summary(warehouse(spark, data_dir), staged_catalogue(spark, data_dir))


def reviewer_recommendations(spark, data_dir):
    """Write ten recommendations for every reviewer, sorted by reviewer for lookups, and read them back."""
    path = workspace.fresh_folder(spark, "reviewer_recommendations")
    found = decisions.reviewer_recommendations(warehouse(spark, data_dir))
    found.repartitionByRange("user").sortWithinPartitions("user", "position").write.parquet(path)
    return spark.read.parquet(path)


def daily_dashboard_metrics(spark, data_dir):
    """Daily metrics over warehouse reviews and newly streamed ones."""
    fact = warehouse(spark, data_dir).fact
    streamed = refresh.stream_fact_rows(raw.review_stream(spark, data_dir), staged_catalogue(spark, data_dir))
    columns = ["user", "asin", "rating", "review_date"]
    return decisions.daily_dashboard(workspace.materialize(fact.select(columns).union(streamed.select(columns))))


# Sketches and samples -----------------------------------------------------------


def approx_distinct_reviewers_per_category(spark, data_dir):
    return sketches.approx_distinct_reviewers_per_category(warehouse(spark, data_dir))


def approx_heavy_hitter_products(spark, data_dir):
    return sketches.approx_heavy_hitter_products(warehouse(spark, data_dir), share=0.001)


def approx_rating_quantiles_per_category(spark, data_dir):
    return sketches.rating_quartiles_per_category(warehouse(spark, data_dir))


def stratified_review_sample(spark, data_dir):
    return sketches.stratified_review_sample(warehouse(spark, data_dir), per_rating=1000)


def approx_similar_products_minhash(spark, data_dir):
    return sketches.similar_products_minhash(warehouse(spark, data_dir), threshold=0.3)


# Graphs, mining, models -----------------------------------------------------------


def related_product_pagerank(spark, data_dir):
    return graph.pagerank(warehouse(spark, data_dir).edges)


def related_product_components(spark, data_dir):
    return graph.connected_components(warehouse(spark, data_dir).edges)


def related_hops_from_anchor(spark, data_dir):
    return graph.hops_from(warehouse(spark, data_dir).edges, DEFAULT_ANCHOR)


def reviewer_product_hits(spark, data_dir):
    return graph.hits(warehouse(spark, data_dir).fact)


def frequent_related_itemsets(spark, data_dir):
    return mining.frequent_itemsets(warehouse(spark, data_dir), share=0.001)


def related_association_rules(spark, data_dir):
    return mining.association_rules(warehouse(spark, data_dir), share=0.001, min_confidence=0.2)


def als_rating_model_evaluation(spark, data_dir):
    return rating_model.evaluate(warehouse(spark, data_dir).fact)


# Catalogue changes ------------------------------------------------------------


def upsert_catalogue_changes(spark, data_dir):
    """Merge catalogue changes into a fresh product table; visible products."""
    root = workspace.fresh_folder(spark, "upsert_catalogue_changes")
    return catalogue_changes.upsert_catalogue_changes(
        raw.catalog_lines(spark, data_dir), raw.catalog_changes(spark, data_dir), root
    )


def product_history_versions(spark, data_dir):
    """Every version of every product from the snapshot through all changes."""
    root = workspace.fresh_folder(spark, "product_history_versions")
    return catalogue_changes.write_product_history(
        raw.catalog_lines(spark, data_dir), raw.catalog_changes(spark, data_dir), root
    )


def refresh_warehouse_daily(spark, data_dir):
    """Build a warehouse in a fresh folder, then refresh it from the review stream."""
    root = workspace.fresh_folder(spark, "refresh_warehouse_daily")
    build.build_review_warehouse(raw.rating_lines(spark, data_dir), raw.catalog_lines(spark, data_dir), root)
    return refresh.refresh_warehouse(
        spark, root, raw.review_stream(spark, data_dir), storage.read_table(spark, root, build.METADATA_STAGING)
    )


def refresh_whole_warehouse(spark, data_dir):
    """All eight tables with streamed reviews and catalogue changes carried through."""
    return refresh.refresh_whole_warehouse(
        raw.rating_lines(spark, data_dir), raw.catalog_lines(spark, data_dir), raw.review_stream(spark, data_dir),
        raw.catalog_changes(spark, data_dir), workspace.fresh_folder(spark, "refresh_whole_warehouse"))


def refresh_recommendation_indexes(spark, data_dir):
    """Carry streamed reviews and catalogue changes through to the six stored indexes; which products to publish again."""
    root = workspace.fresh_folder(spark, "refresh_recommendation_indexes")
    before = warehouse(spark, data_dir)
    indexes.store_indexes(before, f"{root}/indexes", INDEX_K)
    refresh.refresh_whole_warehouse(
        raw.rating_lines(spark, data_dir), raw.catalog_lines(spark, data_dir), raw.review_stream(spark, data_dir),
        raw.catalog_changes(spark, data_dir), f"{root}/warehouse")
    return indexes.refresh_indexes(before, Warehouse.read(spark, f"{root}/warehouse"), f"{root}/indexes", 1, INDEX_K)


def stale_catalogue_products(spark, data_dir):
    """Reviewed products that the latest catalogue change deletes."""
    wh = warehouse(spark, data_dir)
    gone = changes.deleted_products(changes.classify_changes(raw.catalog_changes(spark, data_dir)))
    return gone.join(wh.products, "asin", "left_semi").join(wh.pstats.select("asin", "review_count"), "asin")


def streamed_reviews_with_product_version(spark, data_dir):
    """Streamed reviews with title, price and brand as they were when the review was written."""
    history = changes.product_history(parse_catalogue_lines(spark, data_dir), changes.classify_changes(raw.catalog_changes(spark, data_dir)))
    return changes.with_version_in_force(refresh.first_deliveries(raw.review_stream(spark, data_dir)), history)


def price_change_effect(spark, data_dir):
    """Reviews and ratings in the two weeks before and after each price change."""
    history = changes.product_history(parse_catalogue_lines(spark, data_dir), changes.classify_changes(raw.catalog_changes(spark, data_dir)))
    return catalogue_reports.price_change_effect(
        workspace.materialize(history), workspace.materialize(refresh.first_deliveries(raw.review_stream(spark, data_dir))))


def sales_rank_movers(spark, data_dir):
    """The products of each sales-rank category that rose and fell most since the snapshot."""
    return catalogue_reports.sales_rank_movers(
        workspace.materialize(parse_catalogue_lines(spark, data_dir)), changes.classify_changes(raw.catalog_changes(spark, data_dir)))


def five_core_reviews(spark, data_dir):
    """Reviews among reviewers and products that all have at least five of each other."""
    return graph.core_reviews(warehouse(spark, data_dir).fact)


def warehouse_rule_violations(spark, data_dir):
    """Values in the built warehouse that break its data dictionary."""
    return quality.rule_violations(warehouse(spark, data_dir))


def duplicate_product_listings(spark, data_dir):
    """Products listed under several ids, to bring their reviews together."""
    wh = warehouse(spark, data_dir)
    return listings.duplicate_listings(wh.products, wh.pstats)


def co_reviewed_product_pairs(spark, data_dir):
    """Pairs of products with at least three reviewers in common."""
    return shared_reviewers.co_reviewed_pairs(warehouse(spark, data_dir).fact)


def similar_products_by_reviewers(spark, data_dir):
    """For every reviewed product, the ten whose reviewers overlap most with its own."""
    return shared_reviewers.most_similar_products(warehouse(spark, data_dir).fact)


# Streaming ------------------------------------------------------------------------


def _review_events(spark, data_dir):
    """The raw review stream table of ``data_dir`` read as a stream.

    The table is one file or a folder of files.  Spark streams a single file only by a
    pattern, so the path is written as one that matches nothing else.
    """
    return reviews_stream.read_review_stream(spark, raw.table_path(data_dir, "{review_stream}"))


def stream_reviews_into_fact(spark, data_dir):
    """Stream reviews into a fresh day-partitioned fact table; return its rows."""
    root = workspace.fresh_folder(spark, "stream_reviews_into_fact")
    asins = workspace.materialize(parse_catalogue_lines(spark, data_dir).select("asin").distinct())
    reviews_stream.start_fact_ingest(
        _review_events(spark, data_dir), asins, f"{root}/fact", f"{root}/rejected", f"{root}/checkpoint"
    ).awaitTermination()
    fact = reviews_stream.written(spark, f"{root}/fact", reviews_stream.STREAMED_FACT)
    return fact.select("event_id", "user", "asin", "rating", "review_date", "review_year", "review_month", "review_day")


def streaming_late_review_audit(spark, data_dir):
    """Stream events that first arrived more than an hour after they were written."""
    root = workspace.fresh_folder(spark, "streaming_late_review_audit")
    reviews_stream.start_late_audit(_review_events(spark, data_dir), f"{root}/late", f"{root}/checkpoint").awaitTermination()
    return reviews_stream.written(spark, f"{root}/late", reviews_stream.LATE).drop("batch")


def streaming_running_product_stats(spark, data_dir):
    """Per-product statistics maintained from the review stream."""
    root = workspace.fresh_folder(spark, "streaming_running_product_stats")
    reviews_stream.start_running_product_stats(
        _review_events(spark, data_dir), f"{root}/stats", f"{root}/checkpoint"
    ).awaitTermination()
    return reviews_stream.running_product_stats(spark, f"{root}/stats")


def streaming_review_counts_hourly(spark, data_dir):
    """Reviews per hour of review time, counted from the review stream."""
    root = workspace.fresh_folder(spark, "streaming_review_counts_hourly")
    reviews_stream.start_hourly_counts(_review_events(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    reviews_stream.close_hours(spark, f"{root}/out", f"{root}/checkpoint")
    return reviews_stream.written(spark, f"{root}/out", reviews_stream.HOURS).drop("batch")


def streaming_trending_products(spark, data_dir):
    """The most reviewed products of every sliding day of the review stream."""
    root = workspace.fresh_folder(spark, "streaming_trending_products")
    reviews_stream.start_trending(_review_events(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return reviews_stream.latest(spark, f"{root}/out", reviews_stream.TRENDING, "window_start")


def streaming_user_sessions(spark, data_dir):
    """Each reviewer's sessions in the review stream."""
    root = workspace.fresh_folder(spark, "streaming_user_sessions")
    reviews_stream.start_user_sessions(_review_events(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return reviews_stream.user_sessions(spark, f"{root}/out")


def streaming_rating_drop_alerts(spark, data_dir):
    """Alerts on products whose last ten streamed ratings lie a star below their average."""
    root = workspace.fresh_folder(spark, "streaming_rating_drop_alerts")
    averages = warehouse(spark, data_dir).pstats.select("asin", "avg_rating")
    rating_alerts.start_rating_alerts(
        _review_events(spark, data_dir), averages, f"{root}/alerts", f"{root}/latest", f"{root}/checkpoint").awaitTermination()
    return reviews_stream.written(spark, f"{root}/alerts", rating_alerts.ALERTS).drop("batch")


def review_volume_by_source(spark, data_dir):
    """Ingest quality per ratings source file."""
    return quality.review_volume_by_source(
        ratings.classify_rating_lines(raw.rating_lines(spark, data_dir)), parse_catalogue_lines(spark, data_dir)
    )
