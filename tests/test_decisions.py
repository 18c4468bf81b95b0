"""Decision reports against DuckDB over the warehouse tables, and catalogue changes against plain Python."""

from datetime import datetime
from types import SimpleNamespace

import duckdb
import pytest

from reviewlake import jobs
from reviewlake.operators import decisions
from tests.test_sql_crosscheck import same


def over_warehouse(wh, sql, **frames):
    con = duckdb.connect()
    frames = frames or {n: getattr(wh, n) for n in ("fact", "edges", "products", "pstats", "cat_ranks")}
    for name, frame in frames.items():
        con.register(name, frame.toArrow())
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", [
    (jobs.brand_switching, decisions.BRAND_SWITCHING_SQL),
    (jobs.underperforming_products, decisions.UNDERPERFORMING_SQL),
    (jobs.related_list_backtest, decisions.BACKTEST_SQL),
    (jobs.reviewer_recommendations, decisions.RECOMMENDATIONS_SQL),
])
def test_report_matches_sql(spark, data_dir, job, sql):
    assert same(job(spark, data_dir).collect(), over_warehouse(jobs.warehouse(spark, data_dir), sql))


def test_dashboard_matches_sql(spark, odd_dir):
    fact = jobs.warehouse(spark, odd_dir).fact
    assert same(decisions.daily_dashboard(fact).collect(), over_warehouse(None, decisions.DASHBOARD_SQL, fact=fact))
    rows = jobs.daily_dashboard_metrics(spark, odd_dir).collect()
    assert max(r.reviews_to_date for r in rows) == sum(r.review_count for r in rows) >= fact.count()


def test_taxonomy_paths(spark, odd_dir):
    wh = jobs.warehouse(spark, odd_dir)
    ratings, products, want = {}, {r.asin for r in wh.products.collect()}, {}
    for r in wh.fact.collect():
        ratings.setdefault(r.asin, []).append(r.rating)
    for r in jobs.staged_catalogue(spark, odd_dir).collect():
        for path in (r.categories or []) if r.asin in products else []:
            for n in range(1, len(path or []) + 1):
                want.setdefault(tuple(path[:n]), set()).add(r.asin)
    found = {tuple(r.path): (r.depth, r.product_count, r.review_count) for r in jobs.taxonomy_path_summary(spark, odd_dir).collect()}
    assert found == {p: (len(p), len(a), sum(len(ratings[x]) for x in a)) for p, a in want.items()}


def test_whole_refresh_agrees_with_merged_catalogue(spark, odd_dir):
    rows = jobs.refresh_whole_warehouse(spark, odd_dir).collect()
    present = {r.asin: (r.title, r.price, r.brand) for r in jobs.upsert_catalogue_changes(spark, odd_dir).collect()}
    assert rows and len({r.asin for r in rows}) == len(rows)
    assert all(present[r.asin] == (r.title, r.price, r.brand) for r in rows)
    stale = {r.asin for r in jobs.stale_catalogue_products(spark, odd_dir).collect()}
    assert not stale & set(present)


def test_more_candidates_are_dealt_to_more_tasks(spark, monkeypatch):
    others = [f"p{i:02}" for i in range(20)]
    wh = SimpleNamespace(
        fact=spark.createDataFrame([("u", "a", 5), ("u", "p00", 2), ("v", "a", 4), (None, "a", 3)], "user string, asin string, rating long"),
        edges=spark.createDataFrame([("a", other) for other in others], "asin string, related_asin string"),
        products=spark.createDataFrame([(other,) for other in others], "asin string"),
        pstats=spark.createDataFrame([(other, 3.0, 1) for other in others], "asin string, avg_rating double, review_count long"))
    monkeypatch.setattr(decisions, "CANDIDATES_PER_TASK", 1)
    found = decisions.reviewer_recommendations(wh, k=2)
    assert ", 40), REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert sorted((r.user, r.position, r.asin) for r in found.collect()) == [("u", 1, "p01"), ("u", 2, "p02"), ("v", 1, "p00"), ("v", 2, "p01")]
