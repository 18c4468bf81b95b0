"""The warehouse tables and rankings against the plain-Python model."""

from collections import Counter

import pytest

from reviewlake import jobs
from tests.model import Model

_models = {}


def model(data_dir):
    if data_dir not in _models:
        _models[data_dir] = Model(data_dir)
    return _models[data_dir]


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_parse_rating_lines(spark, data_dir):
    got = jobs.parse_rating_lines(spark, data_dir).collect()
    want = [(r["line_id"], r["user"], r["asin"], r["rating"], r["review_date"]) for r in model(data_dir).ratings]
    assert bag(got) == bag(want)


def test_rejected_and_accepted_ratings_partition_lines(spark, data_dir):
    accepted = jobs.parse_rating_lines(spark, data_dir).select("line_id")
    rejected = jobs.rejected_rating_lines(spark, data_dir)
    total = spark.read.parquet(f"{data_dir}/rating_lines.parquet").count()
    assert accepted.count() + rejected.count() == total
    assert accepted.join(rejected, "line_id").count() == 0


def test_parse_catalogue_lines(spark, data_dir):
    got = jobs.parse_catalogue_lines(spark, data_dir).select("line_id", "asin", "title", "price", "brand").collect()
    want = [(m["line_id"], m["asin"], m["title"], m["price"], m["brand"]) for m in model(data_dir).meta]
    assert bag(got) == bag(want)


def test_fact_and_stats(spark, data_dir):
    m = model(data_dir)
    fact = jobs.review_fact(spark, data_dir).collect()
    assert bag(fact) == bag(tuple(r.values()) for r in m.fact)
    pstats = {r["asin"]: r.asDict() for r in jobs.product_review_stats(spark, data_dir).collect()}
    assert pstats.keys() == m.pstats.keys()
    for asin, want in m.pstats.items():
        got = {k: v for k, v in pstats[asin].items() if k != "asin"}
        assert got == want, asin
    ustats = {r["user"]: r.asDict() for r in jobs.user_review_stats(spark, data_dir).collect()}
    assert ustats.keys() == m.ustats.keys()
    for user, want in m.ustats.items():
        assert {k: v for k, v in ustats[user].items() if k != "user"} == want


def test_dimensions(spark, data_dir):
    m = model(data_dir)
    assert bag(jobs.product_dimension(spark, data_dir).collect()) == bag(m.products)
    assert bag(jobs.related_product_edges(spark, data_dir).collect()) == bag(m.edges)
    assert bag(jobs.category_sales_ranks(spark, data_dir).collect()) == bag(m.cat_ranks)
    assert dict(jobs.best_sales_rank(spark, data_dir).collect()) == m.best_rank
    assert bag(jobs.product_categories(spark, data_dir).collect()) == bag(m.cats)


def _sort_key(row, spec):
    key = []
    for name, descending in spec:
        v = row[name]
        if descending:
            key.append((v is None, None if v is None else _neg(v)))
        else:
            key.append((v is not None, v))
    return key


def _neg(v):
    return -v if isinstance(v, (int, float)) else v


@pytest.mark.parametrize(
    "name,spec",
    [
        ("best_rated_products", [("avg_rating", 1), ("review_count", 1), ("price", 0), ("asin", 0), ("brand", 0),
                                 ("title", 0)]),
        ("worst_rated_products", [("avg_rating", 0), ("review_count", 1), ("price", 0), ("asin", 0),
                                  ("brand", 0), ("title", 0)]),
        ("most_reviewed_products", [("review_count", 1), ("avg_rating", 1), ("price", 0), ("asin", 0),
                                    ("brand", 0), ("title", 0)]),
    ],
)
def test_product_rankings(spark, data_dir, name, spec):
    m = model(data_dir)
    rows = [dict(asin=a, brand=b, title=t, price=p, **m.pstats[a]) for a, b, t, p in m.products]
    rows.sort(key=lambda r: _sort_key(r, spec))
    got = getattr(jobs, name)(spark, data_dir).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["asin"], r["brand"], r["title"], r["price"]) for r in got] == [
        (r["asin"], r["brand"], r["title"], r["price"]) for r in rows
    ]


def test_most_active_users(spark, data_dir):
    m = model(data_dir)
    users = sorted(m.ustats.items(), key=lambda kv: (-kv[1]["review_count"], -kv[1]["last_review_date"].timestamp(),
                                                      -kv[1]["first_review_date"].timestamp(), kv[0]))
    got = jobs.most_active_users(spark, data_dir).orderBy("position").collect()
    assert [r["user"] for r in got] == [u for u, _ in users]


def test_best_rated_in_interval_both_modes(spark, data_dir):
    m = model(data_dir)
    for contiguous, fn in [(False, jobs.best_rated_in_interval), (True, jobs.best_rated_since_month)]:
        kept = [f for f in m.fact if (f["review_year"] * 12 + f["review_month"] >= 2014 * 12 + 4 if contiguous
                                      else f["review_year"] >= 2014 and f["review_month"] >= 4)]
        from tests.model import stats
        s = stats(kept, "asin")
        rows = [dict(asin=a, brand=b, title=t, price=p, review_count=s[a]["review_count"],
                     avg_rating=s[a]["avg_rating"]) for a, b, t, p in m.products if a in s]
        rows.sort(key=lambda r: _sort_key(r, [("avg_rating", 1), ("review_count", 1), ("price", 0), ("asin", 0),
                                              ("brand", 0), ("title", 0)]))
        got = fn(spark, data_dir).orderBy("position").collect()
        assert [(r["asin"], r["review_count"], r["avg_rating"], r["brand"], r["title"], r["price"]) for r in got] == [
            (r["asin"], r["review_count"], r["avg_rating"], r["brand"], r["title"], r["price"]) for r in rows
        ]
