"""Reports, quality checks and recommendations against brute-force Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from reviewlake import jobs
from tests.model import round_half_up
from tests.test_warehouse import bag, model


@pytest.fixture(scope="module")
def m(odd_dir):
    return model(odd_dir)


def test_orphans_duplicates_unreviewed(spark, odd_dir, m):
    cat_asins = {r["asin"] for r in m.meta}
    want = defaultdict(list)
    for r in m.ratings:
        if r["asin"] not in cat_asins:
            want[r["asin"]].append(r["review_date"])
    got = {r["asin"]: (r["review_count"], r["first_review_date"], r["last_review_date"])
           for r in jobs.orphan_reviews(spark, odd_dir).collect()}
    assert got == {a: (len(d), min(d), max(d)) for a, d in want.items()}

    groups = defaultdict(list)
    for r in m.ratings:
        groups[(r["user"], r["asin"], r["review_date"])].append(r["rating"])
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r["user"], r["asin"], r["review_date"]): (r["copies"], r["distinct_ratings"])
           for r in jobs.duplicate_reviews(spark, odd_dir).collect()}
    assert got == want

    rated = {r["asin"] for r in m.ratings}
    want = Counter(r["asin"] for r in m.meta if r["asin"] not in rated)
    assert dict(jobs.unreviewed_products(spark, odd_dir).collect()) == dict(want)


def test_dangling_edges(spark, odd_dir, m):
    cat_asins = {r["asin"] for r in m.meta}
    want = {e for e in m.edges if e[1] not in cat_asins}
    assert set(map(tuple, jobs.dangling_related_edges(spark, odd_dir).collect())) == want


def test_rejected_catalogue_lines_cover_the_rest(spark, odd_dir):
    from tests.model import load
    from reviewlake.functions.literals import parse_record
    lines = load(odd_dir, "catalog_lines")
    want = {r["line_id"]: parse_record(r["value"])[0] for r in lines}
    want = {k: v for k, v in want.items() if v != "ok"}
    got = {r["line_id"]: r["reason"] for r in jobs.rejected_catalogue_lines(spark, odd_dir).collect()}
    assert got == want
    assert set(want) <= {r["line_id"] for r in lines}


def test_rating_distribution_and_trend(spark, odd_dir, m):
    per = defaultdict(Counter)
    for f in m.fact:
        per[f["asin"]][f["rating"]] += 1
    got = {r["asin"]: tuple(r)[1:] for r in jobs.rating_distribution_per_product(spark, odd_dir).collect()}
    for asin, c in per.items():
        stars = tuple(c.get(k, 0) for k in range(1, 6))
        assert got[asin] == stars + (sum(c.values()) - sum(stars), sum(c.values()))
    assert len(got) == len(per)

    monthly = Counter((f["asin"], f["review_year"], f["review_month"]) for f in m.fact)
    want = {}
    for (a, y, mo), n in monthly.items():
        py, pm = (y, mo - 1) if mo > 1 else (y - 1, 12)
        prev = monthly.get((a, py, pm), 0)
        want[(a, y, mo)] = (n, prev, n - prev)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.product_monthly_trend(spark, odd_dir).collect()}
    assert got == want


def test_rolling_and_top_per_month(spark, odd_dir, m):
    by_asin = defaultdict(list)
    for f in m.fact:
        by_asin[f["asin"]].append((f["review_date"], f["rating"]))
    got = {(r["asin"], r["review_date"]): (r["window_count"], r["window_avg"])
           for r in jobs.rolling_90_day_product_rating(spark, odd_dir).collect()}
    n = 0
    for asin, rows in by_asin.items():
        for day in {d for d, _ in rows}:
            inside = [x for d, x in rows if day - timedelta(days=89) <= d <= day]
            cnt, avg = got[(asin, day)]
            assert cnt == len(inside) and math.isclose(avg, sum(inside) / len(inside))
            n += 1
    assert n == len(got)

    monthly = Counter((f["review_year"], f["review_month"], f["asin"]) for f in m.fact)
    months = defaultdict(list)
    for (y, mo, a), c in monthly.items():
        months[(y, mo)].append((-c, a))
    want = {(y, mo, i + 1, a, -c) for (y, mo), lst in months.items() for i, (c, a) in enumerate(sorted(lst)[:10])}
    assert set(map(tuple, jobs.top_products_per_month(spark, odd_dir).collect())) == want


def test_brand_category_and_cohorts(spark, odd_dir, m):
    per_asin = defaultdict(list)
    for f in m.fact:
        per_asin[f["asin"]].append(f["rating"])
    brands = defaultdict(set)
    for a, b, _, _ in m.products:
        brands[b].add(a)
    want = {}
    for b, asins in brands.items():
        ratings = [x for a in asins for x in per_asin[a]]
        want[b] = (len(asins), len(ratings), round_half_up(sum(ratings), len(ratings)))
    got = {r["brand"]: tuple(r)[1:] for r in jobs.brand_rating_summary(spark, odd_dir).collect()}
    assert got == want

    first_year = {}
    years = defaultdict(set)
    for f in m.fact:
        years[f["user"]].add(f["review_year"])
    for u, ys in years.items():
        first_year[u] = min(ys)
    sizes = Counter(first_year.values())
    active = Counter((first_year[u], y) for u, ys in years.items() for y in ys)
    want = {(c, y): (sizes[c], n) for (c, y), n in active.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.reviewer_cohort_activity(spark, odd_dir).collect()}
    assert got == want


def test_price_summary_and_cooccurrence(spark, odd_dir, m):
    prices = defaultdict(set)
    for a, c in m.cats:
        for pa, _, _, p in m.products:
            if pa == a and p is not None:
                prices[c].add((a, p))
    got = {r["product_category"]: r for r in jobs.category_price_summary(spark, odd_dir).collect()}
    assert set(got) == set(prices)
    for c, tuples in prices.items():
        ps = sorted(p for _, p in tuples)
        mid = len(ps) // 2
        median = ps[mid] if len(ps) % 2 else (ps[mid - 1] + ps[mid]) / 2
        r = got[c]
        assert (r["priced_products"], r["min_price"], r["max_price"]) == (len(ps), ps[0], ps[-1])
        assert math.isclose(r["avg_price"], sum(ps) / len(ps)) and math.isclose(r["median_price"], median)

    members = defaultdict(set)
    for a, c in m.cats:
        members[a].add(c)
    want = Counter((x, y) for cs in members.values() for x in cs for y in cs if x < y)
    got = {(r[0], r[1]): r[2] for r in jobs.category_cooccurrence(spark, odd_dir).collect()}
    assert got == dict(want)


def test_mutual_pairs(spark, odd_dir, m):
    links = {(a, b) for a, b, _ in m.edges if a != b}
    want = {(a, b) for a, b in links if a < b and (b, a) in links}
    assert set(map(tuple, jobs.mutual_related_pairs(spark, odd_dir).collect())) == want


def test_reconciliation_and_gate(spark, odd_dir, m):
    rows = jobs.warehouse_reconciliation(spark, odd_dir).collect()
    assert len(rows) == 5 and all(r["passed"] for r in rows)
    counts = dict(jobs.check_warehouse_not_empty(spark, odd_dir).collect())
    assert counts["product_review_record_fact"] == len(m.fact)
    assert counts["product_dimension"] == len(m.products)


# Recommendations -----------------------------------------------------------


def _candidates(m, kind, anchor):
    prods = m.products
    stats = m.pstats
    best = m.best_rank
    cats_of = defaultdict(set)
    for a, c in m.cats:
        cats_of[a].add(c)
    rows = set()
    anchor_known = any(p[0] == anchor for p in prods)
    if not anchor_known:
        return []
    if kind.endswith("_related"):
        for a, b, t in m.edges:
            if a != anchor:
                continue
            for p in prods:
                if p[0] != b:
                    continue
                if kind == "better_selling_related" and anchor in best and b in best and best[b] < best[anchor]:
                    rows.add((t, best[b]) + p)
                if kind == "better_rated_related" and b in stats and stats[b]["avg_rating"] > stats[anchor]["avg_rating"]:
                    rows.add((t, stats[b]["avg_rating"], stats[b]["review_count"]) + p)
                prices = [q[3] for q in prods if q[0] == anchor and q[3] is not None]
                if kind == "cheaper_related" and p[3] is not None and prices and p[3] < max(prices):
                    rows.add((t,) + p)
        if kind != "cheaper_related":
            # Edges are distinct, so repeats come only from distinct product rows.
            pass
        return sorted(rows, key=_order_key(kind))
    if kind == "better_selling_same_category":
        if anchor not in cats_of:
            return []
        anchor_ranks = defaultdict(list)
        for a, r, c in m.cat_ranks:
            if a == anchor:
                anchor_ranks[c].append(r)
        for a, r, c in m.cat_ranks:
            if c in anchor_ranks and r is not None and r < max(x for x in anchor_ranks[c] if x is not None):
                for p in prods:
                    if p[0] == a:
                        rows.add((c, r) + p)
        return sorted(rows, key=_order_key(kind))
    shared = {p for p in prods if cats_of[p[0]] & cats_of[anchor]}
    if kind == "better_rated_same_category":
        for p in shared:
            if stats[p[0]]["avg_rating"] > stats[anchor]["avg_rating"]:
                rows.add((stats[p[0]]["avg_rating"], stats[p[0]]["review_count"]) + p)
    else:
        prices = [q[3] for q in prods if q[0] == anchor and q[3] is not None]
        for p in shared:
            if p[3] is not None and prices and p[3] < max(prices):
                rows.add(p)
    return sorted(rows, key=_order_key(kind))


def _nf(v):
    return (v is not None, v)


def _order_key(kind):
    # Tuples end with (asin, brand, title, price).
    def key(r):
        asin, brand, title, price = r[-4:]
        tail = (_nf(asin), _nf(brand), _nf(title))
        if kind == "better_selling_related":
            return (r[0], r[1], _nf(price)) + tail
        if kind == "better_selling_same_category":
            return (r[0], r[1], _nf(price)) + tail
        if kind == "better_rated_related":
            return (r[0], -r[1], -r[2], _nf(price)) + tail
        if kind == "better_rated_same_category":
            return (-r[0], -r[1], _nf(price)) + tail
        if kind == "cheaper_related":
            return (r[0], _nf(price)) + tail
        return (_nf(price),) + tail
    return key


def _project(kind, r):
    if kind == "better_rated_related":
        return r[:2] + r[3:]
    return r


def test_review_volume_by_source(spark, odd_dir, m):
    from tests.model import load, rating_reason
    cat_asins = {r["asin"] for r in m.meta}
    want = defaultdict(lambda: [0, 0, 0, 0, set()])
    for row in load(odd_dir, "rating_lines"):
        w = want[row["source"]]
        w[0] += 1
        if rating_reason(row["value"]) is None:
            asin = row["value"].split(",")[1]
            w[1] += 1
            w[3] += asin in cat_asins
            w[4].add(asin)
        else:
            w[2] += 1
    got = {r[0]: tuple(r[1:]) for r in jobs.review_volume_by_source(spark, odd_dir).collect()}
    assert got == {s: (a, b, c, d, len(e)) for s, (a, b, c, d, e) in want.items()}
