"""Sketches, graph jobs, mining, catalogue changes, refresh and streams
against brute-force Python over the small odd-row tables."""

import math
from collections import Counter, defaultdict, deque
from itertools import combinations

import numpy as np
from datetime import timezone
import pytest

from reviewlake import jobs
from tests.model import load, parse_catalogue
from tests.test_warehouse import model


@pytest.fixture(scope="module")
def m(odd_dir):
    return model(odd_dir)


def _members(m):
    out = defaultdict(set)
    for a, c in m.cats:
        out[c].add(a)
    return out


def test_approx_distinct_reviewers_within_five_percent(spark, odd_dir, m):
    users = defaultdict(set)
    for f in m.fact:
        users[f["asin"]].add(f["user"])
    exact = {c: len(set().union(*[users[a] for a in asins if a in users])) for c, asins in _members(m).items()}
    exact = {c: n for c, n in exact.items() if n}
    got = dict(jobs.approx_distinct_reviewers_per_category(spark, odd_dir).collect())
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, c


def test_heavy_hitters_bounds(spark, odd_dir, m):
    counts = Counter(f["asin"] for f in m.fact)
    n = len(m.fact)
    got = dict(jobs.approx_heavy_hitter_products(spark, odd_dir).collect())
    for a, c in counts.items():
        if c >= 0.001 * n:
            assert a in got
        if c < 0.0005 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.0005 * n


def test_rating_quartiles_positions(spark, odd_dir, m):
    ratings = defaultdict(list)
    members = defaultdict(set)
    for a, c in m.cats:
        members[a].add(c)
    for f in m.fact:
        for c in members.get(f["asin"], ()):
            ratings[c].append(f["rating"])
    got = {r[0]: r[1:] for r in jobs.approx_rating_quantiles_per_category(spark, odd_dir).collect()}
    assert set(got) == set(ratings)
    for c, values in ratings.items():
        values.sort()
        n = len(values)
        for q, value in zip((25, 50, 75), got[c]):
            target = math.ceil(q / 100 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_stratified_sample_counts(spark, odd_dir, m):
    sample = jobs.stratified_review_sample(spark, odd_dir).collect()
    per = Counter(f["rating"] for f in m.fact)
    got = Counter(r["rating"] for r in sample)
    assert got == {r: min(1000, n) for r, n in per.items()}
    whole = Counter(tuple(f.values()) for f in m.fact)
    assert all(whole[k] >= v for k, v in Counter(tuple(r) for r in sample).items())


def test_minhash_pairs(spark, odd_dir, m):
    users = defaultdict(set)
    for f in m.fact:
        users[f["asin"]].add(f["user"])
    got = {(r[0], r[1]): r[2] for r in jobs.approx_similar_products_minhash(spark, odd_dir).collect()}
    for (a, b), est in got.items():
        j = len(users[a] & users[b]) / len(users[a] | users[b])
        assert a < b and j >= 0.3 and abs(est - j) <= 0.1
    asins = sorted(a for a in users if len(users[a]) >= 5)
    for a, b in combinations(asins, 2):
        if len(users[a] & users[b]) / len(users[a] | users[b]) >= 0.7:
            assert (a, b) in got


def _graph(m):
    links = {(a, b) for a, b, _ in m.edges if a is not None and b is not None and a != b}
    nodes = {x for a, b, _ in m.edges for x in (a, b) if x is not None}
    return nodes, links


def test_pagerank_matches_power_iteration(spark, odd_dir, m):
    nodes, links = _graph(m)
    index = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(index)
    out = defaultdict(list)
    for a, b in links:
        out[index[a]].append(index[b])
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(pr[i] for i in range(n) if not out[i])
        new += 0.85 * dangling / n
        for i, targets in out.items():
            for t in targets:
                new[t] += 0.85 * pr[i] / len(targets)
        if np.max(np.abs(new - pr)) < 1e-15:
            pr = new
            break
        pr = new
    got = dict(jobs.related_product_pagerank(spark, odd_dir).collect())
    assert set(got) == set(index)
    for v, i in index.items():
        assert abs(got[v] - pr[i]) <= 1e-3 * pr[i]


def test_components_and_hops(spark, odd_dir, m):
    nodes, links = _graph(m)
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for v in nodes:
        groups[find(v)].add(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.related_product_components(spark, odd_dir).collect()}
    assert got == want

    anchor = jobs.DEFAULT_ANCHOR
    dist = {anchor: 0}
    queue = deque([anchor])
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    while queue:
        v = queue.popleft()
        for w in out[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    assert dict(jobs.related_hops_from_anchor(spark, odd_dir).collect()) == dist


def test_hits_matches_power_iteration(spark, odd_dir, m):
    pairs = {(f["user"], f["asin"]) for f in m.fact}
    users = sorted({u for u, _ in pairs})
    items = sorted({a for _, a in pairs})
    ui = {u: i for i, u in enumerate(users)}
    ii = {a: i for i, a in enumerate(items)}
    mat = np.zeros((len(users), len(items)))
    for u, a in pairs:
        mat[ui[u], ii[a]] = 1.0
    hub = np.ones(len(users)) / math.sqrt(len(users))
    for _ in range(5000):
        auth = mat.T @ hub
        auth /= np.linalg.norm(auth)
        new = mat @ auth
        new /= np.linalg.norm(new)
        if np.max(np.abs(new - hub)) < 1e-14:
            hub = new
            break
        hub = new
    got = {(r[0], r[1]): r[2] for r in jobs.reviewer_product_hits(spark, odd_dir).collect()}
    for u, i in ui.items():
        assert math.isclose(got[("user", u)], hub[i], rel_tol=1e-3, abs_tol=1e-9)
    for a, i in ii.items():
        assert math.isclose(got[("product", a)], auth[i], rel_tol=1e-3, abs_tol=1e-9)


def test_itemsets_and_rules(spark, odd_dir, m):
    known = {p[0] for p in m.products}
    baskets = defaultdict(set)
    for a, b, t in m.edges:
        if t == "also_bought" and a in known and b is not None:
            baskets[a].add(b)
    baskets = list(baskets.values())
    n = len(baskets)
    min_count = max(2, math.ceil(0.001 * n))

    def support(items):
        return sum(1 for b in baskets if items <= b)

    got = {tuple(r[0]): (r[1], r[2]) for r in jobs.frequent_related_itemsets(spark, odd_dir).collect()}
    for items, (size, sup) in got.items():
        assert list(items) == sorted(items) and size == len(items) and sup == support(set(items)) >= min_count
    singles = Counter(x for b in baskets for x in b)
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    assert {(k,) for k, c in singles.items() if c >= min_count} | {k for k, c in pairs.items() if c >= min_count} == {
        k for k in got if len(k) <= 2
    }
    for r in jobs.related_association_rules(spark, odd_dir).collect():
        ante = set(r["antecedent"])
        union = support(ante | {r["consequent"]})
        assert r["consequent"] not in ante and r["support"] == union >= min_count
        assert math.isclose(r["confidence"], union / support(ante)) and r["confidence"] >= 0.2
        assert math.isclose(r["lift"], r["confidence"] / (singles[r["consequent"]] / n))


def _usable_changes(data_dir):
    from reviewlake.functions.literals import parse_record
    out = []
    for c in load(data_dir, "catalog_changes"):
        if c["op"] == "delete":
            out.append((c, None))
        elif c["op"] == "upsert" and c["value"] is not None:
            status, fields = parse_record(c["value"])
            if status == "ok" and fields["asin"] == c["asin"]:
                out.append((c, fields))
    return out


def _naive(values):
    """Zoned timestamps as naive UTC, so Spark and pyarrow values compare."""
    out = []
    for x in values:
        if getattr(x, "tzinfo", None) is not None:
            x = x.astimezone(timezone.utc).replace(tzinfo=None)
        out.append(x)
    return tuple(out)


def test_upsert_and_history(spark, odd_dir):
    meta = parse_catalogue(load(odd_dir, "catalog_lines"))
    start = {}
    for r in sorted(meta, key=lambda r: r["line_id"]):
        start[r["asin"]] = r
    usable = _usable_changes(odd_dir)
    latest = {}
    for c, fields in usable:
        key = (c["changed_at"], c["change_id"])
        if c["asin"] not in latest or key > latest[c["asin"]][0]:
            latest[c["asin"]] = (key, c, fields)
    want = {a: (r["title"], r["price"], r["brand"], None) for a, r in start.items()}
    for a, (_, c, fields) in latest.items():
        if fields is None:
            want.pop(a, None)
        else:
            want[a] = (fields["title"], fields["price"], fields["brand"], c["changed_at"])
    got = {r[0]: tuple(r[1:]) for r in jobs.upsert_catalogue_changes(spark, odd_dir).collect()}
    assert {k: _naive(v) for k, v in got.items()} == {k: _naive(v) for k, v in want.items()}

    from datetime import datetime, timezone
    events = defaultdict(list)
    snap = datetime(2014, 7, 23, tzinfo=timezone.utc)
    for a, r in start.items():
        events[a].append((snap, -1, True, r, None))
    for c, fields in usable:
        events[c["asin"]].append((c["changed_at"], c["change_id"], fields is not None, fields, c["change_id"]))
    want = {}
    for a, evs in events.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        version = 0
        for i, (at, _, starts, rec, cid) in enumerate(evs):
            if starts:
                version += 1
                nxt = evs[i + 1][0] if i + 1 < len(evs) else None
                want[(a, version)] = (at, nxt, rec["title"], rec["price"], rec["brand"], cid)
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.product_history_versions(spark, odd_dir).collect()}
    assert {k: _naive(v) for k, v in got.items()} == {k: _naive(v) for k, v in want.items()}


def _first_deliveries(data_dir):
    first = {}
    for e in load(data_dir, "review_stream"):
        if e["event_id"] not in first or e["arrival_ts"] < first[e["event_id"]]["arrival_ts"]:
            first[e["event_id"]] = e
    return first


def test_refresh_adds_stream_reviews(spark, odd_dir, m):
    from datetime import datetime
    from tests.model import stats
    known = {r["asin"] for r in m.meta}
    extra = []
    for e in _first_deliveries(odd_dir).values():
        if e["user_id"] is not None and e["asin"] in known and e["rating"] is not None:
            day = datetime(e["review_ts"].year, e["review_ts"].month, e["review_ts"].day)
            extra.append(dict(user=e["user_id"], asin=e["asin"], rating=math.trunc(e["rating"]), review_date=day))
    want = stats(m.fact + extra, "asin")
    got = {r["asin"]: {k: v for k, v in r.asDict().items() if k != "asin"}
           for r in jobs.refresh_warehouse_daily(spark, odd_dir).collect()}
    assert got == want


def test_stream_fact_ingest_audit_and_running_stats(spark, odd_dir, m):
    known = {r["asin"] for r in m.meta}
    first = _first_deliveries(odd_dir)
    want = {i for i, e in first.items() if e["user_id"] is not None and e["asin"] in known and e["rating"] is not None}
    got = jobs.stream_reviews_into_fact(spark, odd_dir).collect()
    assert sorted(r["event_id"] for r in got) == sorted(want)

    late = {r["event_id"] for r in jobs.streaming_late_review_audit(spark, odd_dir).collect()}
    copies = defaultdict(list)
    for e in load(odd_dir, "review_stream"):
        copies[e["event_id"]].append(e)
    surely_late = {i for i, cs in copies.items() if all((c["arrival_ts"] - c["review_ts"]).total_seconds() > 3600 for c in cs)}
    maybe_late = {i for i, cs in copies.items() if any((c["arrival_ts"] - c["review_ts"]).total_seconds() > 3600 for c in cs)}
    assert surely_late <= late <= maybe_late

    per = defaultdict(list)
    for e in first.values():
        if e["asin"] is not None and e["rating"] is not None:
            per[e["asin"]].append(e)
    got = {r["asin"]: r for r in jobs.streaming_running_product_stats(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for a, evs in per.items():
        ratings = [e["rating"] for e in evs]
        r = got[a]
        assert r["review_count"] == len(evs) and math.isclose(r["avg_rating"], sum(ratings) / len(ratings))
        assert (r["min_rating"], r["max_rating"]) == (min(ratings), max(ratings))
