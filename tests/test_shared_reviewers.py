"""Shared reviewers against all pairs of small made-up review sets."""

import itertools
import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reviewlake.operators import shared_reviewers


def made_reviews(rng, products=120, users=60):
    """Some reviewers have almost everything, some products have prolific reviewers only, and many overlaps tie."""
    rows = []
    for p in range(products):
        prolific = [f"star{u}" for u in range(5) if rng.random() < 0.6]
        others = [] if p % 3 == 0 else [f"u{rng.randrange(users)}" for _ in range(rng.randrange(6))]
        rows += [(u, f"P{p:03}") for u in prolific + others + others[:1]]
    return rows + [(None, "P000"), ("u1", None)]


@pytest.mark.parametrize("prolific", [0, 3, 5, 12])
def test_shared_reviewers_equal_brute_force(spark, prolific):
    rows = made_reviews(random.Random(prolific))
    reviews = spark.createDataFrame(rows, "user string, asin string")
    sets = defaultdict(set)
    for user, asin in rows:
        if user and asin:
            sets[asin].add(user)
    common = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.permutations(sorted(sets), 2) if sets[a] & sets[b]}
    found = shared_reviewers.co_reviewed_pairs(reviews, prolific=prolific).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, n) for (a, b), n in common.items() if a < b and n >= 3)
    expected = []
    for a in sets:
        ranked = sorted((-n / len(sets[a] | sets[b]), b, n) for (x, b), n in common.items() if x == a)[:10]
        expected += [(a, i, b, -j, n) for i, (j, b, n) in enumerate(ranked, 1)]
    found = shared_reviewers.most_similar_products(reviews, prolific=prolific).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_products_in_many_blocks(spark, monkeypatch):
    reviews = spark.createDataFrame(made_reviews(random.Random(1)), "user string, asin string")
    jobs = shared_reviewers.co_reviewed_pairs, shared_reviewers.most_similar_products
    whole = [sorted(map(tuple, job(reviews).collect())) for job in jobs]
    monkeypatch.setattr(shared_reviewers, "BLOCK_REVIEWS", 150)
    assert [sorted(map(tuple, job(reviews).collect())) for job in jobs] == whole


def test_no_reviews(spark):
    reviews = spark.createDataFrame([], "user string, asin string")
    assert shared_reviewers.co_reviewed_pairs(reviews).count() == 0
    assert shared_reviewers.most_similar_products(reviews).count() == 0


def written_bytes(spark):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    return sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())


@pytest.mark.parametrize("job", ["co_reviewed_pairs", "most_similar_products"])
def test_pairs_are_not_stored(spark, job):
    """Thirty made-up reviewers of the same 500 products form 124,750 pairs; what is written grows with the reviews only."""
    reviews = spark.range(15_000).selectExpr("concat('u', id % 30) as user", "concat('P', id div 30) as asin")
    before = written_bytes(spark)
    found = getattr(shared_reviewers, job)(reviews).count()
    assert found == {"co_reviewed_pairs": 124_750, "most_similar_products": 5_000}[job]
    assert written_bytes(spark) - before < 1_000_000
