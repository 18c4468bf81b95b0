"""Groups of duplicate listings against all pairs of small made-up catalogues."""

import itertools
import random
import re

import pytest

from reviewlake import jobs
from tests.model import Model

PRODUCTS = "asin string, brand string, title string, price double"


def expected_groups(rows, reviews):
    words = lambda title: {w.lower() for w in re.findall(r"[^\W_]+", title or "")}
    found = [(asin, brand.strip().lower(), words(title)) for asin, brand, title, _ in rows if brand is not None and words(title)]
    group = {asin: {asin} for asin, *_ in found}
    for (a, brand, x), (b, other, y) in itertools.combinations(found, 2):
        if brand == other and 5 * len(x & y) >= 4 * len(x | y) and group[a] is not group[b]:
            group[a] |= group[b]
            for asin in group[b]:
                group[asin] = group[a]
    return sorted((min(g), asin, len(g), reviews[asin]) for asin, g in group.items() if len(g) > 1)


def test_listings_of_the_warehouse(spark, data_root_small):
    model = Model(data_root_small)
    reviews = {asin: row["review_count"] for asin, row in model.pstats.items()}
    found = jobs.duplicate_product_listings(spark, data_root_small).collect()
    assert sorted(map(tuple, found)) == expected_groups(model.products, reviews)
