"""The rating model against the mean rating on the same rows."""

import math
from collections import defaultdict

from reviewlake import jobs
from reviewlake.operators import rating_model


def test_model_is_no_worse_than_the_mean(spark, sf001):
    fact = jobs.review_fact(spark, sf001)
    users = defaultdict(list)
    for r in fact.collect():
        users[r.user].append((r.review_date, r.asin, r.rating, r.user))
    test = [max(rows) for rows in users.values() if len(rows) > 1]
    train = [r for rows in users.values() for r in (sorted(rows)[:-1] if len(rows) > 1 else rows)]
    mean = sum(r[2] for r in train) / len(train)
    known = {r[1] for r in train}
    scored = [r[2] for r in test if r[1] in known]
    found = dict(rating_model.evaluate(fact).collect())
    assert found["test_rows"] == len(scored)
    assert math.isclose(found["rmse_baseline"], math.sqrt(sum((x - mean) ** 2 for x in scored) / len(scored)))
    assert found["rmse_model"] <= found["rmse_baseline"] * 1.001


def test_no_rows_no_error(spark, sf001):
    empty = jobs.review_fact(spark, sf001).limit(0)
    assert dict(rating_model.evaluate(empty).collect()) == {"rmse_baseline": None, "rmse_model": None, "test_rows": 0.0}
