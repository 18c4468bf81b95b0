"""Rating alerts of a stream in several batches against plain Python, on made-up events."""

import datetime
import random
from collections import defaultdict
from fractions import Fraction

from reviewlake import jobs, schemas, workspace
from reviewlake.streaming import rating_alerts, reviews
from tests.model import Model, load

START = datetime.datetime(2014, 8, 1)


def expected_alerts(events, averages):
    """``events`` are (event_id, user, asin, rating, review_ts, arrival_ts) in order of arrival, each once."""
    products = defaultdict(list)
    for event in events:
        if event[3] is not None:
            products[event[2]].append(event)
    expected = []
    for asin, average in averages.items():
        was_low, seen = False, products[asin]
        for n in range(10, len(seen) + 1):
            mean = sum(Fraction(str(e[3])) for e in seen[n - 10:n]) / 10
            low = mean <= Fraction(str(average)) - 1
            if low and not was_low:
                expected.append((seen[n - 1][0], asin, seen[n - 1][5], float(mean), average))
            was_low = low
    return expected


def test_alerts_of_all_batches(spark):
    draw, averages = random.Random(5), {"hot": 4.0, "rare": 4.33, "edge": 3.5}
    events = []
    for i in range(600):
        asin = draw.choice(["hot"] * 6 + ["rare", "edge", "unknown", None])
        mood = 2.6 if (i // 60) % 2 else 4.2
        rating = None if draw.random() < 0.02 else float(min(5, max(1, round(draw.gauss(mood, 1)))))
        at = START + datetime.timedelta(minutes=draw.choice([7 * i, 7 * (i // 2 * 2)]))
        events.append((i, f"u{i}", asin, rating, START, at))
    events.sort(key=lambda e: (e[5], e[0]))
    expected = expected_alerts(events, averages)
    assert len(expected) > 5
    root = workspace.fresh_folder(spark, "alerts-test")
    known = spark.createDataFrame(list(averages.items()), "asin string, avg_rating double")
    for part, end in enumerate([5, 200, 201, 600]):
        begin = [0, 5, 200, 201][part]
        again = events[max(0, begin - 3):begin]  # delivered twice
        later = [(*e[:5], events[begin][5]) for e in again]
        spark.createDataFrame(later + events[begin:end], schemas.REVIEW_STREAM).coalesce(1).write.parquet(f"{root}/input/part-{part}")
        stream = reviews.read_review_stream(spark, f"{root}/input", recursive=True)
        rating_alerts.start_rating_alerts(stream, known, f"{root}/out", f"{root}/latest", f"{root}/chk").awaitTermination()
    found = reviews.written(spark, f"{root}/out", rating_alerts.ALERTS).drop("batch").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_alerts_of_the_review_stream(spark, data_root_small):
    first = {}
    for e in sorted(load(data_root_small, "review_stream"), key=lambda e: e["arrival_ts"]):
        at = e["arrival_ts"].replace(tzinfo=None)
        first.setdefault(e["event_id"], (e["event_id"], e["user_id"], e["asin"], e["rating"], None, at))
    events = sorted(first.values(), key=lambda e: (e[5], e[0]))
    averages = {asin: row["avg_rating"] for asin, row in Model(data_root_small).pstats.items()}
    found = jobs.streaming_rating_drop_alerts(spark, data_root_small).collect()
    assert sorted(map(tuple, found)) == sorted(expected_alerts(events, averages))
