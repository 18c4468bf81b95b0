"""State per key that streams keep, and reviews matched with product versions, against plain Python."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas, workspace
from reviewlake.streaming import keyed_state, reviews

START = datetime.datetime(2014, 8, 1)


def test_folders_cover_every_batch_once():
    held = {}
    for n in range(1, 200):
        taken = keyed_state.folders(n - 1, after=n & (n - 1))
        held[n - 1] = {n - 1}.union(*(held[i] for i in taken))
        parts = [held[i] for i in keyed_state.folders(n)]
        assert sorted(b for part in parts for b in part) == list(range(n))
        assert len(parts) <= n.bit_length()


def test_state_equals_a_sum_over_all_batches(spark):
    path, totals, draw = workspace.fresh_folder(spark, "state-test"), {}, random.Random(1)
    add = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    schema = "k string, n long"
    for batch_id in range(7):
        rows = [(f"k{draw.randrange(12)}", draw.randrange(9)) for _ in range(draw.choice([0, 3, 8]))]
        for _ in range(2 if batch_id in (3, 4) else 1):  # a batch that is done again counts once
            keyed_state.update(add(spark.createDataFrame(rows, schema)), add, path, "k", batch_id, buckets=4)
        for k, n in rows:
            totals[k] = totals.get(k, 0) + n
        found = keyed_state.current(spark, path, add(spark.createDataFrame([], schema)).schema, "k")
        assert {r.k: r.n for r in found.collect()} == totals


def test_late_events_extend_and_join_sessions(spark):
    """Random made-up events of three users in random order of arrival."""
    draw = random.Random(2)
    minutes = [(u, draw.randrange(0, 1500, 10)) for u in "uvw" for _ in range(40)]
    rows = [(i, u, draw.choice(["p", "q", None]), 4.0, START + datetime.timedelta(minutes=m), START + datetime.timedelta(days=2))
            for i, (u, m) in enumerate(minutes)]
    draw.shuffle(rows)
    root = workspace.fresh_folder(spark, "sessions-test")
    for part in range(4):
        spark.createDataFrame(rows[part * 30:part * 30 + 30], schemas.REVIEW_STREAM).coalesce(1).write.parquet(f"{root}/input/part-{part}")
        stream = reviews.read_review_stream(spark, f"{root}/input", recursive=True)
        reviews.start_user_sessions(stream, f"{root}/out", f"{root}/chk").awaitTermination()
    expected = []
    for user in "uvw":
        session = []
        for event in sorted((r for r in rows if r[1] == user), key=lambda r: r[4]) + [None]:
            if session and (event is None or event[4] - session[-1][4] > datetime.timedelta(minutes=30)):
                expected.append((user, session[0][4], session[-1][4], len(session), len({e[2] for e in session} - {None})))
                session = []
            session.append(event)
    assert sorted(map(tuple, reviews.user_sessions(spark, f"{root}/out").collect())) == sorted(expected)
