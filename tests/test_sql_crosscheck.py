"""Spark jobs against their DuckDB statements over the same tables."""

import math
from datetime import timezone

import duckdb
import pytest

from reviewlake import jobs
from reviewlake.operators import quality
from reviewlake.sources import ratings
from reviewlake.streaming import reviews


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("rating_lines", "catalog_lines", "review_stream", "catalog_changes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def same(rows_a, rows_b):
    a = sorted((tuple(normal(v) for v in r) for r in rows_a), key=repr)
    b = sorted((tuple(normal(v) for v in r) for r in rows_b), key=repr)
    return a == b


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.parse_rating_lines, ratings.PARSED_RATING_LINES_SQL),
        (jobs.rejected_rating_lines, ratings.REJECTED_RATING_LINES_SQL),
        (jobs.duplicate_reviews, quality.DUPLICATE_REVIEWS_SQL),
        (jobs.streaming_late_review_audit, reviews.LATE_REVIEWS_SQL),
        (jobs.streaming_running_product_stats, reviews.RUNNING_PRODUCT_STATS_SQL),
    ],
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert same(job(spark, data_dir).collect(), duck(data_dir, sql))
