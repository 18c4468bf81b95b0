"""Stream jobs resume from their checkpoints without losing or repeating events."""

from pyspark.sql import functions as F

from reviewlake import schemas, workspace
from reviewlake.sources import catalogue, raw
from reviewlake.streaming import reviews


def test_fact_ingest_resumes_after_stop(spark, data_root_small):
    data_dir = data_root_small
    events = raw.review_stream(spark, data_dir)
    cut = events.select(F.percentile_approx(F.unix_micros("arrival_ts"), 0.5, 100000)).first()[0]
    first_half = F.unix_micros("arrival_ts") <= F.lit(cut)
    root = workspace.fresh_folder(spark, "resume-test")
    # The table is fed in two halves in arrival order, the second after a restart.
    events.where(first_half).coalesce(1).write.parquet(f"{root}/input/part-0")
    asins = catalogue.parse_catalogue_lines(raw.catalog_lines(spark, data_dir)).select("asin").distinct()

    def run():
        stream = reviews.read_review_stream(spark, f"{root}/input", recursive=True)
        reviews.start_fact_ingest(stream, asins, f"{root}/fact", f"{root}/rejected", f"{root}/chk").awaitTermination()

    run()
    first = spark.read.parquet(f"{root}/fact").count()
    events.where(~first_half).coalesce(1).write.parquet(f"{root}/input/part-1")
    run()
    run()
    resumed = spark.read.parquet(f"{root}/fact")

    whole_root = workspace.fresh_folder(spark, "resume-whole")
    events.coalesce(1).write.parquet(f"{whole_root}/input/part-0")
    stream = reviews.read_review_stream(spark, f"{whole_root}/input", recursive=True)
    reviews.start_fact_ingest(stream, asins, f"{whole_root}/fact", f"{whole_root}/rejected", f"{whole_root}/chk").awaitTermination()
    whole = spark.read.parquet(f"{whole_root}/fact")

    cols = ["event_id", "user", "asin", "rating", "review_date"]
    assert 0 < first < resumed.count()
    assert sorted(resumed.select(*cols).collect()) == sorted(whole.select(*cols).collect())
    assert resumed.groupBy("event_id").count().where("count > 1").count() == 0


def test_redelivered_and_late_events_count_once(spark):
    """Three batches, made up: an event comes again two batches later, another one is months late."""
    import datetime

    at = lambda day, hour: datetime.datetime(2014, 8, day, hour)
    batches = [
        [(1, "u", "p", 4.0, at(20, 1), at(20, 1)), (2, "v", "p", 2.0, at(20, 1), at(20, 3))],
        [(3, "u", "q", 5.0, at(1, 1), at(29, 1))],
        [(1, "u", "p", 4.0, at(20, 1), at(20, 7)), (2, "v", "p", 2.0, at(20, 1), at(20, 2)), (4, None, "p", 3.0, at(20, 1), at(20, 2))],
    ]
    root = workspace.fresh_folder(spark, "redelivery-test")
    asins = spark.createDataFrame([("p",), ("q",)], "asin string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, schemas.REVIEW_STREAM).coalesce(1).write.parquet(f"{root}/input/part-{i}")
            read = lambda: reviews.read_review_stream(spark, f"{root}/input", recursive=True)
            reviews.start_fact_ingest(read(), asins, f"{root}/fact", f"{root}/rejected", f"{root}/a").awaitTermination()
            reviews.start_running_product_stats(read(), f"{root}/stats", f"{root}/b").awaitTermination()
            reviews.start_user_sessions(read(), f"{root}/sessions", f"{root}/c").awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert sorted(r.event_id for r in spark.read.parquet(f"{root}/fact").collect()) == [1, 2, 3]
    assert [(r.event_id, r.reason) for r in spark.read.parquet(f"{root}/rejected").collect()] == [(4, "null_user")]
    stats = reviews.running_product_stats(spark, f"{root}/stats").collect()
    assert {r.asin: (r.review_count, r.avg_rating) for r in stats} == {"p": (3, 3.0), "q": (1, 5.0)}
    sessions = reviews.user_sessions(spark, f"{root}/sessions").collect()
    assert sorted((r.user_id, r.event_count) for r in sessions) == [("u", 1), ("u", 1), ("v", 1)]


def test_each_hour_is_written_once_after_it_closed(spark, data_root_small):
    events = raw.review_stream(spark, data_root_small)
    micros = F.unix_micros("arrival_ts")
    cuts = [0, *events.select(F.percentile_approx(micros, [0.2, 0.5, 0.8], 100000)).first()[0], 1 << 62]
    root = workspace.fresh_folder(spark, "hours-test")
    read = lambda: reviews.read_review_stream(spark, f"{root}/input", recursive=True)
    for i, (after, upto) in enumerate(zip(cuts, cuts[1:])):
        part = events.where((micros > after) & (micros <= upto))
        part.coalesce(1).write.parquet(f"{root}/input/part-{i}")
        reviews.start_hourly_counts(read(), f"{root}/out", f"{root}/chk").awaitTermination()
        hours = spark.read.schema(reviews.HOURS).parquet(f"{root}/out")
        latest = part.agg(F.max("arrival_ts")).first()[0]
        assert hours.where(F.col("window_end") + F.expr("interval 24 hours") >= F.lit(latest)).isEmpty()
    assert hours.select("batch").distinct().count() > 1
    reviews.close_hours(spark, f"{root}/out", f"{root}/chk")
    found = sorted(tuple(r) for r in spark.read.schema(reviews.HOURS).parquet(f"{root}/out").drop("batch").collect())
    first = events.groupBy("event_id").agg(F.min_by(F.struct("review_ts", "arrival_ts", "rating"), "arrival_ts").alias("e")).select("e.*")
    expected = first.withColumn("w", F.window("review_ts", "1 hour")).where(
        F.col("arrival_ts") <= F.col("w.end") + F.expr("interval 24 hours")).groupBy("w").agg(F.count("*"), F.avg("rating")).select("w.start", "w.end", "count(1)", "avg(rating)")
    assert [r[:3] for r in found] == [tuple(r)[:3] for r in sorted(expected.collect())]


def test_stream_table_in_a_folder(spark, data_root_small, tmp_path):
    """A table of several files gives the same results as one file."""
    from reviewlake import jobs

    raw.review_stream(spark, data_root_small).repartition(3).write.parquet(str(tmp_path / "review_stream.parquet"))
    for job in (jobs.streaming_late_review_audit, jobs.streaming_trending_products):
        one, several = [sorted(map(str, job(spark, folder).collect())) for folder in (data_root_small, str(tmp_path))]
        assert one and one == several


def test_stream_without_events(spark, tmp_path):
    from reviewlake import jobs

    spark.createDataFrame([], schemas.REVIEW_STREAM).write.parquet(str(tmp_path / "review_stream.parquet"))
    assert jobs.streaming_late_review_audit(spark, str(tmp_path)).count() == 0
    assert jobs.streaming_trending_products(spark, str(tmp_path)).count() == 0


def test_stream_without_accepted_events(spark, tmp_path):
    from reviewlake import jobs

    events = spark.createDataFrame([], schemas.REVIEW_STREAM)
    events.write.parquet(str(tmp_path / "review_stream.parquet"))
    spark.createDataFrame([], "line_id long, value string").write.parquet(str(tmp_path / "catalog_lines.parquet"))
    assert jobs.stream_reviews_into_fact(spark, str(tmp_path)).count() == 0
