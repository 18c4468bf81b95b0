"""Structured Streaming jobs over review events.

Events carry ``event_id, user_id, asin, rating, review_ts, arrival_ts`` and may be
delivered more than once.  Every job starts with the same step on each
micro-batch: ``new_events`` keeps an event's earliest delivery in the batch, drops
events that earlier batches had, and stores the rest as part of the job's clean
event table, in a folder named after the batch.  A retried batch overwrites its
own folder, so a stop at any point neither loses nor repeats an event, and no
event is too late to be seen.

Windows are computed again from the clean table where a batch touches them.
Results are written per batch too; ``latest`` reads the newest result of each
window.  Sessions and running statistics are merged into stored ones per user or
product (``keyed_state``), without reading past events.

Every ``start_*`` function returns a running ``StreamingQuery`` with its own
checkpoint, so a stopped job resumes where it left off.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas, workspace
from reviewlake.functions import columns as C
from reviewlake.operators.ordering import asc, desc, top_per_group
from reviewlake.plans.refresh import first_deliveries
from reviewlake.streaming import keyed_state

LATENESS_LIMIT_SECONDS = 24 * 3600
HOURS = "window_start timestamp, window_end timestamp, review_count long, avg_rating double, batch long"
LATE = "event_id long, asin string, review_ts timestamp, arrival_ts timestamp, delay_seconds double, batch long"
TRENDING = "window_start timestamp, position long, asin string, review_count long, batch long"
STREAMED_FACT = "event_id long, user string, asin string, rating long, review_date timestamp_ntz, review_year int, review_month int, review_day int, batch long"
SESSIONS = (T.StructType().add("user_id", "string").add("session_start", "timestamp").add("session_last", "timestamp")
            .add("event_count", "long").add("products", T.ArrayType(T.StringType())))
PRODUCT_STATS = (T.StructType().add("asin", "string").add("review_count", "long").add("rating_sum", "double").add("min_rating", "double")
                 .add("max_rating", "double").add("first_review_ts", "timestamp").add("last_review_ts", "timestamp"))
CLEAN_EVENTS = T.StructType([*schemas.REVIEW_STREAM.fields, T.StructField("review_day", T.StringType()), T.StructField("batch", T.LongType())])


def read_review_stream(spark: SparkSession, folder: str, file_glob: str = None,
                       max_files_per_trigger: int = None, recursive: bool = False) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching
    ``file_glob``, optionally in sub-folders too) as review events."""
    reader = spark.readStream.schema(schemas.REVIEW_STREAM)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def clean_events(spark: SparkSession, folder: str, before: int, days: list = None) -> DataFrame:
    """Stored events of the batches up to but without ``before``, of the given review days only if any are given."""
    if not workspace.table_exists(spark, folder):
        return spark.createDataFrame([], CLEAN_EVENTS)
    stored = spark.read.schema(CLEAN_EVENTS).parquet(folder).where(F.col("batch") < before)
    return stored if days is None else stored.where(F.col("review_day").isin(days))


def review_days(events: DataFrame) -> list:
    """The review days of a batch; bounded by the calendar."""
    return [row[0] for row in events.select("review_day").distinct().collect()]


def new_events(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Store and return the events of a micro-batch that no earlier batch had.

    Copies of an event share its review day, so only those days are looked up.
    """
    spark = batch.sparkSession
    first = first_deliveries(batch).withColumn("review_day", F.date_format(C.day_from_timestamp(F.col("review_ts")), "yyyy-MM-dd"))
    seen = clean_events(spark, folder, batch_id, review_days(first) if batch_id else [])
    part = f"{folder}/batch={batch_id}"
    first.join(seen.select("event_id"), "event_id", "left_anti").write.mode("overwrite").partitionBy("review_day").parquet(part)
    return spark.read.schema(T.StructType(CLEAN_EVENTS.fields[:-1])).parquet(part)


def start_batches(events: DataFrame, checkpoint: str, available_now: bool, handle):
    """Run ``handle(new, batch_id, folder)`` on the new events of every micro-batch."""
    folder = f"{checkpoint}-events"
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: handle(new_events(batch, batch_id, folder), batch_id, folder))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that a stream has written to ``path``, also if there are none yet."""
    return spark.read.schema(schema).parquet(path) if workspace.table_exists(spark, path) else spark.createDataFrame([], schema)


def latest(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """The rows that the newest batch wrote for each value of ``key``, none if no batch has been written."""
    rows = written(spark, path, schema)
    return rows.withColumn("_newest", F.max("batch").over(Window.partitionBy(key))).where("batch = _newest").drop("batch", "_newest")


def start_fact_ingest(events: DataFrame, catalogue_asins: DataFrame, fact_path: str, rejected_path: str,
                      checkpoint: str, available_now: bool = True):
    """Append clean, de-duplicated reviews to a fact table partitioned by day.

    Rows with a null user, product or rating, or an unknown product, go to
    ``rejected_path`` with a reason.
    """
    known = catalogue_asins.select("asin").distinct().withColumn("_known", F.lit(True))

    def handle(new, batch_id, folder):
        tagged = new.join(known, "asin", "left").withColumn(
            "reason",
            F.when(F.col("user_id").isNull(), "null_user")
            .when(F.col("asin").isNull(), "null_asin")
            .when(F.col("rating").isNull(), "null_rating")
            .when(F.col("_known").isNull(), "unknown_product"),
        )
        day = C.day_from_timestamp(F.col("review_ts"))
        fact = tagged.where(F.col("reason").isNull()).select(
            "event_id", F.col("user_id").alias("user"), "asin",
            C.truncate_to_long(F.col("rating")).alias("rating"), day.alias("review_date"), *C.date_parts(day),
        )
        fact.write.mode("overwrite").partitionBy(*schemas.DATE_PARTITIONS).parquet(f"{fact_path}/batch={batch_id}")
        rejected = tagged.where(F.col("reason").isNotNull()).select(*schemas.REVIEW_STREAM.fieldNames(), "reason")
        rejected.write.mode("overwrite").parquet(f"{rejected_path}/batch={batch_id}")

    return start_batches(events, checkpoint, available_now, handle)


def start_late_audit(events: DataFrame, out_path: str, checkpoint: str, threshold_seconds: int = 3600,
                     available_now: bool = True):
    """Write events whose first delivery came more than ``threshold_seconds``
    after they were written."""
    def handle(new, batch_id, folder):
        delay = (F.unix_micros("arrival_ts") - F.unix_micros("review_ts")) / F.lit(1e6)
        late = new.select("event_id", "asin", "review_ts", "arrival_ts", delay.alias("delay_seconds"))
        late.where(F.col("delay_seconds") > threshold_seconds).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return start_batches(events, checkpoint, available_now, handle)


def _touched_windows(new: DataFrame, batch_id: int, folder: str, *window) -> DataFrame:
    """Events of every window that the new ones fall in, with the window as ``w``.

    An event counts in a window if it arrived at most 24 hours after its end.
    """
    touched = new.select(F.window("review_ts", *window).alias("w")).select(F.col("w.start").alias("_start")).distinct()
    # A window of up to a day reaches into the neighbouring days.
    near = new.select(F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("_d"), "review_day").select(
        F.date_format(F.date_add(F.to_date("review_day"), F.col("_d")), "yyyy-MM-dd").alias("review_day"))
    every = clean_events(new.sparkSession, folder, batch_id + 1, review_days(near)).withColumn("w", F.window("review_ts", *window))
    on_time = F.unix_micros("arrival_ts") <= F.unix_micros(F.col("w.end")) + F.lit(LATENESS_LIMIT_SECONDS * 1_000_000)
    return every.where(on_time).join(touched, F.col("w.start") == F.col("_start"), "left_semi")


def hours_between(spark: SparkSession, folder: str, before: int, start, stop) -> DataFrame:
    """Counts of the hours that close from ``start`` on and before ``stop``, in microseconds; None leaves an end open.

    Reads only the review days on which these hours lie.
    """
    days = None
    if start is not None and stop is not None:
        day = lambda micros: datetime.fromtimestamp(micros // 1_000_000, timezone.utc).date()
        first = day(start - (LATENESS_LIMIT_SECONDS + 3600) * 1_000_000)
        days = [(first + timedelta(days=d)).isoformat() for d in range((day(stop) - first).days + 1)]
    closes = F.unix_micros("w.end") + F.lit(LATENESS_LIMIT_SECONDS * 1_000_000)
    rows = clean_events(spark, folder, before, days).withColumn("w", F.window("review_ts", "1 hour")).where(F.unix_micros("arrival_ts") <= closes)
    if start is not None:
        rows = rows.where(closes >= start)
    if stop is not None:
        rows = rows.where(closes < stop)
    counted = rows.groupBy("w").agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "review_count", "avg_rating")


def arrived_until(spark: SparkSession, clock: str, before: int):
    """The latest arrival, in microseconds, in the batches up to but without ``before``; None if there is none."""
    if not workspace.table_exists(spark, clock):
        return None
    return spark.read.schema("arrived long, batch long").parquet(clock).where(F.col("batch") < before).agg(F.max("arrived")).first()[0]


def start_hourly_counts(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Hourly review counts and mean rating by review time, each hour written once, after it has closed.

    Events come in order of arrival.  An hour closes a day after it ends: as soon as an
    event arrives later than that, no event that still counts can follow.  A batch
    writes the hours that closed since the batch before.  ``close_hours``
    writes the rest when the stream has ended for good.
    """
    def handle(new, batch_id, folder):
        spark, clock = new.sparkSession, f"{checkpoint}-clock"
        before = arrived_until(spark, clock, batch_id)
        new.agg(F.max(F.unix_micros("arrival_ts")).alias("arrived")).write.mode("overwrite").parquet(f"{clock}/batch={batch_id}")
        now = arrived_until(spark, clock, batch_id + 1)
        hours = hours_between(spark, folder, batch_id + 1, before, now) if now else spark.createDataFrame([], HOURS).drop("batch")
        hours.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return start_batches(events, checkpoint, available_now, handle)


def close_hours(spark: SparkSession, out_path: str, checkpoint: str) -> None:
    """Write the hours that are still open at the end of the stream that ``start_hourly_counts`` has read."""
    after_all = (1 << 63) - 1
    now = arrived_until(spark, f"{checkpoint}-clock", after_all)
    if now is not None:
        hours_between(spark, f"{checkpoint}-events", after_all, now, None).write.mode("overwrite").parquet(f"{out_path}/batch={after_all}")


def start_trending(events: DataFrame, out_path: str, checkpoint: str, top: int = 5, available_now: bool = True):
    """Top products per sliding 24-hour window (hourly slide); a window is final a day after it ends."""
    def handle(new, batch_id, folder):
        rows = _touched_windows(new, batch_id, folder, "24 hours", "1 hour").where(F.col("asin").isNotNull())
        counted = rows.groupBy(F.col("w.start").alias("window_start"), "asin").agg(F.count(F.lit(1)).alias("review_count"))
        ranked = top_per_group(counted, ["window_start"], [desc("review_count"), asc("asin")], top)
        ranked.select("window_start", "position", "asin", "review_count").write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return start_batches(events, checkpoint, available_now, handle)


def merge_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join the sessions of each user that lie at most ``gap_seconds`` apart or overlap."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_last")
    reached = F.max(F.unix_micros("session_last")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("session_start") - reached > gap_seconds * 1_000_000, F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_last").alias("session_last"),
        F.sum("event_count").alias("event_count"), F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
    ).drop("_session")


def start_user_sessions(events: DataFrame, out_path: str, checkpoint: str, gap_seconds: int = 1800, available_now: bool = True):
    """Reviewer sessions: events more than ``gap_seconds`` apart start a new
    session (exactly the gap continues it).  A late event may extend a session or
    join two, so the new sessions of a batch are merged with the stored ones of its users."""
    def handle(new, batch_id, folder):
        # Session windows end gap after the last event, exclusive; one extra
        # microsecond makes an event exactly ``gap_seconds`` later continue it.
        session = F.session_window("review_ts", f"{gap_seconds} seconds 1 microsecond")
        sessions = new.where(F.col("user_id").isNotNull()).groupBy("user_id", session.alias("s")).agg(
            F.min("review_ts").alias("session_start"), F.max("review_ts").alias("session_last"),
            F.count(F.lit(1)).alias("event_count"), F.collect_set("asin").alias("products")).drop("s")
        keyed_state.update(sessions, lambda parts: merge_sessions(parts, gap_seconds), out_path, "user_id", batch_id)

    return start_batches(events, checkpoint, available_now, handle)


def user_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """The sessions that ``start_user_sessions`` has found so far."""
    return keyed_state.current(spark, out_path, SESSIONS, "user_id").select(
        "user_id", "session_start", "session_last", "event_count", F.size("products").cast("bigint").alias("distinct_products"))


def merge_stats(parts: DataFrame) -> DataFrame:
    """Add up the statistics of each product."""
    return parts.groupBy("asin").agg(
        F.sum("review_count").alias("review_count"), F.sum("rating_sum").alias("rating_sum"),
        F.min("min_rating").alias("min_rating"), F.max("max_rating").alias("max_rating"),
        F.min("first_review_ts").alias("first_review_ts"), F.max("last_review_ts").alias("last_review_ts"))


def start_running_product_stats(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep per-product statistics up to date as events arrive: those of a
    batch are merged with the stored ones of its products."""
    def handle(new, batch_id, folder):
        single = new.where(F.col("asin").isNotNull() & F.col("rating").isNotNull()).select(
            "asin", F.lit(1).cast("bigint").alias("review_count"), F.col("rating").alias("rating_sum"),
            F.col("rating").alias("min_rating"), F.col("rating").alias("max_rating"),
            F.col("review_ts").alias("first_review_ts"), F.col("review_ts").alias("last_review_ts"))
        keyed_state.update(merge_stats(single), merge_stats, table_path, "asin", batch_id)

    return start_batches(events, checkpoint, available_now, handle)


def running_product_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The statistics that ``start_running_product_stats`` has stored so far."""
    return keyed_state.current(spark, table_path, PRODUCT_STATS, "asin").select(
        "asin", "review_count", (F.col("rating_sum") / F.col("review_count")).alias("avg_rating"),
        "min_rating", "max_rating", "first_review_ts", "last_review_ts")


# DuckDB statements of the stream results over the whole ``review_stream``
# table, each event taken at its earliest delivery; used as cross-checks.
FIRST_DELIVERIES_SQL = """
WITH first_delivery AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS _n FROM review_stream
    ) WHERE _n = 1
)
"""

LATE_REVIEWS_SQL = FIRST_DELIVERIES_SQL + """
SELECT event_id, asin, review_ts, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(review_ts)) / 1e6 AS delay_seconds
FROM first_delivery
WHERE epoch_us(arrival_ts) - epoch_us(review_ts) > 3600000000
"""

RUNNING_PRODUCT_STATS_SQL = FIRST_DELIVERIES_SQL + """
SELECT asin, count(*) AS review_count, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
FROM first_delivery WHERE asin IS NOT NULL AND rating IS NOT NULL GROUP BY asin
"""

HOURLY_REVIEW_COUNTS_SQL = FIRST_DELIVERIES_SQL + """
, bucketed AS (
    SELECT *, to_timestamp(floor(epoch_us(review_ts) / 3600000000) * 3600) AS window_start FROM first_delivery
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS review_count,
       avg(rating) AS avg_rating
FROM bucketed
WHERE arrival_ts <= window_start + INTERVAL 25 HOUR
GROUP BY window_start
"""
