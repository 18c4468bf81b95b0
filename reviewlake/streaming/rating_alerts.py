"""Alerts on products whose latest streamed ratings fall below their average in the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.ordering import desc, top_per_group
from reviewlake.streaming import keyed_state, reviews

ALERTS = "event_id long, asin string, arrival_ts timestamp, recent_avg double, avg_rating double, batch long"
#: Exact for ratings of up to six decimals, so that a gap of just the limit counts.
EXACT = "decimal(18,6)"
SLICE_MICROS = 3_600_000_000


def rating_drops(events: DataFrame, fall: int = 1, last: int = 10, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Events at which the mean of a product's ``last`` ratings comes to lie ``fall`` or more below its average.

    ``events`` has event_id, asin, arrival_ts, rating, avg_rating and ``fresh``; only fresh
    events alert.  A lasting drop alerts once.  A product's events are cut into slices
    of time, each with the ``last`` events before it, so a product that has
    much of the stream is spread over many tasks.
    """
    columns = ["event_id", "arrival_ts", "rating", "avg_rating"]
    order = ["arrival_ts", "event_id"]
    micros = F.unix_micros("arrival_ts")
    sliced = events.withColumn("slice", micros - F.pmod(micros, F.lit(slice_micros)))
    # The last events before a slice are among the last ones of the slices before it.
    ends = top_per_group(sliced, ["asin", "slice"], [desc("arrival_ts"), desc("event_id")], last)
    product = Window.partitionBy("asin").orderBy(*order)
    before = ends.select(
        "asin", "slice", F.lag("slice").over(product).alias("_slice_before"),
        F.collect_list(F.struct(*columns)).over(product.rowsBetween(-last, -1)).alias("_before"),
    ).where("slice <> _slice_before").select("asin", "slice", F.inline("_before")).withColumn("fresh", F.lit(False))
    in_slice = Window.partitionBy("asin", "slice").orderBy(*order)
    recent = in_slice.rowsBetween(1 - last, 0)
    rated = sliced.unionByName(before).withColumn("_n", F.count(F.lit(1)).over(recent)).withColumn(
        "_total", F.sum(F.col("rating").cast(EXACT)).over(recent))
    low = (F.col("_n") == last) & (F.col("_total") <= (F.col("avg_rating").cast(EXACT) - fall) * last)
    marked = rated.withColumn("_low", low).withColumn("_was_low", F.lag("_low", 1, False).over(in_slice))
    return marked.where("fresh AND _low AND NOT _was_low").select(
        "event_id", "asin", "arrival_ts", (F.col("_total") / last).cast("double").alias("recent_avg"), "avg_rating")


def start_rating_alerts(events: DataFrame, averages: DataFrame, out_path: str, state_path: str, checkpoint: str,
                        last: int = 10, available_now: bool = True):
    """Write an alert as soon as a product's ratings have dropped; ``averages`` holds asin and avg_rating.

    Events come in order of arrival.  The last ratings of each product are kept
    between batches.  Events without product or rating, and products without an average, are ignored.
    """
    def newest(rows):
        return top_per_group(rows, ["asin"], [desc("arrival_ts"), desc("event_id")], last).drop("position")

    def handle(new, batch_id, folder):
        usable = new.where(F.col("rating").try_cast(EXACT).isNotNull()).join(averages, "asin", "left_semi")
        rated = usable.select("asin", "event_id", "arrival_ts", "rating")
        known = keyed_state.earlier(rated, state_path, "asin", batch_id)
        both = known.withColumn("fresh", F.lit(False)).unionByName(rated.withColumn("fresh", F.lit(True)))
        rating_drops(both.join(averages, "asin"), last=last).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        keyed_state.update(newest(rated), newest, state_path, "asin", batch_id)

    return reviews.start_batches(events, checkpoint, available_now, handle)
