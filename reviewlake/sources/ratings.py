"""Ratings ingest: headerless ``user,asin,rating,timestamp`` lines.

Lines are split on every comma with no quoting or trimming.  A line is
accepted when it has at least four fields and fields three and four are
finite decimal numbers; later fields are ignored.  Everything runs as JVM
column expressions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import columns as C

BLANK = "blank"
SHORT = "short"
BAD_RATING = "bad_rating"
BAD_TIMESTAMP = "bad_timestamp"


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the parsed review columns."""
    parts = F.split(F.col("value"), ",", -1)
    rating_text = F.get(parts, 2)
    stamp_text = F.get(parts, 3)
    reason = (
        F.when(F.col("value") == "", F.lit(BLANK))
        .when(F.size(parts) < 4, F.lit(SHORT))
        .when(~C.finite_decimal(rating_text), F.lit(BAD_RATING))
        .when(~C.finite_decimal(stamp_text), F.lit(BAD_TIMESTAMP))
    )
    return lines.select(
        "*",
        reason.alias("reason"),
        F.get(parts, 0).alias("user"),
        F.get(parts, 1).alias("asin"),
        C.truncate_to_long(C.to_double(rating_text)).alias("rating"),
        C.day_from_epoch_seconds(C.to_double(stamp_text)).alias("review_date"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as ``line_id, user, asin, rating, review_date``."""
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "user", "asin", "rating", "review_date")
    )


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason that applies."""
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source", "value", "reason")
    )


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files -> ``line_id, source, value`` (one row per line)."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("source"),
        F.col("value"),
    )


def read_ratings(spark: SparkSession, path: str, on_error: str = "fail", tz: str = "UTC") -> DataFrame:
    """Read headerless ratings files into ``user, asin, rating, review_date``.

    ``on_error='fail'`` raises on the first rejected line, quoting it;
    ``on_error='drop'`` skips rejected lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    lines = lines_from_text(spark, path)
    if on_error == "fail":
        bad = rejected_rating_lines(lines).limit(1).collect()
        if bad:
            raise ValueError(f"bad ratings line ({bad[0]['reason']}) in {bad[0]['source']}: {bad[0]['value']!r}")
    accepted = classify_rating_lines(lines).where(F.col("reason").isNull()).select("value")
    return derive_review_date(cast_rating(split_rating_fields(accepted)), tz)


# The same rules as DuckDB SQL over the raw ``rating_lines`` table, used to
# cross-check the Spark job.
RATING_LINES_CLASSIFIED_SQL = r"""
WITH split AS (
    SELECT line_id, source, value, string_split(value, ',') AS parts FROM rating_lines
), checked AS (
    SELECT *,
        CASE
            WHEN value = '' THEN 'blank'
            WHEN len(parts) < 4 THEN 'short'
            WHEN NOT coalesce(regexp_full_match(parts[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND isfinite(TRY_CAST(parts[3] AS DOUBLE)), false) THEN 'bad_rating'
            WHEN NOT coalesce(regexp_full_match(parts[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND isfinite(TRY_CAST(parts[4] AS DOUBLE)), false) THEN 'bad_timestamp'
        END AS reason
    FROM split
)
"""

PARSED_RATING_LINES_SQL = RATING_LINES_CLASSIFIED_SQL + r"""
SELECT line_id, parts[1] AS "user", parts[2] AS asin,
       CAST(trunc(CAST(parts[3] AS DOUBLE)) AS BIGINT) AS rating,
       CAST(DATE '1970-01-01' + CAST(floor(CAST(parts[4] AS DOUBLE) / 86400) AS INTEGER) AS TIMESTAMP) AS review_date
FROM checked WHERE reason IS NULL
"""

REJECTED_RATING_LINES_SQL = RATING_LINES_CLASSIFIED_SQL + r"""
SELECT line_id, source, value, reason FROM checked WHERE reason IS NOT NULL
"""


def split_rating_fields(lines: DataFrame) -> DataFrame:
    """Text lines -> ``user, asin, rating, timestamp`` as strings (fields
    past the fourth ignored; missing fields null)."""
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.get(parts, 0).alias("user"), F.get(parts, 1).alias("asin"),
        F.get(parts, 2).alias("rating"), F.get(parts, 3).alias("timestamp"),
    )


def derive_review_date(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Replace the epoch-seconds ``timestamp`` text by ``review_date``: midnight
    (timestamp_ntz) of the day containing it in time zone ``tz``."""
    seconds = C.to_double(F.col("timestamp"))
    if tz == "UTC":
        day = C.day_from_epoch_seconds(seconds)
    else:
        # Without a zone of its own, the time does not depend on the session's.
        utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
        day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)).cast("timestamp_ntz")
    return df.withColumn("review_date", day).drop("timestamp")


def cast_rating(df: DataFrame) -> DataFrame:
    """Rating text -> bigint, truncating toward zero (4.7 -> 4); no range check."""
    return df.withColumn("rating", C.truncate_to_long(C.to_double(F.col("rating"))))
