"""Column expressions shared by the ingest, warehouse and analytics jobs.

Everything here is a plain Catalyst expression, so it runs inside
whole-stage code generation on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86400 * 1000 * 1000

# A finite decimal number as written in the ratings files: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number whose double value is finite."""
    as_double = text.try_cast("double")
    return (
        F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
        & as_double.isNotNull()
        & (F.abs(as_double) < F.lit(float("inf")))
    )


def to_double(text: Column) -> Column:
    return text.try_cast("double")


def truncate_to_long(value: Column) -> Column:
    """Double -> bigint, truncating toward zero (4.7 -> 4, -1.5 -> -1)."""
    return value.try_cast("bigint")


def day_from_epoch_seconds(seconds: Column) -> Column:
    """Midnight (timestamp_ntz) of the UTC day containing ``seconds`` since the epoch.

    Works on fractional seconds and does not depend on the session time zone.
    """
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days).cast("timestamp_ntz")


def day_from_timestamp(ts: Column) -> Column:
    """Midnight (timestamp_ntz) of the UTC day of a zoned timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days).cast("timestamp_ntz")


def date_parts(day: Column, prefix: str = "review_") -> list:
    """Year, month and day-of-month columns of a day column."""
    return [
        F.year(day).alias(prefix + "year"),
        F.month(day).alias(prefix + "month"),
        F.dayofmonth(day).alias(prefix + "day"),
    ]


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``scale`` decimals.

    Computed exactly with integer arithmetic, so 41 / 40 gives 1.03 where a
    double division followed by rounding would depend on binary fractions.
    """
    factor = 10 ** scale
    twice_count = count.cast("bigint") * F.lit(2)
    numerator = F.abs(total).cast("bigint") * F.lit(2 * factor) + count.cast("bigint")
    # Exact floor division: the remainder is removed first, so the double
    # quotient of two integers below 2**53 is an exact whole number.
    units = ((numerator - F.pmod(numerator, twice_count)) / twice_count).cast("bigint")
    return F.when(count > 0, F.signum(total) * units / F.lit(float(factor)))


def mean_rating_columns(rating: Column, date: Column) -> list:
    """The six review statistics used by the product and reviewer tables."""
    total = F.sum(rating)
    count = F.count(F.lit(1))
    return [
        count.alias("review_count"),
        rounded_mean(total, count).alias("avg_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
        F.min(date).alias("first_review_date"),
        F.max(date).alias("last_review_date"),
    ]
