"""Column helpers that the text operators share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column used several times in an expression, or inside a lambda, is
    evaluated each time; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Array of the runs of characters other than ASCII white space; empty for null and blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def windows(items: Column, width: int) -> Column:
    """Array with a 64-bit hash of every ``width`` neighbouring items.

    ``items`` is an array of longs.  A shorter, non-empty array gives one hash
    of all it holds; an empty one gives none.
    """

    def hashed(a):
        each = F.transform(
            a, lambda x, i: F.xxhash64(x, *[F.get(a, i + F.lit(k)) for k in range(1, width)])
        )
        return F.slice(each, F.lit(1), F.greatest(F.size(a) - F.lit(width - 1), F.least(F.size(a), F.lit(1))))

    return let(items, hashed)


def running_total(rows: DataFrame, group: list, part: str, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group.

    Rows are ordered by ``part`` and then ``order``.  Each part is summed on
    its own and the parts' totals are added up separately, so a group that
    holds most of the table is still spread over as many tasks as it has parts.
    The group and part columns must not be null.
    """
    earlier = Window.unboundedPreceding, -1
    parts = rows.groupBy(*group, part).agg(F.sum(value).alias("_n"))
    offsets = parts.select(
        *group, part, F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy(part).rowsBetween(*earlier)), F.lit(0)).alias("_offset")
    )
    inside = F.sum(value).over(Window.partitionBy(*group, part).orderBy(*order).rowsBetween(*earlier))
    return (
        rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(offsets, [*group, part])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_offset", "_inside")
    )
