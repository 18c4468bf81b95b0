"""Ordering helpers: sort keys and 1-based positions over a total order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import workspace


class SortKey(tuple):
    """A sort key by column name, turned into a Column only when used, so
    orders can be declared at import time."""

    def __new__(cls, name: str, descending: bool):
        return super().__new__(cls, (name, descending))

    def column(self) -> Column:
        name, descending = self
        return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()


def asc(name: str) -> SortKey:
    """Ascending, nulls first (Spark's default ascending order)."""
    return SortKey(name, False)


def desc(name: str) -> SortKey:
    """Descending, nulls last (Spark's default descending order)."""
    return SortKey(name, True)


def _columns(order):
    return [k.column() if isinstance(k, SortKey) else k for k in order]


def with_positions(df: DataFrame, order: list, limit: int = None, name: str = "position") -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order`` and put ``position`` first.

    With ``limit`` only the first rows are kept (a top-k sort on each task,
    then a merge).  Without it the whole frame is range-partitioned and
    sorted on the cluster; each task numbers its own rows and adds the row
    count of the tasks before it, so no task ever holds the whole table.
    The sorted frame is materialized first so both passes see the same
    partitioning.
    """
    cols = df.columns
    order = _columns(order)
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        # At most ``limit`` rows reach this window.
        numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return numbered.select(name, *cols)
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    ordered = workspace.materialize(ordered)
    # One row per non-empty partition: a tiny frame whose size is bounded by
    # the partition count, so broadcasting it is safe.
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_row") - F.col("_first") + 1).cast("bigint").alias(name),
        *cols,
    )
    return numbered


def top_per_group(df: DataFrame, keys: list, order: list, k: int, name: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` in ``order``.

    ``row_number() <= k`` lets Spark insert a group limit on both sides of
    the shuffle, so each task forwards at most ``k`` rows per group even
    when one group holds a large share of the data.
    """
    window = Window.partitionBy(*keys).orderBy(*_columns(order))
    return df.withColumn(name, F.row_number().over(window).cast("bigint")).where(F.col(name) <= k)


def first_per_group(df: DataFrame, keys: list, order_values: list, payload: list) -> DataFrame:
    """The first row of each group by an ascending struct of ``order_values``.

    Implemented as ``min(struct(...))``, an ordinary aggregate with a
    partial step before the shuffle, so a huge group is reduced on every
    task first.  Descending keys must be negated by the caller.
    """
    packed = F.struct(*[v.alias(f"_k{i}") for i, v in enumerate(order_values)], *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])
