"""Rows per key that a stream keeps up to date, such as running totals of products.

Each micro-batch writes the new rows of the keys it touches to a folder of its own, so
a retried batch overwrites its own folder only.  Rows lie in buckets by a hash of
their key, and a batch looks up old rows only in the buckets of its keys.

To keep the number of folders to look in small, some batches also take over rows that
batches before them wrote: the second takes over the first, the fourth all
before it, the sixth the fifth, and so on in powers of two.  After n batches, all current
rows are in at most log2(n) + 1 folders, and a row has been copied at most log2(n) times.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import workspace

BUCKETS = 32


def folders(batches: int, after: int = 0) -> list[int]:
    """Ids of the batches whose folders hold what batches ``after`` to ``batches`` - 1 wrote."""
    found = []
    while batches > after:
        found.append(batches - 1)
        batches &= batches - 1
    return found


def _rows(spark: SparkSession, path: str, schema: T.StructType, key: str, ids: list[int], buckets: list = None) -> DataFrame:
    """The newest rows of each key in the folders of the batches ``ids``."""
    if not ids:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(stored).option("basePath", path).parquet(*[f"{path}/batch={i}" for i in ids])
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    if len(ids) > 1:
        rows = rows.withColumn("_newest", F.max("batch").over(Window.partitionBy(key))).where("batch = _newest")
    return rows.select(*schema.fieldNames())


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def earlier(changes: DataFrame, path: str, key: str, batch_id: int, buckets: int = BUCKETS) -> DataFrame:
    """The state that the batches before ``batch_id`` left of the keys in ``changes``, which has its columns."""
    touched = [row[0] for row in changes.select(_bucket(key, buckets)).distinct().collect()]
    rows = _rows(changes.sparkSession, path, changes.schema, key, folders(batch_id), touched)
    return rows.join(changes.select(key).distinct(), key, "left_semi")


def update(changes: DataFrame, merge, path: str, key: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Merge the rows of one batch into the state at ``path``.

    ``merge`` takes old and new rows of the same columns together and returns one state for
    each key, in any number of rows.  Keys must not be null.  ``buckets`` stays the same for
    the life of a state.
    """
    spark, schema, batches = changes.sparkSession, changes.schema, batch_id + 1
    keys = changes.select(key).distinct()
    rows = merge(earlier(changes, path, key, batch_id, buckets).unionByName(changes))
    taken_over = folders(batch_id, after=batches & (batches - 1))
    if taken_over:
        rows = rows.unionByName(_rows(spark, path, schema, key, taken_over).join(keys, key, "left_anti"))
    rows.withColumn("bucket", _bucket(key, buckets)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch={batch_id}")


def current(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The current rows of all keys, none if no batch has been written."""
    if not workspace.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    # A batch without rows that comes last has taken over none either.
    last = spark.read.schema("batch long").parquet(path).agg(F.max("batch")).first()[0]
    return _rows(spark, path, schema, key, folders(last + 1) if last is not None else [])
