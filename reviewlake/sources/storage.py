"""Parquet storage of staging and warehouse tables.

Every write is a full overwrite; tables that are changed while others read them have versions
(``replace_table``).  Before a partitioned write, one small
aggregate counts the rows of each partition value; each value is then split
into ``ceil(rows / rows_per_file)`` hash buckets.  Small values get one file
each and are written by many tasks in parallel, while a value holding a
third of the table is spread over many tasks and files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas, workspace

ALL_TABLES = {**schemas.STAGING_TABLES, **schemas.WAREHOUSE_TABLES}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


#: The log of a versioned table.
VERSIONS = "version long, folder string"
#: Up to this many partition values are sent to every task; more are joined by shuffling.
BROADCAST_VALUES = 100_000


def write_table(df: DataFrame, path: str) -> None:
    """Unpartitioned Parquet overwrite."""
    df.write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the content of the versioned table at ``path`` and read it back.

    The rows go to a new folder first.  Only then a small log gets a row that
    points to it, so a stop at any step leaves the table as it was, and readers
    that have begun keep their version.  ``df`` may read the table itself.
    """
    spark = df.sparkSession
    version, folder = table_version(spark, path) + 1, f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(version, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return current_table(spark, path)


def table_version(spark: SparkSession, path: str) -> int:
    """How many times ``replace_table`` has replaced the table at ``path``."""
    log = f"{path}/log"
    return spark.read.schema(VERSIONS).parquet(log).agg(F.max("version")).first()[0] if workspace.table_exists(spark, log) else 0


def current_table(spark: SparkSession, path: str, version: int = None) -> DataFrame:
    """The newest or the given version of a table that ``replace_table`` wrote, or None if there is none."""
    log = f"{path}/log"
    if not workspace.table_exists(spark, log):
        return None
    versions = spark.read.schema(VERSIONS).parquet(log)
    if version is not None:
        versions = versions.where(F.col("version") == version)
    newest = versions.orderBy(F.col("version").desc(), "folder").first()
    return spark.read.parquet(f"{path}/{newest.folder}") if newest else None


def _blank_keeper(name: str) -> str:
    return f"_{name}_if_blank"


def write_partitioned(df: DataFrame, path: str, columns, rows_per_file: int = 2_000_000, mode: str = "overwrite") -> None:
    """Parquet overwrite partitioned by ``columns``.

    Directory names cannot tell an empty string from null, so an empty
    string partition value is also kept in a small data column and restored
    by ``read_table``.  ``mode='append'`` adds files without touching the
    partitions already written.
    """
    spark = df.sparkSession
    cols = list(columns)
    for c in cols:
        if isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(_blank_keeper(c), F.when(F.col(c) == "", F.lit("")))
    # One row per partition value.
    spread = workspace.materialize(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")))
    values, total = spread.agg(F.count(F.lit(1)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    spread = spread.select(
        *[F.col(c).alias(f"_v_{c}") for c in cols], F.ceil(F.col("_rows") / F.lit(rows_per_file)).cast("int").alias("_spread"))
    match = None
    for c in cols:
        cond = F.col(c).eqNullSafe(F.col(f"_v_{c}"))
        match = cond if match is None else match & cond
    salted = df.join(F.broadcast(spread) if values <= BROADCAST_VALUES else spread, match).withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.col("_spread"))
    )
    salted = salted.drop("_spread", *[f"_v_{c}" for c in cols])
    # At least a task per core, since small partitions cost a file each; more as the table grows.
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // rows_per_file))
    (
        salted.repartition(tasks, *[F.col(c) for c in cols], F.col("_salt"))
        .drop("_salt")
        .sortWithinPartitions(*cols)
        .write.mode(mode)
        .partitionBy(*cols)
        .parquet(path)
    )


def write_by_date(fact: DataFrame, path: str) -> None:
    """Overwrite the fact table partitioned by review year, month and day."""
    write_partitioned(fact, path, schemas.DATE_PARTITIONS)


def write_by_category(df: DataFrame, path: str) -> None:
    """Overwrite a category table partitioned by ``product_category``.

    An empty category name is stored as Hive's default partition and reads
    back as null.
    """
    write_partitioned(df, path, schemas.CATEGORY_PARTITIONS)


def write_named(df: DataFrame, root: str, name: str) -> None:
    """Write table ``name`` under ``root`` with its declared layout."""
    schema, parts = ALL_TABLES[name]
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    path = table_location(root, name)
    if parts:
        write_partitioned(df, path, parts)
    else:
        write_table(df, path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a staging or warehouse table with its declared schema.

    Declaring the schema keeps numeric-looking category names as strings
    and lets an empty partitioned table read as zero rows.
    """
    schema, parts = ALL_TABLES[name]
    keepers = [c for c in parts if isinstance(schema[c].dataType, T.StringType)]
    physical = T.StructType(list(schema.fields) + [T.StructField(_blank_keeper(c), T.StringType()) for c in keepers])
    df = spark.read.schema(physical).parquet(table_location(root, name))
    restored = {c: F.coalesce(F.col(c), F.col(_blank_keeper(c))).alias(c) for c in keepers}
    return df.select(*[restored.get(c, F.col(c)) for c in schema.fieldNames()])


def register_views(tables: dict) -> None:
    """Expose DataFrames as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: dict, text: str, args: dict = None) -> DataFrame:
    """Run SQL over ``tables`` (exposed as views) with bound parameters.

    Values are passed as named parameters (``:anchor``), never formatted
    into the SQL text.
    """
    register_views(tables)
    return spark.sql(text, args=args or {})
