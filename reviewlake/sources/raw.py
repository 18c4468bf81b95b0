"""Readers for the raw input tables kept as Parquet in one folder."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas

RAW_TABLES = {
    "rating_lines": schemas.RATING_LINES,
    "catalog_lines": schemas.CATALOG_LINES,
    "review_stream": schemas.REVIEW_STREAM,
    "catalog_changes": schemas.CATALOG_CHANGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared columns."""
    schema = RAW_TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def rating_lines(spark, data_dir):
    return read_raw(spark, data_dir, "rating_lines")


def catalog_lines(spark, data_dir):
    return read_raw(spark, data_dir, "catalog_lines")


def review_stream(spark, data_dir):
    return read_raw(spark, data_dir, "review_stream")


def catalog_changes(spark, data_dir):
    return read_raw(spark, data_dir, "catalog_changes")
