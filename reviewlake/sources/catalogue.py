"""Catalogue ingest: one Python dict literal per line.

The literal decoding is a per-record helper run over Arrow batches with
``mapInArrow``; acceptance rules, splitting and storage are Spark's.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.functions import literals

ACCEPTED = literals.ACCEPTED


def _parsed_schema(key_fields):
    fields = list(key_fields) + [T.StructField("status", T.StringType())]
    fields += list(schemas.METADATA.fields)
    fields.append(T.StructField("rejected_value", T.StringType()))
    return T.StructType(fields)


def classify_catalogue_lines(lines: DataFrame, key_columns=("line_id",), text_column="value") -> DataFrame:
    """Parse every line: key columns, ``status``, the seven typed fields and,
    for lines that were not accepted, their text as ``rejected_value``.

    Decoding is the costly step (long related-product lists), so lines are
    first spread evenly over all cores of the cluster: a catalogue stored as
    a few large files would otherwise be decoded by a few tasks.
    """
    keys = list(key_columns)
    key_fields = [lines.schema[name] for name in keys]
    parse = literals.parse_batches
    spread = lines.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        return parse(batches, key_columns=keys, text_column=text_column)

    return lines.select(*keys, text_column).repartition(spread).mapInArrow(run, _parsed_schema(key_fields))


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Accepted records: ``line_id`` and the seven kept keys."""
    return (
        classify_catalogue_lines(lines)
        .where(F.col("status") == ACCEPTED)
        .select("line_id", *schemas.REQUIRED_KEYS)
    )


def rejected_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not accepted, with the first reason that applies."""
    return (
        classify_catalogue_lines(lines)
        .where(F.col("status") != ACCEPTED)
        .select("line_id", F.col("rejected_value").alias("value"), F.col("status").alias("reason"))
    )


def read_product_metadata(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read catalogue text files into the seven-column metadata table.

    ``on_error='fail'`` raises on a line that does not parse, quoting it;
    ``on_error='drop'`` skips it.  Incomplete or unbranded records are
    always filtered out, as the warehouse keeps only complete records.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = classify_catalogue_lines(catalogue_lines_from_text(spark, path))
    if on_error == "fail":
        bad = parsed.where(F.col("status") == literals.UNPARSABLE).limit(1).collect()
        if bad:
            raise ValueError(f"catalogue line does not parse: {bad[0]['rejected_value']!r}")
    return keep_required_columns(require_brand(require_keys(parsed)))


def require_keys(classified: DataFrame) -> DataFrame:
    """Keep records that parsed and carry all seven required keys (a key
    present with a None value counts as present)."""
    return classified.where(~F.col("status").isin(literals.UNPARSABLE, literals.MISSING_KEY))


def require_brand(classified: DataFrame) -> DataFrame:
    """Keep records whose brand is a string with a non-white-space character."""
    return classified.where(F.col("status") == ACCEPTED)


def keep_required_columns(records: DataFrame) -> DataFrame:
    """Drop everything but the seven kept keys (the image URL and others)."""
    return records.select(*schemas.REQUIRED_KEYS)


def catalogue_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalogue text files -> ``line_id, value``."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), "value")
