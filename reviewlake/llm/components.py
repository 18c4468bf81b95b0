"""Connected components by contraction, for the operators that group copies."""

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import workspace


#: Whether Spark deletes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession):
    """Queries in the block delete their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(rows: DataFrame, folder: str = None) -> DataFrame:
    """``rows`` written to shared storage, in ``folder`` if given, and read back.

    Unlike a checkpoint, the table knows its true size.  Estimates would multiply
    with every join of every round until they no longer fit in memory.
    """
    path = f"{folder}/{uuid.uuid4().hex}" if folder else workspace.fresh_folder(rows.sparkSession, "components")
    with shuffles_deleted(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected(links: DataFrame, folder: str = None) -> DataFrame:
    """Label the nodes of ``links`` (a, b) with the least node they can reach; tables go to ``folder`` if given.

    Returns (node, component).  In each round every node joins its least
    neighbour, and that neighbour's own choice, and the links are redrawn
    between the merged nodes; links inside a merged node vanish.  The graph
    shrinks by a factor each round until no link is left, however long its
    chains are.  Every round is written, so a lost executor costs no more
    than the round at hand.
    """
    links = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), folder)
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("up"))
        further = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = stored(step.join(further, "up").select("node", "top"), folder)
        labels = stored(
            labels.join(step.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("top", "component").alias("component")), folder)
        ends = (
            links.join(step.select(F.col("node").alias("a"), F.col("top").alias("top_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("top").alias("top_b")), "b")
        )
        links = stored(
            ends.where("top_a <> top_b").select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct(), folder)
    return labels
