"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the session's checkpoint directory; in local mode
``spark.sql.warehouse.dir`` will do), so every executor can read what
another wrote and lineage can be cut by reading a written table back.
"""

import hashlib
import pathlib
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs; raises when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        root = spark.conf.get("spark.sql.warehouse.dir", None)  # one machine: its own disk is shared
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, e.g. ``job_folder(spark, 'warehouse', key)``."""
    return "/".join([shared_root(spark), "reviewlake"] + [p.strip("/") for p in parts])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return job_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch(spark: SparkSession, name: str):
    """A new folder for tables that nobody reads after the block; it is deleted then."""
    folder = fresh_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def code_version() -> str:
    """Digest of the warehouse's source, so outputs of older code are not reused.

    The optional text operators write no outputs that are reused.
    """
    digest = hashlib.sha256()
    package = pathlib.Path(__file__).resolve().parent
    for path in sorted(p for p in package.rglob("*.py") if p.relative_to(package).parts[0] != "llm"):
        digest.update(path.relative_to(package).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()


def input_key(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files behind ``paths`` (name, length, time of
    change) and of the code: the same inputs and code give the same key, so a
    table derived from them can be reused.  Lists the files without reading them."""
    names = [code_version()]
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        names.extend(sorted(map(str, files.select("path", "length", "modificationTime").collect())))
    return hashlib.sha256("\n".join(names).encode()).hexdigest()[:16]


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def materialize(df):
    """Cut the lineage of ``df``: a reliable checkpoint when the session has a
    checkpoint directory, else a Parquet copy in a fresh shared folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
