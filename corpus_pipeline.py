"""From raw documents to token files, in five stages.

Every stage is a function of (spark, documents, folder); ``folder`` holds the
``labels`` and ``benchmark`` tables.  All stages but the last return the columns of
``documents``.  Each result is written before the next stage reads it.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.llm import decontamination, mixing, queries, simhash, token_files


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, folder, docs)
    return docs.where(model.score(F.col("text")) >= queries.GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.clean_documents(docs, queries.table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: sources above their target lose some, those below repeat."""
    return mixing.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, listed by document."""
    return token_files.token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER), queries.END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``; returns what the last one returns."""
    folder = workspace.fresh_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
