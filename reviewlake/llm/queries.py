"""The operators of this subpackage applied to stored tables.

Each function takes a session and the folder that holds the tables
``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    decontamination, lm_scoring, mixing, phrases, pseudonyms, quality, repeated_spans, simhash, token_files)

#: Scores from here on count as good.
GOOD = 0.3
#: Tokenizer file in the folder that TOKENIZER_DIR names, and the id behind each document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
#: The session's secret for pseudonyms.
KEY_SETTING = "spark.reviewlake.pseudonym.key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.words_taken(table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under the word pairs of all others."""
    return lm_scoring.backoff_scores(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def pseudonymise(spark: SparkSession, folder: str, key: str = None) -> DataFrame:
    """All documents with private values replaced by linked pseudonyms; whoever knows the key can reverse them."""
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {KEY_SETTING} to a secret of your own")
    return table(spark, folder, "documents").withColumn("text", pseudonyms.pseudonymise(F.col("text"), key.encode()))


def held_out() -> F.Column:
    """Documents whose labels are kept from training: one in five, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str, documents: DataFrame) -> quality.QualityModel:
    return quality.train(documents, table(spark, folder, "labels").where(~held_out()))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, with a yes or no."""
    documents = table(spark, folder, "documents")
    model = quality_model(spark, folder, documents)
    scored = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.token_files(table(spark, folder, "documents"), path, END_ID)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, and which."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    done = repeated_spans.remove_repeats(table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))
