"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit set if more than half of the text's shingle hashes have
it set.  Fingerprints are linked if they differ in at most ``RADIUS`` bits.

The covering tables find every linked pair.  Each bit position gets a non-zero
code of RADIUS + 1 bits, each table a non-zero vector of the same length, and a
table keeps the positions whose code has an odd overlap with its vector.  For any
RADIUS positions some vector has an even overlap with all their codes, so a pair
that differs only there agrees in that table.  With radius 3 there are 15
tables of about 34 kept bits.

Equal fingerprints are one node from the start.  Null and blank texts have
fingerprint zero and are linked like any other.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlake import workspace
from reviewlake.llm.components import connected

RADIUS, SHINGLE, SEED = 3, 3, 42
#: Buckets up to this many fingerprints are compared pair by pair; larger ones by ``_links_by_flips``.
BUCKET = 4096


def simhash(text: bytes, width: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words, as a signed 64-bit number."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = max(len(words) - width + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    line, counts = b" ".join(words), np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # long texts in steps of 4 MB
        spans = zip(starts[at:min(n, at + (1 << 16))], ends[min(width, len(words)) - 1 + at:])
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return each(F.coalesce(text, F.lit("")).cast("binary"))


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The bits that each table keeps."""
    size = 1 << (radius + 1)
    codes = [i % (size - 1) + 1 for i in range(64)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, size)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _spanning_links(batches):
    """Links that connect what is connected within each bucket; one fewer than its members at most."""
    for batch in batches:
        found = []
        for members, radius in zip(batch["members"], batch["radius"]):
            left = np.asarray(members, np.int64)
            front = []
            while len(left):
                if not front:
                    front, left = [left[0]], left[1:]
                node = front.pop()
                near = np.bitwise_count((left ^ node).view(np.uint64)) <= radius  # of signed numbers it counts the absolute value
                found += [(node, other) for other in left[near]]
                front += list(left[near])
                left = left[~near]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_by_flips(crowded: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links within very large buckets, without comparing their members.

    Members of a bucket differ only in the bits its table drops.  Each member is
    written under every value up to ceil(radius / 2) flips away; two within the radius
    meet at a value at most floor(radius / 2) flips from one of them.  The members that are
    this near to a value are linked to all that meet there.
    """
    near, far = radius // 2, radius - radius // 2
    flips = [
        (t, _signed(sum(1 << i for i in chosen)), n <= near)
        for t, mask in enumerate(masks) for n in range(far + 1)
        for chosen in combinations([i for i in range(64) if not mask >> i & 1], n)
    ]
    flips = crowded.sparkSession.createDataFrame(flips, "table int, flip long, near boolean")
    met = crowded.join(F.broadcast(flips), "table").select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("value"), "near")
    hubs = met.where("near").groupBy("value").agg(F.min("bits").alias("hub"))
    return met.join(hubs, "value").where("bits <> hub").select(F.col("bits").alias("a"), F.col("hub").alias("b")).distinct()


def near_links(fingerprints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints (bits) that connect all within ``radius`` of each other."""
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("kept")) for t, m in enumerate(masks)]))
    spread = fingerprints.select("bits", tables.alias("k")).select("bits", "k.table", "k.kept")
    sizes = spread.groupBy("table", "kept").agg(F.count("*").alias("n")).where("n > 1")
    shared = workspace.materialize(spread.join(sizes, ["table", "kept"]))
    buckets = shared.where(F.col("n") <= bucket).groupBy("table", "kept").agg(F.sort_array(F.collect_list("bits")).alias("members"))
    # Near copies share many tables; the same bucket is compared once.
    once = buckets.select("members").distinct().withColumn("radius", F.lit(radius))
    links = once.mapInPandas(_spanning_links, "a long, b long")
    crowded = shared.where(F.col("n") > bucket).select("table", "bits")
    if not crowded.isEmpty():
        links = links.union(_links_by_flips(crowded, masks, radius))
    return links


def _placed(documents: DataFrame, radius: int, width: int, bucket: int) -> DataFrame:
    """(doc_id, text_hash, bits, group) of each row."""
    signed = workspace.materialize(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), width).alias("bits")))
    groups = connected(near_links(signed.select("bits").distinct(), radius, bucket)).toDF("bits", "component")
    return workspace.materialize(
        signed.join(groups, "bits", "left").select("doc_id", "text_hash", "bits", F.coalesce("component", "bits").alias("group")))


def near_duplicates(documents: DataFrame, radius: int = RADIUS, width: int = SHINGLE, bucket: int = BUCKET) -> DataFrame:
    """Per document (doc_id, text): doc_id, fingerprint (16 hex digits), component_id.

    component_id is the least doc_id that links lead to, itself included; null
    ids count only where a group has no other.
    """
    placed = _placed(documents, radius, width, bucket)
    # Written first, so that Spark can split the join where one group holds many rows.
    least = workspace.materialize(placed.groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return placed.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, radius: int = RADIUS, width: int = SHINGLE) -> DataFrame:
    """``documents`` without near-duplicates: of each group the row with the least doc_id stays, null ids last.

    Rows are told apart by doc_id and text, so other texts with the same id, or without one, are
    not touched.  Of rows equal in both one stays.
    """
    placed = _placed(documents, radius, width, BUCKET)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    least = workspace.materialize(placed.groupBy("group").agg(F.min(place).alias("least")))
    gone = placed.join(least, "group").where(~place.eqNullSafe(F.col("least"))).select("doc_id", "text_hash").distinct()
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    kept = rows.join(gone, same, "left_anti")
    if placed.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return kept.select("row.*")
    return kept.groupBy("row.doc_id", F.xxhash64("row.text")).agg(F.first("row").alias("row")).select("row.*")
