"""Mix sources to target weights along a low-discrepancy schedule.

Every source is a line of words: its documents in a fixed shuffled order, cut
into blocks of equal length.  The mix is a sequence of slots.  Slot ``t`` takes
the point ``frac(t / golden ratio)``; the source whose stretch of the
cumulative weights holds that point fills the slot with its next block.  Golden
ratio points spread evenly over every stretch, so each prefix of the mix holds
the sources near their target shares, and a source that runs out starts over.

Sizes are counted in words.  A document without words is never taken, rows
with the same ``doc_id`` are separate documents, and a null source is a source
of its own.  An empty table gives an empty mix.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.llm.columns import running_total, words

GOLDEN = (5 ** 0.5 - 1) / 2
#: Slots are numbered within stretches of this many, so no source is ranked by one task.
STRETCH = 1 << 16


def measured(documents: DataFrame) -> DataFrame:
    """One narrow row per document: doc_id, source, size in words, text_hash."""
    return documents.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), F.xxhash64("text").alias("text_hash")
    )


def source_targets(sizes: DataFrame, weights=(1, 2, 3), most_passes: int = 3, block_words: int = 2048,
                   least_blocks: int = 2048) -> DataFrame:
    """Per source: size, target and block length, all in words.

    Sources in code point order, null last, weigh ``weights`` over and over and
    share the words of all sources.  No target exceeds ``most_passes`` times its
    source; the excess goes to the others by weight.  With sources ordered by how
    soon they fill up, "the first k are full" gives one water level for each k,
    and the true level is the highest of these.  A source is cut into blocks of
    ``block_words``, or into ``least_blocks`` shorter ones when it is small.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # One row per source from here on; the documents themselves never meet in one task.
    named = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most_passes)))
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_id")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        named.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / F.lit(least_blocks)))).cast("bigint"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")).cast("bigint"))
        .select("source_id", "source", "source_size", "weight", "target", "block", "blocks")
    )


def slots(targets: DataFrame, most_passes: int = 3) -> DataFrame:
    """The schedule: (slot, source_id, pass, block_no), one row per block taken."""
    spark = targets.sparkSession
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("blocks")).otherwise(F.lit(0.0))
    shares = targets.withColumn("wanted", wanted).where("wanted > 0")
    n, total = shares.agg(F.count("*"), F.coalesce(F.sum("wanted"), F.lit(0.0))).first()
    # Points and stretches meet in equal cells, about one stretch in each.
    cells = max(1024, n)
    line = Window.orderBy("source_id")
    stretches = (
        shares.withColumn("low", F.coalesce(F.sum("wanted").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / F.lit(total or 1.0))
        .withColumn("high", F.coalesce(F.lead("low").over(line), F.lit(2.0)))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells)))))
        .select("source_id", "blocks", "low", "high", "cell")
    )
    points = spark.range(round(total)).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * F.lit(GOLDEN), F.lit(1.0)).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * cells))
    filled = (
        points.join(stretches, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_id", "blocks", F.floor(F.col("slot") / STRETCH).alias("stretch"), F.lit(1).alias("one"))
    )
    ranked = running_total(filled, ["source_id"], "stretch", ["slot"], "one", "rank")
    return ranked.select(
        "slot", "source_id", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), (F.col("rank") % F.col("blocks")).alias("block_no")
    ).where(F.col("pass") < most_passes)


def pieces(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Each document's share of its source's blocks, in shuffled order.

    Returns (source_id, block_no, row, doc_id, text_hash, first_word, n_words);
    ``row`` numbers the documents of a source along its line.
    """
    placed = (
        sizes.where("size > 0")
        .join(targets.select(F.col("source").alias("_source"), "source_id", "block"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("mixed", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
        .withColumn("part", F.shiftright("mixed", 52))
    )
    line = running_total(placed, ["source_id"], "part", ["mixed", "doc_id", "text_hash"], "size", "start")
    end = F.col("start") + F.col("size")
    cut = line.withColumn("block_no", F.explode(F.sequence(F.floor(F.col("start") / F.col("block")), F.floor((end - 1) / F.col("block")))))
    first = F.greatest(F.col("start"), F.col("block_no") * F.col("block"))
    return cut.select(
        "source_id", "block_no", F.col("start").alias("row"), "doc_id", "text_hash",
        (first - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block_no") + 1) * F.col("block")) - first).alias("n_words"),
    )


def mix_sources(documents: DataFrame, weights=(1, 2, 3), most_passes: int = 3, block_words: int = 2048,
                least_blocks: int = 2048, seed: int = 7):
    """Mix ``documents`` (doc_id, source, text) to target weights.

    Returns three DataFrames: the measured documents, the targets per source,
    and the mix with columns slot, pass, source_id, row, doc_id, text_hash,
    first_word, n_words: read in order of slot, it says which words come next.
    The same documents give the same mix.
    """
    sizes = workspace.materialize(measured(documents))
    targets = workspace.materialize(source_targets(sizes, weights, most_passes, block_words, least_blocks))
    mix = slots(targets, most_passes).join(pieces(sizes, targets, seed), ["source_id", "block_no"])
    return sizes, targets, mix


def words_taken(documents: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, size, source_size, target and the words the mix takes of it."""
    sizes, targets, mix = mix_sources(documents, **options)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    taken = mix.groupBy("doc_id", "text_hash").agg(F.sum("n_words").alias("words"), F.countDistinct("row").alias("rows"))
    key = [F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")), F.col("d.text_hash") == F.col("t.text_hash")]
    return (
        sizes.alias("d").join(taken.alias("t"), key, "left")
        .join(named, F.col("d.source").eqNullSafe(F.col("_source")), "left")
        # Equal rows share what is taken of them.
        .select("d.doc_id", "d.size", "source_size", "target", "d.source",
                F.coalesce(F.floor(F.col("words") / F.col("rows")), F.lit(0)).cast("bigint").alias("taken"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as its first word is taken, with their own columns."""
    _, _, mix = mix_sources(documents, **options)
    copies = mix.where("first_word = 0").groupBy("doc_id", "text_hash").agg(
        F.ceil(F.count("*") / F.countDistinct("row")).cast("int").alias("copies"))
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
