"""Products that share reviewers: counted pairs, and each product's most similar ones.

The pairs of all reviewers' products grow with the square of what a reviewer has reviewed, far
too many to shuffle.  So products are dealt into blocks, and each pair of blocks goes
to one task with the reviewers of its products.  The task counts the pairs a part at a
time and passes on only rows of the result.  What moves is the reviews, once
for each block, and a task holds two blocks, however many reviews there are.

``reviews`` needs columns user and asin; repeated reviews count once, and rows with a null
in either are left out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.operators.ordering import asc, desc, top_per_group

#: Reviewers of a block whose products are added up as whole rows where most products of two blocks meet.
PROLIFIC = 12
#: Reviews that a block holds at most on average, and reviews from which another block is worth a task, up to so many blocks.
BLOCK_REVIEWS, WORTH_A_BLOCK, SMALL_BLOCKS = 2_000_000, 50_000, 8
#: Pairs that a task counts at a time.
PAIRS = 4_000_000


def product_reviewers(reviews: DataFrame) -> DataFrame:
    """(asin, users) of each product, with a number for each different reviewer."""
    pairs = workspace.materialize(reviews.where("user is not null and asin is not null").select("user", "asin").distinct())
    numbers = workspace.materialize(pairs.select("user").distinct().withColumn("number", F.monotonically_increasing_id()))
    return workspace.materialize(pairs.join(numbers, "user").groupBy("asin").agg(F.collect_list("number").alias("users")))


def block_pairs(products: DataFrame, both_ways: bool):
    """``products`` grouped by pair of blocks (i, j), those of block j marked as ``second``; without ``both_ways`` only i <= j."""
    reviews = products.agg(F.sum(F.size("users"))).first()[0] or 0
    blocks = max(1, min(SMALL_BLOCKS, reviews // WORTH_A_BLOCK), -(-reviews // BLOCK_REVIEWS))
    placed = products.withColumn("block", F.pmod(F.xxhash64("asin"), F.lit(blocks)).cast("int"))
    low, high = F.lit(0), F.lit(blocks - 1)
    first = placed.select(F.col("block").alias("i"), F.explode(F.sequence(low if both_ways else F.col("block"), high)).alias("j"),
                          F.lit(False).alias("second"), "asin", "users")
    second = placed.select(F.explode(F.sequence(low, high if both_ways else F.col("block"))).alias("i"), F.col("block").alias("j"),
                           F.lit(True).alias("second"), "asin", "users")
    return first.union(second).repartition(2 * blocks * blocks, "i", "j").groupBy("i", "j")


def common_reviewers(users_a, sizes_a, users_b, sizes_b, prolific: int):
    """Yield arrays (a, b, n) of the products that share ``n`` reviewers, in ascending order.

    ``users`` holds the reviewers of one product after the other, ``sizes`` how many each has.
    """
    width = len(sizes_b)
    order = np.argsort(users_b, kind="stable")
    product_b = np.repeat(np.arange(width), sizes_b)[order]
    users, start, many = np.unique(users_b[order], return_index=True, return_counts=True)
    user = np.minimum(np.searchsorted(users, users_a), len(users) - 1)
    known = users[user] == users_a
    user, product_a = user[known], np.repeat(np.arange(len(sizes_a)), sizes_a)[known]
    row = np.full(len(users), -1)
    most = np.argsort(-many, kind="stable")[:prolific]
    row[most] = np.arange(len(most))
    rows, at = np.zeros((len(most), width), np.float32), np.repeat(row, many)
    rows[at[at >= 0], product_b[at >= 0]] = 1

    part = np.cumsum(np.bincount(product_a, many[user], len(sizes_a))) // PAIRS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes_a)]
    for low, high in zip(cuts, cuts[1:]):
        some = slice(*np.searchsorted(product_a, [low, high]))
        a, u = product_a[some] - low, user[some]
        cells = (high - low) * width
        dense = cells <= 2 * many[u].sum()
        if dense:
            whole = row[u] >= 0
            has = np.zeros((high - low, len(most)), np.float32)
            has[a[whole], row[u[whole]]] = 1
            a, u = a[~whole], u[~whole]
        each = many[u]
        places = np.arange(each.sum()) + np.repeat(start[u] - np.cumsum(each) + each, each)
        pairs = np.repeat(a * width, each) + product_b[places]
        if dense:
            n = np.bincount(pairs, minlength=cells) + (has @ rows).ravel().astype(np.int64)
            pairs = np.flatnonzero(n)
            n = n[pairs]
        else:
            pairs, n = np.unique(pairs, return_counts=True)
        yield low + pairs // width, pairs % width, n


def counted_blocks(batches: Iterator[pa.RecordBatch], prolific: int):
    """Yield (names_a, names_b, a, b, n, sizes_a, sizes_b, place_a) for the products of two blocks.

    Products b are in order of asin; within one block ``place_a`` is the place of each a among them.
    """
    table = pa.Table.from_batches(batches)
    one, two = (table.filter(pc.equal(table["second"], side)).sort_by("asin") for side in (False, True))
    if not len(one) or not len(two):
        return
    # Products with many reviewers come together, where nearly all pairs occur.
    place = np.argsort(-pc.list_value_length(one["users"]).to_numpy(), kind="stable")
    one = one.take(place)
    if one["i"][0] != one["j"][0]:
        place = np.full(len(one), -1)
    flat = lambda t: (pc.list_flatten(t["users"]).to_numpy(), pc.list_value_length(t["users"]).to_numpy().astype(np.int64))
    (users_a, sizes_a), (users_b, sizes_b) = flat(one), flat(two)
    for a, b, n in common_reviewers(users_a, sizes_a, users_b, sizes_b, prolific):
        yield one["asin"].combine_chunks(), two["asin"].combine_chunks(), a, b, n, sizes_a, sizes_b, place


def co_reviewed_pairs(reviews: DataFrame, least: int = 3, prolific: int = PROLIFIC) -> DataFrame:
    """(asin_a, asin_b, common_users) of all products with ``least`` reviewers in common; asin_a < asin_b."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names_a, names_b, a, b, n, _, _, place in counted_blocks(batches, prolific):
            kept = (n >= least) & (place[a] < b)
            yield pa.RecordBatch.from_arrays([names_a.take(pa.array(a[kept])), names_b.take(pa.array(b[kept])), pa.array(n[kept])], ["a", "b", "n"])

    # A product with fewer reviewers cannot share so many.
    products = product_reviewers(reviews).where(F.size("users") >= least)
    found = block_pairs(products, both_ways=False).applyInArrow(count, "a string, b string, n long")
    return found.select(F.least("a", "b").alias("asin_a"), F.greatest("a", "b").alias("asin_b"), F.col("n").alias("common_users"))


def first_of_each(groups, values, k: int):
    """Positions of the ``k`` highest ``values`` of each group, the earlier one first among equals; ``groups`` ascend."""
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
    chosen = [np.arange(0)]
    for low, high in zip(cuts, cuts[1:]):
        part = values[low:high]
        best = np.arange(high - low)
        if high - low > k:
            best = np.flatnonzero(part >= np.partition(part, -k)[-k])
            best = best[np.argsort(-part[best], kind="stable")[:k]]
        chosen.append(low + best)
    return np.concatenate(chosen)


def most_similar_products(reviews: DataFrame, k: int = 10, prolific: int = PROLIFIC) -> DataFrame:
    """(asin, position, similar_asin, jaccard, common_users): the ``k`` products whose reviewers overlap most with each product's.

    Ordered by Jaccard index, then asin.  Each pair of blocks gives its first ``k``, of which the first ``k`` stay.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names_a, names_b, a, b, n, sizes_a, sizes_b, place in counted_blocks(batches, prolific):
            other = place[a] != b
            a, b, n = a[other], b[other], n[other]
            jaccard = n / (sizes_a[a] + sizes_b[b] - n)
            best = first_of_each(a, jaccard, k)
            yield pa.RecordBatch.from_arrays(
                [names_a.take(pa.array(a[best])), names_b.take(pa.array(b[best])), pa.array(jaccard[best]), pa.array(n[best])],
                ["asin", "similar_asin", "jaccard", "common_users"])

    rows = block_pairs(product_reviewers(reviews), both_ways=True).applyInArrow(
        nearest, "asin string, similar_asin string, jaccard double, common_users long")
    return top_per_group(rows, ["asin"], [desc("jaccard"), asc("similar_asin")], k).select(
        "asin", "position", "similar_asin", "jaccard", "common_users")
