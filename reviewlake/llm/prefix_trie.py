"""The tree of shared beginnings of conversations, with what sharing them saves.

Every turn gets an id of fixed width, and a conversation's key is its turn ids in a row, so
conversations share their first turns exactly if their keys share these bytes.  Keys are
sorted over the cluster, and each task puts its stretch into adaptive radix
trees: inner nodes grow from 4 over 16 and 48 to 256 places, and bytes without a
branch are skipped.  Only depths at the end of a turn become nodes of the result.

A stretch may begin and end inside a group of equal or similar conversations.  So each tree knows
the keys before and after it: it counts no node that the tree before has counted,
and takes a node for a leaf only if the next key doesn't continue it.  The
parts of a node then simply add up.

A null role or text is empty.  Turns are in order of ``turn``, null first, then role and text.
Repeated rows are turns of their own.  Rows without a conv_id belong to no conversation and
are left out.  Without any conversation there is no node.
"""

import functools
import hashlib
import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.components import stored

#: Bytes of a turn id: the head of a SHA-256, as a big-endian number.
WIDTH = 16
#: A tree takes keys up to about this many bytes, counting some for each key; then the next begins.
TREE_BYTES = 8 << 20
#: Conversation ids in one piece of the text that is hashed for a node, when trees share the node.
PIECE = 4096
LAYOUTS = (4, 16, 48, 256)
TURN = "struct<id:binary,n_bytes:bigint>"
PART = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, first_end long, ends string")


def turn(role: Column, text: Column) -> Column:
    """A turn as its id and the UTF-8 length of its text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.struct(F.unhex(F.substring(digest, 1, 2 * WIDTH)).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"))


def gathered(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows with conv_id, turn, role and text."""
    # Only where turn numbers repeat do role and text decide, by their first bytes and then the id.
    tie = F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), F.substring(F.coalesce("text", F.lit("")), 1, 32))
    row = F.struct(F.col("turn"), tie.alias("tie"), turn(F.col("role"), F.col("text")).alias("it"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.col("rows.it").alias("turns"))


class Node:
    """An inner node: the children by the byte at ``depth``, and the conversations whose key ends there.

    ``keys`` holds the bytes in order up to 16 children; larger nodes look the place up by byte.
    """

    __slots__ = ("depth", "key", "ends", "size", "keys", "children")

    def __init__(self, depth, key):
        self.depth, self.key, self.ends, self.size, self.keys, self.children = depth, key, [], LAYOUTS[0], bytearray(), []

    def place(self, byte: int) -> int:
        if self.size <= 16:
            return self.keys.find(byte)
        return byte if self.size == 256 and self.children[byte] else self.keys[byte] - 1 if self.size == 48 else -1

    def add(self, byte: int, child) -> None:
        if self.size < 256 and len(self.children) == self.size:
            self.grow()
        if self.size <= 16:
            at = sum(k < byte for k in self.keys)
            self.keys.insert(at, byte)
            self.children.insert(at, child)
        elif self.size == 48:
            self.children.append(child)
            self.keys[byte] = len(self.children)
        else:
            self.children[byte] = child

    def grow(self) -> None:
        held = list(self.sorted())
        self.size = LAYOUTS[LAYOUTS.index(self.size) + 1]
        if self.size == 16:
            return
        self.keys, self.children = bytearray(256), [] if self.size == 48 else [None] * 256
        for byte, child in held:
            self.add(byte, child)

    def sorted(self):
        """(byte, child) in byte order."""
        if self.size <= 16:
            return zip(self.keys, self.children)
        if self.size == 48:
            return ((b, self.children[k - 1]) for b, k in enumerate(self.keys) if k)
        return ((b, child) for b, child in enumerate(self.children) if child)


def shared(a: bytes, b: bytes) -> int:
    """Leading bytes that two keys have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low = 0
    while n - low > 1:
        middle = (low + n) // 2
        low, n = (middle, n) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, conv: tuple) -> None:
    """Put a conversation under its key; ``conv`` is its id and the lengths of its texts."""
    node = root
    while len(key) > node.depth:
        byte = key[node.depth]
        at = node.place(byte)
        if at < 0:
            leaf = Node(len(key), key)
            node.add(byte, leaf)
            node = leaf
            break
        child = node.children[at]
        same = node.depth + shared(key[node.depth:child.depth], child.key[node.depth:child.depth])
        if same < child.depth:  # the skipped bytes differ: a node goes in between
            middle = Node(same, key)
            middle.add(child.key[same], child)
            node.children[at] = child = middle
        node = child
    node.ends.append(conv)


def chained(parent: bytes, key: bytes, depth: int) -> bytes:
    """Name of the node at a turn's end, from its parent's name and the turn."""
    return hashlib.sha256(parent + key[(depth - 1) * WIDTH:depth * WIDTH]).digest()[:WIDTH]


ROOT = bytes(WIDTH)


def digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def tree_nodes(root: Node, before: bytes, first: bytes, last: bytes, after: bytes):
    """Rows of ``PART`` for all nodes of a tree with keys from ``first`` to ``last``, given its neighbours' keys or None."""
    counted = {ROOT} if before is not None else set()  # nodes that the tree before has counted
    name = ROOT
    for depth in range(1, (shared(before, first) // WIDTH if before is not None else 0) + 1):
        counted.add(name := chained(name, first, depth))
    goes_on = after is not None and after.startswith(last)
    # Each entry: a node, the names at the turn ends it covers, and what its children add up to.
    stack = [(root, [(0, None, ROOT)], root.sorted(), [])]
    while stack:
        node, names, children, below = stack[-1]
        child = next(children, None)
        if child:
            child, inner, name = child[1], [], names[-1][2]
            for depth in range(node.depth // WIDTH + 1, child.depth // WIDTH + 1):
                inner.append((depth, name, chained(name, child.key, depth)))
                name = inner[-1][2]
            stack.append((child, inner or [(None, None, name)], child.sorted(), []))
            continue
        stack.pop()
        ids, sizes = [c for c, _ in node.ends], (node.ends[0][1] if node.ends else below[0][1])
        least = min(ids[:1] + [b[0] for b in below])
        n, tops, leaves, saved = len(ids) + sum(b[2] for b in below), *(sum(b[k] for b in below) for k in (3, 4, 5))
        if node.ends and not below and not (goes_on and node.key == last):
            leaves = 1
        for depth, parent, name in reversed(names):
            if depth is None:
                continue
            new = name not in counted
            saved += (n - new) * (sizes[depth - 1] if depth else 0)
            ends = ids if depth * WIDTH == node.depth else []
            split = ends and node.key in (before, after)
            row = (name, parent, depth, least, n, tops, leaves, saved)
            yield *row, None if split else digest(ends) if ends else "", None, None
            for k in range(0, len(ends) if split else 0, PIECE):
                yield name, parent, depth, least, 0, 0, 0, 0, None, ends[k], ",".join(map(str, ends[k:k + PIECE]))
            tops = int(new)
        if stack:
            stack[-1][3].append((least, sizes, n, tops, leaves, saved))


def stretch_nodes(rows, tree_bytes: int):
    """Nodes of one stretch of sorted (kind, key, sizes, conv_id); kind is 0, or -1 and 1 for the keys around it."""
    before, root, first, used = None, None, None, 0
    rows, ahead = itertools.tee(rows)
    for (kind, key, sizes, conv_id), after in itertools.zip_longest(rows, itertools.islice(ahead, 1, None)):
        if kind == 0:
            if root is None:
                root, first, used = Node(0, b""), key, 0
            insert(root, key, (conv_id, sizes))
            used += len(key) + 200
            if used > tree_bytes or after is None or after[0] == 1:
                yield from tree_nodes(root, before, first, key, after and after[1])
                before, root = key, None
        elif kind < 0:
            before = key


def parts(batches, tree_bytes: int):
    """Nodes of all stretches, from batches sorted by stretch, kind, key and conv_id."""
    rows = (r for b in batches for r in zip(b["stretch"].tolist(), b["kind"].tolist(), b["key"], b["sizes"], b["conv_id"].tolist()))
    nodes = (n for _, group in itertools.groupby(rows, lambda r: r[0]) for n in stretch_nodes((r[1:] for r in group), tree_bytes))
    names = [field.split()[0] for field in PART.split(", ")]
    while chunk := list(itertools.islice(nodes, 5000)):
        yield pd.DataFrame(chunk, columns=names).astype({"first_end": "Int64", "ends_sha256": object, "ends": object})


def joined_digests(batches):
    """(node, ends_sha256) from pieces of text sorted by node; no more than one batch is held."""
    name, text = None, None
    for batch in batches:
        done = []
        for node, first_end, ends in zip(batch["node"], batch["first_end"], batch["ends"]):
            if node != name:
                if name is not None:
                    done.append((name, text.hexdigest()))
                name, text = node, hashlib.sha256()
            else:
                text.update(b",")
            text.update(ends.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"]).astype({"ends_sha256": object})
    if name is not None:
        yield pd.DataFrame([(name, text.hexdigest())], columns=["node", "ends_sha256"]).astype({"ends_sha256": object})


def prefix_trie(talks: DataFrame, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row per node of the tree of ``talks`` (conv_id, turns), as ``gathered`` makes them; one row per conv_id.

    Returns conv_id (the smallest conversation that begins with the node's turns), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes of text that needn't be kept again below
    and at the node) and ends_sha256 (digest of the ids of conversations that end here).
    """
    keys = talks.select("conv_id", F.array_join(F.transform("turns.id", F.hex), "").alias("key"), F.col("turns.n_bytes").alias("sizes"))
    ordered = stored(keys.select(F.unhex("key").alias("key"), "sizes", "conv_id").orderBy("key", "conv_id").withColumn(
        "stretch", F.spark_partition_id()))
    # One row per stretch, so that this window stays small.
    edges = ordered.groupBy("stretch").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    line = Window.orderBy("stretch")
    none = F.array().cast("array<bigint>")
    beside = edges.select("stretch", F.lag("high").over(line).alias("before"), F.lead("low").over(line).alias("after"))
    around = beside.select("stretch", F.expr("stack(2, -1, before, 1, after) as (kind, key)")).where("key is not null")
    rows = ordered.select("stretch", F.lit(0).alias("kind"), "key", "sizes", "conv_id").union(
        around.select("stretch", "kind", "key", none, F.lit(0).cast("long")))
    found = stored(rows.repartition("stretch").sortWithinPartitions("stretch", "kind", "key", "conv_id").mapInPandas(
        functools.partial(parts, tree_bytes=tree_bytes), PART))
    pieces = found.where("ends is not null").select("node", "first_end", "ends")
    long_ends = pieces.repartition("node").sortWithinPartitions("node", "first_end").mapInPandas(
        joined_digests, "node binary, ends_sha256 string")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(
        found.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *total,
            F.max("ends_sha256").alias("short"))
        .join(long_ends, "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.when(F.col("short") != "", F.col("short")), F.sha2(F.lit(b""), 256))))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
