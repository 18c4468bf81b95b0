"""Remove passages that an earlier document already has, down to single bytes.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts in a document
with a smaller doc_id.  The method is prefix-free parsing.  A rolling hash
runs over every text, and in each string of ``SPAN`` bytes the smallest hash is
its trigger.  Neighbouring strings with one trigger form a phrase, so phrases overlap by
``SPAN - 1`` bytes and every string lies in exactly one of them, whatever surrounds
it.  The parse of a document is its list of phrases; the dictionary holds
each different phrase once, with the first document that has it.

1. Each chunk of documents lists its triggers.  One that a single document has
   belongs to text that never repeats, which is most text.
2. Phrases with a shared trigger go into the dictionary.  The suffixes of the phrases of
   a trigger are sorted; neighbours that agree in ``SPAN`` bytes are repeats.  Bytes
   are compared here, not hashes.
3. Each chunk parses its documents again and reads from the dictionary what to cut.

A very common passage puts many different phrases under one trigger, as each document
continues it differently.  Such phrases are cut into single strings, each a
key of its own, so no key gathers a large part of the table.

A null text is empty.  Rows with equal doc_ids are documents of their own and take nothing from
each other.  Rows without a doc_id come after all others.  Other columns are ignored.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.rolling import BLOCK, Spans, by_bucket, key_of, mixed

#: Length of a repeat, of the strings that can be triggers, and most strings in a phrase, all in bytes.
SPAN, TRIGGER = 50, 20
WIDEST = SPAN - TRIGGER + 1
#: Text of the documents that are parsed together, in bytes.
CHUNK_BYTES = 6 << 20
#: Triggers in more documents than this have their phrases cut into single strings.
MANY = 1000
#: Phrases whose suffixes are sorted together, about.
SORTED = 10_000
#: What a chunk is told about: a phrase, a shared trigger, or one in very many documents.
PHRASE, SHARED, COMMON = 0, 1, 2


def blocks(texts):
    """Lists of (row, start, piece) with about ``BLOCK`` bytes each; a long text's pieces overlap by ``SPAN - 1`` bytes."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - SPAN + 1, BLOCK):
            held.append((row, start, text[start:start + BLOCK + SPAN - 1]))
            size += len(held[-1][2])
            if size >= BLOCK:
                yield held
                held, size = [], 0
    if held:
        yield held


def least_ahead(h: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def phrase_hashes(spans: Spans, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    return mixed(spans.hashed(at, at + n + SPAN - 1) + n.astype(np.uint64))


def parse(texts, buckets: int, common=()) -> pd.DataFrame:
    """The phrases of ``texts``: row, start, n (strings in the phrase), trigger (its key), phrase (its hash).

    Triggers in ``common`` get phrases of one string.
    """
    found = [pd.DataFrame({"row": [], "start": [], "n": [], "trigger": [], "phrase": []}, dtype="int64")]
    for block in blocks(texts):
        rows, starts, pieces = zip(*block)
        sizes = np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        spans = Spans(np.frombuffer(b"".join(pieces), np.uint8))
        trigger = least_ahead(spans.windows(TRIGGER), WIDEST)
        new = np.ones(len(trigger), bool)
        new[1:] = trigger[1:] != trigger[:-1]
        new[begins] = True
        at = np.flatnonzero(new)
        piece = np.searchsorted(begins, at, "right") - 1
        # Strings that would run into the next piece don't exist.
        n = np.minimum(np.append(at[1:], len(trigger)), (begins + sizes - SPAN + 1)[piece]) - at
        at, piece, n = at[n > 0], piece[n > 0], n[n > 0]
        key = key_of(mixed(trigger[at]), buckets)
        most = np.where(np.isin(key, common), 1, WIDEST)
        parts = -(-n // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at, piece, n, most, key = (np.repeat(x, parts) for x in (at, piece, n, most, key))
        at, n = at + nth * most, np.minimum(n - nth * most, most)
        found.append(pd.DataFrame({
            "row": np.array(rows)[piece], "start": np.array(starts)[piece] + at - begins[piece], "n": n,
            "trigger": key, "phrase": phrase_hashes(spans, at, n).view("int64")}))
    return pd.concat(found, ignore_index=True)


def triggers(chunk: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """A chunk's triggers packed by bucket, each with the number of documents that have it."""
    parsed = parse(chunk["text"], buckets)
    pairs = pd.DataFrame({"trigger": parsed["trigger"], "doc": chunk["doc"].to_numpy()[parsed["row"]]}).drop_duplicates()
    keys, n = np.unique(pairs["trigger"].to_numpy("int64"), return_counts=True)
    low, n = keys.astype("<u4"), np.minimum(n, 65535).astype("<u2")
    return pd.DataFrame(
        [(bucket, chunk["chunk"].iloc[0], low[s].tobytes(), n[s].tobytes()) for bucket, s in by_bucket(keys)],
        columns=["bucket", "chunk", "low", "n"])


def shared_triggers(bucket: pd.DataFrame, many: int) -> pd.DataFrame:
    """For each chunk, its triggers in a bucket that are in more than one document."""
    lows, ns = ([np.frombuffer(x, kind) for x in bucket[c]] for c, kind in (("low", "<u4"), ("n", "<u2")))
    low, place = np.unique(np.concatenate(lows), return_inverse=True)
    total = np.bincount(place, np.concatenate(ns))[place]
    told, high = [], int(bucket["bucket"].iloc[0]) << 32
    for chunk, keys, n in zip(bucket["chunk"], lows, np.split(total, np.cumsum([len(x) for x in lows])[:-1])):
        for kind, chosen in ((SHARED, (n > 1) & (n <= many)), (COMMON, n > many)):
            if chosen.any():
                told.append((chunk, kind, (keys[chosen].astype("int64") | high).tobytes(), b""))
    return pd.DataFrame(told, columns=["chunk", "kind", "hashes", "cuts"])


def hashes(told: pd.DataFrame, *kinds: int) -> np.ndarray:
    return np.frombuffer(b"".join(told["hashes"][told["kind"].isin(kinds)]), "int64")


def shared_phrases(texts, told: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The phrases of ``texts`` whose trigger is in more than one document; ``single`` if they were cut."""
    common = hashes(told, COMMON)
    parsed = parse(texts if len(told) else [], buckets, common)
    parsed = parsed[np.isin(parsed["trigger"], hashes(told, SHARED, COMMON))]
    return parsed.assign(single=np.isin(parsed["trigger"], common))


def dictionary(chunk: pd.DataFrame, told: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Each different phrase of a chunk that has a shared trigger, with the first document that holds it, packed by bucket."""
    texts = chunk["text"].to_numpy()
    parsed = shared_phrases(texts, told, buckets)
    parsed = parsed.assign(doc=chunk["doc"].to_numpy("int64")[parsed["row"]]).sort_values("doc", kind="stable").drop_duplicates("phrase")
    parsed["key"] = np.where(parsed["single"], key_of(parsed["phrase"].to_numpy().view("uint64"), buckets), parsed["trigger"])
    parsed = parsed.sort_values("key", kind="stable")
    words = [texts[row][start:start + n + SPAN - 1] for row, start, n in zip(parsed["row"], parsed["start"], parsed["n"])]
    low, doc, n = parsed["key"].to_numpy().astype("<u4"), parsed["doc"].to_numpy(), parsed["n"].to_numpy().astype("u1")
    return pd.DataFrame(
        [(bucket, chunk["chunk"].iloc[0], low[s].tobytes(), doc[s].tobytes(), n[s].tobytes(), zlib.compress(b"".join(words[s]), 1))
         for bucket, s in by_bucket(parsed["key"].to_numpy())], columns=["bucket", "chunk", "low", "doc", "n", "text"])


def repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """(chunk, phrase, cut): bit i of ``cut`` is set if the phrase's string i is also in an earlier document.

    ``rows`` (low, chunk, doc, text) hold all phrases of each key in them.
    """
    rows = rows[rows["low"].duplicated(keep=False)]
    # Equal phrases are sorted once, for the first document that has them.
    words = rows.sort_values("doc", kind="stable").drop_duplicates("text")
    words = words.assign(n=words["text"].str.len().to_numpy("int64") - SPAN + 1, own_cut=0)
    several = words["low"].duplicated(keep=False)
    if several.any():
        words.loc[several, "own_cut"] = earlier_suffixes(words[several])
    known = pd.DataFrame({"text": words["text"], "owner": words["doc"], "own_cut": words["own_cut"], "all": np.left_shift(1, words["n"]) - 1})
    rows = rows.merge(known, on="text")
    rows["cut"] = np.where(rows["owner"] < rows["doc"], rows["all"], rows["own_cut"])
    return rows[rows["cut"] != 0]


def earlier_suffixes(words: pd.DataFrame) -> np.ndarray:
    """For each phrase, sorted by document, the bits of its strings that an earlier document has, from a suffix array of all."""
    n = words["n"].to_numpy()
    begins = np.cumsum(n + SPAN - 1) - (n + SPAN - 1)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    text = np.frombuffer(b"".join(words["text"]), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, SPAN)[np.repeat(begins, n) + nth]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{SPAN}").ravel()
    order = np.argsort(suffixes, kind="stable")  # stable: among equal suffixes the earliest document leads
    ranked = suffixes[order]
    leads = np.append(True, ranked[1:] != ranked[:-1])
    doc = np.repeat(words["doc"].to_numpy("int64"), n)
    first = np.empty_like(doc)
    first[order] = doc[order][leads][np.cumsum(leads) - 1]
    return np.add.reduceat(np.where(first < doc, np.int64(1) << nth, 0), np.cumsum(n) - n)


def marked(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, which strings of its phrases in a bucket are repeats."""
    parts = []
    for chunk, low, doc, n, text in zip(*(bucket[c] for c in ("chunk", "low", "doc", "n", "text"))):
        ends, text = np.cumsum(np.frombuffer(n, "u1").astype("int64") + SPAN - 1).tolist(), zlib.decompress(text)
        parts.append(pd.DataFrame({
            "low": np.frombuffer(low, "<u4"), "chunk": chunk, "doc": np.frombuffer(doc, "int64"),
            "text": pd.Series([text[a:b] for a, b in zip([0, *ends], ends)], dtype=object)}))
    rows = pd.concat(parts, ignore_index=True).sort_values("low", kind="stable", ignore_index=True)
    edges = np.flatnonzero(np.diff(rows["low"].to_numpy("int64"), prepend=-1))
    told, start = [], 0
    while start < len(rows):  # some keys at a time: a suffix array takes many times the phrases' own memory
        after = np.searchsorted(edges, start + SORTED)
        stop = int(edges[after]) if after < len(edges) else len(rows)
        found = repeats(rows.iloc[start:stop])
        start = stop
        if len(found):
            n = found["text"].str.len().to_numpy("int64") - SPAN + 1
            ends = np.cumsum(n + SPAN - 1)
            spans = Spans(np.frombuffer(b"".join(found["text"]), np.uint8))
            found = pd.DataFrame({"chunk": found["chunk"], "phrase": phrase_hashes(spans, ends - n - SPAN + 1, n).view("int64"), "cut": found["cut"]})
            told += [(c, PHRASE, x["phrase"].to_numpy().tobytes(), x["cut"].to_numpy().astype("<u4").tobytes()) for c, x in found.groupby("chunk")]
    return pd.DataFrame(told, columns=["chunk", "kind", "hashes", "cuts"])


def cut_texts(chunk: pd.DataFrame, told: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """(doc, has_id, kept, n_bytes, n_removed, n_spans) of a chunk's documents."""
    texts, docs = chunk["text"].to_numpy(), chunk["doc"].to_numpy("int64")
    parsed = shared_phrases(texts, told, buckets)
    known = pd.Series(np.frombuffer(b"".join(told["cuts"]), "<u4").astype("int64"), hashes(told, PHRASE))
    # Phrases that an earlier document of this chunk has go whole; for the first one the dictionary knows.
    doc = pd.Series(docs[parsed["row"]], parsed.index)
    cut = parsed["phrase"].map(known).fillna(0).astype("int64")
    cut = cut.where(doc.groupby(parsed["phrase"]).transform("min") == doc, np.left_shift(1, parsed["n"]) - 1)
    some = cut.to_numpy() != 0
    nth, bit = np.nonzero(np.unpackbits(cut.to_numpy()[some].astype("<u4")[:, None].view("u1"), axis=1, bitorder="little"))
    row, start = parsed["row"].to_numpy()[some][nth], parsed["start"].to_numpy()[some][nth] + bit
    leads = np.append(True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + SPAN))[:len(row)]
    spans = [[] for _ in texts]
    for r, begin, end in zip(row[leads].tolist(), start[leads].tolist(), (start[np.append(leads[1:], True)[:len(row)]] + SPAN).tolist()):
        spans[r].append((begin, end))
    kept = [
        b"".join(text[a:b] for a, b in zip([0, *(end for _, end in cuts)], [*(begin for begin, _ in cuts), len(text)]))
        for text, cuts in zip(texts, spans)]
    n_bytes = np.array([len(t) for t in texts])
    return pd.DataFrame({
        "doc": docs, "has_id": chunk["has_id"], "kept": kept, "n_bytes": n_bytes,
        "n_removed": n_bytes - np.array([len(k) for k in kept]), "n_spans": [len(s) for s in spans]})


def remove_repeats(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, many: int = MANY) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) per row of ``documents``.

    ``kept`` is binary: what is left may begin or end inside a character.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // chunk_bytes
    chunks = documents.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(buckets)).alias("chunk"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).groupBy("chunk")
    # What goes back and forth is packed by chunk and bucket: never more rows than triggers or phrases.
    told = "chunk long, kind int, hashes binary, cuts binary"
    packed = chunks.applyInPandas(lambda c: triggers(c, buckets), "bucket long, chunk long, low binary, n binary")
    shared = packed.groupBy("bucket").applyInPandas(lambda b: shared_triggers(b, many), told)
    phrases = chunks.cogroup(shared.groupBy("chunk")).applyInPandas(
        lambda c, t: dictionary(c, t, buckets), "bucket long, chunk long, low binary, doc binary, n binary, text binary")
    marks = phrases.groupBy("bucket").applyInPandas(marked, told)
    return chunks.cogroup(shared.union(marks).groupBy("chunk")).applyInPandas(
        lambda c, t: cut_texts(c, t, buckets), "doc long, has_id boolean, kept binary, n_bytes long, n_removed long, n_spans long"
    ).select(F.when(F.col("has_id"), F.col("doc")).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")
