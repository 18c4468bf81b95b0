"""Find phrases whose words belong together, with exact counts over all documents.

A phrase is a run of words between punctuation marks.  It is scored by how much more often its
parts stand together than they would by chance, per language.

Phrases are mined by Toivonen's method.  A sample of bounded size proposes frequent phrases.
A full pass counts these and their negative border: every phrase that the sample doesn't
propose although it proposes all shorter ones within.  If one of the border turns out frequent, it is
proposed too, and another full pass counts what this adds to the border, until nothing is added.  A
phrase can't be more frequent than its parts, so none is missed.

While mining, phrases are counted by hash, and the proposed ones are a bitmap of fixed size
that every task gets.  Both can only let in too many phrases.  A last pass counts those by
their text, and these counts decide.

A null text is empty, a null lang is ``und``.  Only A-Z are lower-cased.  Repeated rows count each time.
"""

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.components import stored
from reviewlake.llm.rolling import BLOCK, Spans, by_bucket, key_of, mixed
from reviewlake.operators.ordering import asc, desc, top_per_group

#: Most words in a phrase, least occurrences, and phrases reported per language.
LONGEST, LEAST, REPORTED = 3, 10, 2000
#: A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED = 50
#: Text in the sample, and bits in the map of proposed phrases.
SAMPLE_BYTES, MAP_BITS = 32 << 20, 1 << 26
#: Text for which the counts get one more bucket, and text that a task counts at once.
BUCKET_BYTES = 16 << 20
PART_BYTES = 4 << 20
#: For each byte: part of a word, between words, or a mark between pieces.
IN_WORD, SPACE, MARK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = MARK
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD_END = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]")


def blocks(text: bytes):
    """(start, piece) of ``text``, cut between words."""
    start = 0
    while start < len(text):
        found = WORD_END.search(text, start + BLOCK)
        stop = found.end() if found else len(text)
        yield start, text[start:stop]
        start = stop


class Words:
    """The words of some texts of one language, and hashes of their phrases."""

    def __init__(self, lang: str, texts):
        self.text = b"\n".join(texts).translate(LOWER)
        start, stop, word, piece, marks = [], [], [], [], 0
        for at, block in blocks(self.text):
            data = np.frombuffer(block, np.uint8)
            kind = KINDS[data]
            edge = np.flatnonzero(np.diff(np.concatenate([[1], kind != IN_WORD, [1]]).astype(np.int8)))
            begin, end = edge[::2], edge[1::2]
            seen = np.cumsum(kind == MARK)
            start.append(begin + at)
            stop.append(end + at)
            word.append(mixed(Spans(data).hashed(begin, end) + (end - begin).astype(np.uint64)))
            piece.append(seen[begin] + marks)
            marks += int(seen[-1])
        join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
        self.start, self.stop, self.piece = join(start, np.int64), join(stop, np.int64), join(piece, np.int64)
        lang_hash = Spans(np.frombuffer(lang.encode() + b"\0", np.uint8)).hashed(np.array([0]), np.array([len(lang.encode()) + 1]))
        word = mixed(join(word, np.uint64) ^ lang_hash)
        #: By length, from one word on: the hash of the phrase at each word, and whether it lies within a piece.
        self.hashes, self.whole = [word], [np.ones(len(word), bool)]
        for n in range(1, LONGEST):
            self.hashes.append(mixed(self.hashes[-1][:-1] * np.uint64(0xBF58476D1CE4E5B9) + word[n:]) if len(word) > n else word[:0])
            self.whole.append(self.piece[n:] == self.piece[:-n] if len(word) > n else np.zeros(0, bool))


def by_language(batch: pd.DataFrame):
    """(lang, words) of a batch, for some megabytes of text at a time."""
    for lang, rows in batch.groupby("lang"):
        part = rows["text"].str.len().cumsum() // PART_BYTES
        for _, texts in rows["text"].groupby(part):
            yield lang, Words(lang, texts)


class Proposed(NamedTuple):
    """Phrases as a bitmap over their keys, for ``buckets`` buckets."""

    bits: np.ndarray
    buckets: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = key_of(hashes, self.buckets) & (len(self.bits) * 8 - 1)
        return self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def bordering(words: Words, n: int, known: Proposed) -> np.ndarray:
    """Which phrases of ``n`` words are proposed or in the border: both phrases of one word less are proposed."""
    if n == 1:
        return words.whole[0]
    shorter = known.holds(words.hashes[n - 2])
    return words.whole[n - 1] & shorter[:-1] & shorter[1:] if len(shorter) else words.whole[n - 1]


def frequent(documents: DataFrame, least: int, buckets: int, known=None, before=None) -> DataFrame:
    """(phrase), by key, of all proposed phrases and their border with ``least`` occurrences, without those that ``before`` led to.

    ``known`` and ``before`` are broadcast; without ``known`` all phrases are counted.
    """
    def count(batches):
        for batch in batches:
            for _, words in by_language(batch):
                for n in range(1, LONGEST + 1):
                    chosen = bordering(words, n, known.value) if known else words.whole[n - 1]
                    if before:
                        chosen = chosen & ~bordering(words, n, before.value)
                    keys, times = np.unique(key_of(words.hashes[n - 1][chosen], buckets), return_counts=True)
                    low, times = keys.astype("<u4"), times.astype("<u4")
                    # Packed by bucket: never more rows than phrases.
                    yield pd.DataFrame([(b, low[s].tobytes(), times[s].tobytes()) for b, s in by_bucket(keys)], columns=["bucket", "low", "n"])

    def add(rows):
        low, place = np.unique(np.frombuffer(b"".join(rows["low"]), "<u4"), return_inverse=True)
        total = np.bincount(place, np.frombuffer(b"".join(rows["n"]), "<u4"))
        return pd.DataFrame({"phrase": low[total >= least].astype("int64") | int(rows["bucket"].iloc[0]) << 32})

    return documents.mapInPandas(count, "bucket long, low binary, n binary").groupBy("bucket").applyInPandas(add, "phrase long")


def bitmap(phrases: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` places with the keys in ``phrases``; its size doesn't depend on their number."""
    place = F.col("phrase").bitwiseAND(F.lit(bits - 1))
    longs = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast((phrase & 63) as int))")).alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[longs["at"].to_numpy()] = longs["bits"].to_numpy()
    return found.view(np.uint8)


def frequent_phrases(documents: DataFrame, least: int, sample_bytes: int, bits: int):
    """A broadcast bitmap that holds all phrases with ``least`` occurrences, and few others."""
    context = documents.sparkSession.sparkContext
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    share = min(1.0, sample_bytes / max(size, 1))
    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    # Lowered, so that few frequent phrases are missed; a single occurrence says nothing.
    proposed = bitmap(frequent(sample, max(2, int(least * share / 2)), buckets), bits)
    before = None
    while True:
        known = context.broadcast(Proposed(proposed, buckets))
        found = bitmap(frequent(documents, least, buckets, known, before), bits)
        if not (found & ~proposed).any():
            return known
        before, proposed = known, proposed | found


def counted_by_text(documents: DataFrame, known) -> DataFrame:
    """(lang, size, phrase, n): occurrences of each phrase in the bitmap, by its text."""
    def count(batches):
        for batch in batches:
            for lang, words in by_language(batch):
                starts, stops = words.start.tolist(), words.stop.tolist()
                for n in range(1, LONGEST + 1):
                    chosen = np.flatnonzero(bordering(words, n, known.value) & known.value.holds(words.hashes[n - 1]))
                    _, first, times = np.unique(words.hashes[n - 1][chosen], return_index=True, return_counts=True)
                    at = chosen[first]
                    phrases = [b" ".join(words.text[starts[j]:stops[j]] for j in range(i, i + n)).decode() for i in at.tolist()]
                    yield pd.DataFrame({"lang": [lang] * len(at), "size": n, "phrase": phrases, "n": times}).astype({"lang": object, "phrase": object})

    rows = documents.mapInPandas(count, "lang string, size int, phrase string, n long")
    return rows.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def word_totals(documents: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            yield pd.DataFrame([(lang, len(words.start)) for lang, words in by_language(batch)], columns=["lang", "n"]).astype({"lang": object})

    return documents.mapInPandas(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, least: int = LEAST, reported: int = REPORTED, sample_bytes: int = SAMPLE_BYTES,
                 map_bits: int = MAP_BITS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the best phrases in ``documents`` (lang, text).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of the
    language; the score is a million times a * a / (l * r), rounded down.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = frequent_phrases(texts, least, sample_bytes, map_bits)
    counted = stored(counted_by_text(texts, known).where(F.col("n") >= least))
    longer = counted.where("size > 1")
    parts = F.split("phrase", " ")
    span = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    # Each candidate asks for the counts of both sides of each cut.
    sides = longer.withColumn("words", parts).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.explode(F.array(
            F.struct(F.lit("l").alias("side"), span(F.lit(1), F.col("k")).alias("part")),
            F.struct(F.lit("r").alias("side"), span(F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))).alias("x"))
    sizes = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("m"))
    cuts = sides.select("lang", "phrase", "a", "k", "x.side", "x.part").join(sizes, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == "l", F.col("m"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("m"))).alias("r"))
    exact = "(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000bd) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    scored = cuts.withColumn("score", F.expr(exact).cast("long")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = longer.where("size > 2").withColumn("words", parts).select(
        "lang", F.col("n").alias("m"), F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), i -> array_join(slice(words, i, w), ' '))))")).alias("phrase"))
    covering = inner.groupBy("lang", "phrase").agg(F.max("m").alias("m"))
    free = scored.join(covering, ["lang", "phrase"], "left").where(F.col("m").isNull() | (100 * F.col("m") < COVERED * F.col("a")))
    rows = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_per_group(rows, ["lang"], [desc("score"), desc("a"), asc("phrase")], reported, "rank")
    return best.join(F.broadcast(word_totals(texts)), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
