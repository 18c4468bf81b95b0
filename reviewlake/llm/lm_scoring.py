"""Stupid-backoff language-model scores against n-gram counts of the whole corpus.

A word scores count(n-gram) / count(context) if the n-gram occurs elsewhere, else
0.4 times its score with one word less of context; a single word scores its
share of all words.  "Elsewhere" leaves out the document's own occurrences, else
every n-gram would be known.  A word that no other document has counts as one.

The counting is relational.  Documents are dealt into chunks.  A chunk writes each
of its distinct n-grams once, as a 64-bit hash with its count, grouped by ranges
of the hash: these groups are the partitions of the count table.  A
partition adds up the counts of all chunks and answers each chunk with the totals
of the n-grams it asked for.  So a frequent n-gram costs one entry per chunk, not
one per occurrence, and what moves grows with the text.

Words are runs of non-blank characters with A-Z in lower case.  Null and blank
texts have no words and a null mean score.  Rows that share a doc_id are
documents of their own.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BACKOFF = 0.4
#: Bytes of text in a chunk, about; a chunk and the counts it asks for fit in a task.
CHUNK_BYTES = 16 << 20
#: The entry that holds the number of all words.
ALL_WORDS = np.uint64(0)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Word hashes, looked up once; cleared when there are very many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word) | 1
        return value


_hashes = _Hashes()


def ngrams(text: bytes, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each word; ``[0]`` single words, ``[1]`` pairs and so on."""
    words = np.array(list(map(_hashes.__getitem__, text.lower().split())), np.uint64)
    found = [words]
    for n in range(1, min(order, len(words))):
        mixed = (found[-1][:-1] ^ (found[-1][:-1] >> np.uint64(29))) * _STEP + words[n:]
        found.append(mixed ^ (mixed >> np.uint64(32)))
    return found


def _distinct(grams: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a chunk in ascending order and their counts, all words first."""
    found, counts = np.unique(np.concatenate([*(g for each in grams for g in each), np.zeros(0, np.uint64)]), return_counts=True)
    return np.insert(found, 0, ALL_WORDS), np.insert(counts, 0, sum(len(each[0]) for each in grams))


def _requests(order: int, parts: int):
    cuts = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)

    def asked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        grams, counts = _distinct([ngrams(text, order) for text in rows["text"]])
        edges = [0, *np.searchsorted(grams, cuts), len(grams)]
        # No row without n-grams, so there are never more rows than n-grams.
        held = [(p, a, b) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pd.DataFrame({
            "chunk": key[0], "part": [p for p, _, _ in held], "grams": [grams[a:b].tobytes() for _, a, b in held],
            "counts": [counts[a:b].astype("<u8").tobytes() for _, a, b in held],
        })

    return asked


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """One partition of the count table, and its answers to the chunks in the order they asked."""
    asked = [np.frombuffer(g, "<u8") for g in rows["grams"]]
    grams, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, "<u8") for c in rows["counts"]])
    # Whole numbers in doubles are exact below 2 ** 53.
    totals = np.bincount(place, counts, len(grams)).astype("<u8")
    ends = np.cumsum([len(a) for a in asked])
    return pd.DataFrame({
        "chunk": rows["chunk"], "part": rows["part"], "totals": [totals[place[b - len(a):b]].tobytes() for a, b in zip(asked, ends)]})


def score(grams: list[np.ndarray], known: np.ndarray, totals: np.ndarray) -> float:
    """Sum of the log10 scores of a document's words; ``known`` is sorted and goes with ``totals``."""
    every = np.float64(totals[0] - len(grams[0]))
    elsewhere = []
    for found in grams:
        distinct, place, own = np.unique(found, return_inverse=True, return_counts=True)
        elsewhere.append((totals[np.searchsorted(known, distinct)] - own)[place].astype(np.float64))
    best = np.maximum(elsewhere[0], 1) / max(every, 1)
    for n in range(1, len(grams)):
        context = elsewhere[n - 1][:-1]
        seen = elsewhere[n] > 0
        best[n:] = np.where(seen, elsewhere[n] / np.maximum(context, 1), BACKOFF * best[n:])
    return float(np.log10(best).sum())


def _scores(order: int):
    def scored(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = [ngrams(text, order) for text in documents["text"]]
        known, _ = _distinct(found)
        totals = np.frombuffer(b"".join(answers.sort_values("part")["totals"]), "<u8").astype(np.int64)
        n = np.array([len(g[0]) for g in found], np.int64)
        sums = np.array([score(g, known, totals) if len(g[0]) else 0.0 for g in found])
        means = pd.Series(np.where(n > 0, sums / np.maximum(n, 1), np.nan)).astype(object).where(n > 0, None)
        return pd.DataFrame({"doc_id": documents["doc_id"].astype("Int64"), "n_words": n, "log_score": sums, "mean_log_score": means})

    return scored


def backoff_scores(documents: DataFrame, order: int = 2, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, log_score (sum of log10) and mean_log_score."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # As many partitions of the count table as chunks: each holds about as much.
    chunks = size // chunk_bytes + 1
    text = F.coalesce("text", F.lit("")).cast("binary")
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", text.alias("text"),
    ).repartition("chunk")
    asked = dealt.groupBy("chunk").applyInPandas(_requests(order, chunks), "chunk long, part long, grams binary, counts binary")
    answers = asked.groupBy("part").applyInPandas(_totals, "chunk long, part long, totals binary")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _scores(order), "doc_id long, n_words long, log_score double, mean_log_score double")
