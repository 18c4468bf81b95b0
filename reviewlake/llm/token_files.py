"""Token ids of documents in compact binary blocks.

Documents are tokenized in ascending order of doc_id (null first) and an end id
follows each.  The stream is written as records of whole documents; a record
packs its ids in blocks of 1,024:

* the block's minimum is subtracted,
* the differences are packed at the bit width of the percentile that makes the
  block smallest,
* wider differences go to an exception list (position, difference),
* the first word of each block is indexed, so a reader can open any block alone.

Records are rows of a Parquet table.  Spark commits whole task outputs to any
storage it knows, so a lost executor leaves no torn file.
"""

import functools
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import workspace
from reviewlake.llm.columns import running_total

BLOCK, LANES = 1024, 16
#: A record is closed when it has this many ids.
RECORD_IDS = 1 << 18
#: Bits that an exception takes: its position and its value.
EXCEPTION_BITS = 64
#: Memory that a word kept by the encoder takes besides its own characters.
ENTRY_BYTES = 250
RECORD = (
    "part int, record int, doc_ids array<long>, lengths array<long>, n_ids long,"
    " bases binary, widths binary, starts binary, packed binary, exception_at binary, exception_values binary"
)


def pack(ids: np.ndarray) -> dict:
    """Patched frame-of-reference encoding of unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    rows = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.int64)
    rows[:len(ids)] = ids
    rows = rows.reshape(blocks, BLOCK)
    bases = rows.min(1) if blocks else np.zeros(0, np.int64)
    rows = (rows - bases[:, None]).astype(np.uint64)
    bits = np.frexp(rows.astype(np.float64))[1].astype(np.uint8)
    cost = np.stack([w * BLOCK + EXCEPTION_BITS * (bits > w).sum(1) for w in range(33)], 1)
    widths = cost.argmin(1).astype(np.uint8)
    wide = bits > widths[:, None]
    at = np.flatnonzero(wide)
    values = rows.reshape(-1)[at]
    rows[wide] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    packed = np.zeros(starts[-1], "<u8")
    for w in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == w)
        lanes = rows[chosen].reshape(-1, BLOCK // LANES, LANES)
        out = np.zeros((len(chosen), w, LANES), np.uint64)
        for k in range(BLOCK // LANES):
            word, shift = divmod(k * w, 64)
            out[:, word] |= lanes[:, k] << np.uint64(shift)
            if shift + w > 64:
                out[:, word + 1] |= lanes[:, k] >> np.uint64(64 - shift)
        packed[starts[chosen][:, None] + np.arange(w * LANES)] = out.reshape(len(chosen), -1)
    return {
        "bases": bases.astype("<u4").tobytes(), "widths": widths.tobytes(), "starts": starts[:-1].astype("<u4").tobytes(),
        "packed": packed.tobytes(), "exception_at": at.astype("<u4").tobytes(), "exception_values": values.astype("<u4").tobytes(),
    }


def unpack(record, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` up to ``last`` of a record, reading only the blocks that hold them."""
    last = record["n_ids"] if last is None else last
    low, high = first // BLOCK, -(-last // BLOCK)
    widths = np.frombuffer(record["widths"], np.uint8)[low:high]
    starts = np.frombuffer(record["starts"], "<u4")[low:high].astype(np.int64)
    packed = np.frombuffer(record["packed"], "<u8")
    rows = np.zeros((len(widths), BLOCK), np.uint64)
    for w in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == w)
        words = packed[starts[chosen][:, None] + np.arange(w * LANES)].reshape(-1, w, LANES)
        lanes = np.empty((len(chosen), BLOCK // LANES, LANES), np.uint64)
        for k in range(BLOCK // LANES):
            word, shift = divmod(k * w, 64)
            lanes[:, k] = words[:, word] >> np.uint64(shift)
            if shift + w > 64:
                lanes[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
        rows[chosen] = (lanes & np.uint64((1 << w) - 1)).reshape(-1, BLOCK)
    at = np.frombuffer(record["exception_at"], "<u4").astype(np.int64) - low * BLOCK
    inside = (at >= 0) & (at < rows.size)
    rows.reshape(-1)[at[inside]] = np.frombuffer(record["exception_values"], "<u4")[inside]
    rows += np.frombuffer(record["bases"], "<u4")[low:high, None].astype(np.uint64)
    return rows.reshape(-1)[first - low * BLOCK:last - low * BLOCK].astype("<u4")


class WordEncoder(dict):
    """Token ids by word, for tokenizers that never join text across white space.

    A plain word is a stem, which it shares with other cases of the word, and the
    marks behind it; both are tokenized once.  Any other word is a piece of its
    own.  A word's value is its stem's number and its marks' number in one integer.
    Words and stems are kept up to ``most_bytes``, then forgotten.
    """

    PLAIN = re.compile(r"([a-zß-öø-ɏ]+)([.,!?|%&*$#]*)")
    #: Numbers from here on are stems, the rest are other pieces.
    STEMS = 1 << 24

    def __init__(self, path: str, most_bytes: int = 128 << 20):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.most_bytes = Tokenizer.from_file(path), most_bytes
        vocabulary = self.tokenizer.get_vocab()
        if self.tokenizer.encode("Ab").ids != self.tokenizer.encode("ab").ids or "a</w>" not in vocabulary:
            raise ValueError(f"not a lower-casing tokenizer with word ends: {path}")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.reset()

    def reset(self):
        self.clear()
        self.used = 0
        self.stems, self.new, self.others = {}, [], {"": 0}
        self.stem_ids, self.other_ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.stem_sizes, self.other_sizes = [np.zeros(0, np.int64)], [0]

    def _piece(self, text: str) -> int:
        if text not in self.others:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.other_ids.append(np.array(ids, np.int64))
            self.other_sizes.append(len(ids))
            self.others[text] = len(self.others)
        return self.others[text]

    def __missing__(self, word: bytes) -> int:
        self.used += ENTRY_BYTES + 10 * len(word)  # the word, its piece and their ids
        text = word.decode()
        plain = self.PLAIN.fullmatch(text.lower())
        if plain:
            stem, marks = plain.groups()
            number = self.stems.get(stem)
            if number is None:
                self.stems[stem] = number = len(self.stems)
                self.new.append(stem)
            value = self.STEMS + number | self._piece(marks) << 32
        else:
            value = self._piece(text)
        self[word] = value
        return value

    def _learn(self):
        """Tokenize the new stems; each ends with a token that ends a word."""
        for i in range(0, len(self.new), 5000):
            ids = np.array(self.tokenizer.encode(" ".join(self.new[i:i + 5000]), add_special_tokens=False).ids, np.int64)
            self.stem_ids.append(ids)
            self.stem_sizes.append(np.diff(np.flatnonzero(self.ends[ids]), prepend=-1))
        self.new = []
        for name in ("stem_ids", "stem_sizes", "other_ids"):
            setattr(self, name, [np.concatenate(getattr(self, name))])

    def documents(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts with ``end_id`` behind each, and the number of ids of each."""
        if self.used > self.most_bytes:
            self.reset()
        found = [np.array(list(map(self.__getitem__, text.split())), np.int64) for text in texts]
        self._learn()
        words = np.concatenate([*found, np.zeros(0, np.int64)])
        pieces = np.stack([words & 0xFFFFFFFF, words >> 32], 1).reshape(-1)
        pieces -= np.where(pieces >= self.STEMS, self.STEMS - len(self.other_sizes), 0)
        lengths = np.concatenate([self.other_sizes, self.stem_sizes[0]])
        flat = np.concatenate([self.other_ids[0], self.stem_ids[0]])
        sizes = lengths[pieces]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat((np.cumsum(lengths) - lengths)[pieces] - after[:-1], sizes) + np.arange(after[-1])]
        edges = after[2 * np.cumsum([0, *map(len, found)])]
        return np.insert(ids, edges[1:], end_id), np.diff(edges) + 1


@functools.lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share.

    Tasks must reach it through this function: it travels to them by name, and a
    variable of this module by value, which would be a new, empty one each time.
    """
    return WordEncoder(path)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``documents`` (doc_id, text) and write them to a new table at ``path``.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    read; it must lower-case text, split it at white space and mark word ends with
    ``</w>``, or a ValueError is raised.  A null text counts as empty.
    """

    def records(batches):
        encoder = encoder_of(tokenizer)
        part, number, ids, docs, lengths = TaskContext.get().partitionId(), 0, [], [], []

        def closed():
            stream = np.concatenate(ids)
            return pd.DataFrame([{"part": part, "record": number, "doc_ids": docs, "lengths": lengths, "n_ids": len(stream), **pack(stream)}])

        for batch in batches:
            at = 0
            while at < len(batch):
                # About 1 MB of text at a time.
                upto = at + 1 + int(np.searchsorted(np.cumsum(batch["text"].iloc[at + 1:].str.len()), 1 << 20))
                found, sizes = encoder.documents(batch["text"].iloc[at:upto].tolist(), end_id)
                ids.append(found)
                docs += [None if pd.isna(d) else int(d) for d in batch["doc_id"].iloc[at:upto]]
                lengths += sizes.tolist()
                at = upto
                if sum(map(len, ids)) >= RECORD_IDS:
                    yield closed()
                    number, ids, docs, lengths = number + 1, [], [], []
        if docs:
            yield closed()

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    (
        documents.select("doc_id", text).repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .mapInPandas(records, RECORD).write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files at ``path``: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.
    """

    def documents(batches):
        for batch in batches:
            for record in batch.to_dict("records"):
                ids, ends = unpack(record), np.cumsum(record["lengths"])
                starts = ends - record["lengths"]
                yield pd.DataFrame({
                    "part": record["part"], "record": record["record"], "doc_id": pd.array(list(record["doc_ids"]), "Int64"),
                    "inside": starts, "n_tokens": record["lengths"],
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)],
                })

    table = spark.read.schema(RECORD).parquet(path)
    before = running_total(table.select("part", "record", "n_ids"), [], "part", ["record"], "n_ids", "before")
    found = table.mapInPandas(documents, "part int, record int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(before, ["part", "record"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_files(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``documents`` to a new folder in the cluster's shared storage and list what it holds."""
    spark = documents.sparkSession
    path = workspace.fresh_folder(spark, "token-files")
    write_token_files(documents, path, tokenizer, end_id)
    return read_token_files(spark, path)
